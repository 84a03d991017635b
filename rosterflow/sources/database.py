"""Read and write relational database tables over JDBC."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from decimal import Decimal
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rosterflow.sources.scratch import create_scratch_folder

URL_SETTING = "spark.rosterflow.jdbc.url"
CONNECTIONS_SETTING = "spark.rosterflow.jdbc.connections"
OPTION_PREFIX = "spark.rosterflow.jdbc.option."

ALL_ROWS_PREDICATE = "1 = 1"
NO_ROWS_PREDICATE = "1 = 0"

_ROWS_PER_ROUND_TRIP = "1000"
_WRITE_ATTEMPTS = 3

# Rows per read partition: fewer do not justify a connection, and more overload a single task.
_MIN_SLICE_SIZE = 1000
_MAX_SLICE_SIZE = 5_000_000


class StatementExecutor:
    """Executes SQL statements within a single transaction."""

    def __init__(self, jdbc_statement) -> None:
        self._runner = jdbc_statement

    def run(self, statement: str) -> int:
        """Execute a statement and return the number of affected rows."""
        return self._runner.executeLargeUpdate(statement)

    def figures(self, query: str) -> list[Decimal]:
        """Return the numeric values of a single-row query, replacing nulls with 0."""
        with closing(self._runner.executeQuery(query)) as result:
            result.next()
            indexes = range(1, result.getMetaData().getColumnCount() + 1)
            return [Decimal(result.getString(i) or 0) for i in indexes]

    def number(self, query: str) -> int:
        """Return the result of a scalar query as an integer, or 0 if it is null."""
        (value,) = self.figures(query)
        return int(value)

    def columns(self, table: str) -> dict[str, bool]:
        """Map each of a table's column names to its auto-increment flag."""
        with closing(
            self._runner.executeQuery(
                f"SELECT * FROM {table} WHERE {NO_ROWS_PREDICATE}"
            )
        ) as result:
            metadata = result.getMetaData()
            indexes = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnLabel(i): metadata.isAutoIncrement(i) for i in indexes
            }


@dataclass(frozen=True)
class Database:
    """JDBC connection settings and table operations.

    Attributes:
        url: The JDBC URL.
        options: Additional options for Spark's JDBC source, such as `user` and `password`.
        connections: The maximum write parallelism and the target read parallelism. Reads use
            more partitions for very large tables and fewer for small ones.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured in the session, if any."""
        url = spark.conf.get(URL_SETTING, None)
        if url is None:
            return None
        options = {
            key.removeprefix(OPTION_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(OPTION_PREFIX)
        }
        return cls(
            url, options, int(spark.conf.get(CONNECTIONS_SETTING, str(cls.connections)))
        )

    @classmethod
    def for_trial(cls, spark: SparkSession) -> "Database":
        """Return the configured database, falling back to embedded Derby in local mode."""
        database = cls.from_session(spark)
        if database is not None:
            return database
        scratch_uri = urlsplit(create_scratch_folder(spark, "database"))
        is_local = spark.sparkContext.master.partition("[")[0] == "local"
        if not is_local or scratch_uri.scheme != "file":
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach"
            )
        return cls(f"jdbc:derby:{scratch_uri.path}/payroll;create=true")

    def quote(self, spark: SparkSession, column: str) -> str:
        """Quote a column name in this database's SQL dialect to preserve its case."""
        return self._dialect(spark).quoteIdentifier(column)

    def type_name(self, spark: SparkSession, data_type: DataType) -> str:
        """Return this database's SQL type name for a Spark data type."""
        jvm_type = spark._jsparkSession.parseDataType(data_type.json())
        jdbc_type = _jdbc_package(spark).JdbcUtils.getJdbcType(
            jvm_type, self._dialect(spark)
        )
        return jdbc_type.databaseTypeDefinition()

    def columns(self, spark: SparkSession, table: str) -> dict[str, str]:
        """Map a table's lowercase column names to their quoted SQL identifiers."""
        with self.transaction(spark) as txn:
            return {
                name.lower(): self.quote(spark, name) for name in txn.columns(table)
            }

    def generated_columns(self, spark: SparkSession, table: str) -> set[str]:
        """Return the lowercase names of a table's serial and identity columns."""
        with self.transaction(spark) as txn:
            return {
                name.lower()
                for name, generated in txn.columns(table).items()
                if generated
            }

    def slice_count(self, row_count: int) -> int:
        """Return the number of partitions to use when reading `row_count` rows."""
        parallelism = min(self.connections, row_count // _MIN_SLICE_SIZE)
        return max(parallelism, math.ceil(row_count / _MAX_SLICE_SIZE), 1)

    def read(
        self, spark: SparkSession, table: str, partition_predicates: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table with one partition per SQL predicate in `partition_predicates`.

        The predicates must cover every row exactly once. Omit them for a small table.
        """
        properties = {"fetchsize": _ROWS_PER_ROUND_TRIP, **self.options}
        predicates = list(partition_predicates) or None
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def read_by_range(
        self,
        spark: SparkSession,
        table: str,
        column: str,
        predicate: str = ALL_ROWS_PREDICATE,
    ) -> DataFrame:
        """Read a table in roughly equal range partitions on a non-null ID column.

        IDs may have arbitrarily large gaps, so each range is counted in the database and bisected
        if it has too many rows. The SQL `predicate` is pushed down to the database.
        """
        key = self.columns(spark, table)[column]

        def build_predicate(low: int, high: int) -> str:
            return f"({predicate}) AND {key} BETWEEN {low} AND {high}"

        def fetch_stats(where: str) -> list[int]:
            stats = self.figures(
                spark, table, [f"MIN({key})", f"MAX({key})", "COUNT(*)"], where
            )
            return [int(value) for value in stats]

        pending = [fetch_stats(predicate)]
        partition_predicates = []
        max_partition_rows = 1.5 * pending[0][2] / self.slice_count(pending[0][2])
        while pending:
            low, high, row_count = pending.pop()
            if row_count > max_partition_rows and low < high:
                mid = (low + high) // 2
                pending += [
                    fetch_stats(build_predicate(low, mid)),
                    fetch_stats(build_predicate(mid + 1, high)),
                ]
            else:
                partition_predicates.append(build_predicate(low, high))
        return self.read(spark, table, partition_predicates)

    def figures(
        self,
        spark: SparkSession,
        table: str,
        aggregates: Sequence[str],
        predicate: str = ALL_ROWS_PREDICATE,
    ) -> list[Decimal]:
        """Compute SQL aggregates over a table in the database, replacing nulls with 0."""
        query = f"SELECT {', '.join(aggregates)} FROM {table} WHERE {predicate}"
        with self.transaction(spark) as txn:
            return txn.figures(query)

    def count(self, spark: SparkSession, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return int(self.figures(spark, table, ["COUNT(*)"])[0])

    def total(self, spark: SparkSession, table: str, column: str) -> Decimal:
        """Sum a monetary column in the database, returning 0 for an empty table."""
        amount = f"CAST({self.columns(spark, table)[column]} AS DECIMAL(28, 2))"
        return self.figures(spark, table, [f"CAST(SUM({amount}) AS DECIMAL(28, 2))"])[0]

    def replace(self, table: str, df: DataFrame, row_count: int | None = None) -> None:
        """Create or replace a table. Pass `row_count`, if known, to avoid counting `df`.

        Tasks commit independently, so a task whose executor is lost just after the commit is
        retried and writes duplicates. The row count is therefore verified, and the table is
        rewritten on a mismatch.
        """
        expected = df.count() if row_count is None else row_count
        for _ in range(_WRITE_ATTEMPTS):
            self._write(table, df, "overwrite")
            actual = self.count(df.sparkSession, table)
            if actual == expected:
                return
        raise RuntimeError(f"Table {table} holds {actual} rows instead of {expected}")

    def create(
        self, table: str, df: DataFrame, primary_key: Sequence[str] = ()
    ) -> None:
        """Create a table. A primary key makes a retried task fail instead of writing duplicates."""
        if not primary_key:
            self._write(table, df, "error")
            return
        spark = df.sparkSession
        # Spark declares a column NOT NULL only if its expression is non-nullable.
        non_null_keys = {column: F.coalesce(column, F.lit(0)) for column in primary_key}
        self._write(table, df.withColumns(non_null_keys).limit(0), "error")
        quoted_keys = ", ".join(self.quote(spark, column) for column in primary_key)
        self.execute(spark, f"ALTER TABLE {table} ADD PRIMARY KEY ({quoted_keys})")
        self._write(table, df, "append")

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with self.transaction(spark) as txn:
            for statement in statements:
                txn.run(statement)

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[StatementExecutor]:
        """Open a transaction that commits when the block exits and rolls back if it raises."""
        scala_options = spark._jvm.PythonUtils.toScalaMap(dict(self.options))
        jdbc_options = _jdbc_package(spark).JDBCOptions(
            self.url, "unused", scala_options
        )
        connection_factory = self._dialect(spark).createConnectionFactory(jdbc_options)
        with closing(connection_factory.apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as jdbc_statement:
                    yield StatementExecutor(jdbc_statement)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _dialect(self, spark: SparkSession):
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        defaults = {
            "batchsize": _ROWS_PER_ROUND_TRIP,
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(self.url, table, mode, defaults | dict(self.options))


def _jdbc_package(spark: SparkSession):
    return spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
