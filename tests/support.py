"""Test helpers for building small tables and comparing results."""

import calendar
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, time
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from rosterflow.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}

BRANCHES = [{"id": 1, "name": "1"}, {"id": 2, "name": "2"}]


def month_end(month_number: int) -> date:
    """Return the last day of a month, where month 1 is January 2025."""
    years, month = divmod(month_number - 1, 12)
    return date(
        2025 + years, month + 1, calendar.monthrange(2025 + years, month + 1)[1]
    )


def line(name: str, month: int, salary: object = 20000, **changes: object) -> dict:
    """Build a staging line from defaults and `changes`. All people in the tests are fictional."""
    given_name, _, surnames = name.partition(" ")
    return {
        "source_file": f"list-{month}.xlsx",
        "cantidad": 1,
        "sucursal": "1",
        "direccion": "CREDITO",
        "departamento": "COBROS",
        "nombres": given_name,
        "apellidos": surnames,
        "posicion": "AUXILIAR",
        "sueldo_nominal": Decimal(salary),
        "estatus": "FIJO",
        "fecha": month_end(month),
        "received_at": datetime.combine(month_end(month), time(), UTC),
        **changes,
    }


def _to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. `source_row` defaults to the row index, other columns to null."""
    columns = (column.split(" ") for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns})
    return pa.Table.from_pylist(
        [{"source_row": n, **row} for n, row in enumerate(rows)], schema
    )


def frame(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            _to_arrow_table(table, tables.get(table, ())), folder / f"{table}.parquet"
        )
    return str(folder)


def run_sql(folder: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB over the Parquet tables in `folder`, with `tables` as overrides."""
    with duckdb.connect() as connection:
        for table in SCHEMAS.keys() - tables.keys():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        for table, arrow_table in tables.items():
            connection.register(table, arrow_table)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> list[str]:
    return [f"{value:.6g}" if isinstance(value, float) else str(value) for value in row]


def collect_sorted_rows(
    result: DataFrame | pa.Table, *columns: str | Column
) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.select(*(columns or ["*"])).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in result.columns)), key=_sort_key
    )


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point values only."""
    actual_rows = collect_sorted_rows(result)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        approx_row = tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert row == approx_row, f"{row} differs from {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_same_table(result_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, Arrow type IDs and rows match."""
    actual = result_df.toArrow()
    schemas = [
        [(f.name, f.type.id) for f in table.schema] for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{actual.schema} differs from {expected.schema}"
    assert_rows(actual, collect_sorted_rows(expected))


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)
