"""A Parquet warehouse with atomic multi-table commits.

Every write goes to a new subfolder, and a small JSON manifest per commit lists the subfolders that
make up each table. Readers use the latest manifest, so a failed job leaves no visible changes and
can be rerun. Nothing is overwritten or deleted. Only one writer is supported at a time: a second
writer that started from the same version fails on commit.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterflow.sources.files import Folder
from rosterflow.sources.tables import empty_table

_BUCKET = "_bucket"


class Snapshot:
    """A view of all tables as of a single commit.

    Attributes:
        version: The number of commits so far.
        batches: The last micro-batch that each stream has committed.
        settings: Integer values that jobs persist across commits.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int, manifest: dict
    ) -> None:
        self.spark = spark
        self.version = version
        self.batches: dict[str, int] = manifest["batches"]
        self.settings: dict[str, int] = manifest["settings"]
        self._tables: dict[str, dict] = manifest["tables"]
        self._root = root

    @property
    def tables(self) -> list[str]:
        """The names of the tables that have been written."""
        return sorted(self._tables)

    def read(
        self,
        table: str,
        schema: StructType | str | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a table, or only the given `buckets` of a bucketed table.

        If `schema` is provided, a missing table is returned as an empty DataFrame.
        """
        if table not in self._tables:
            if schema is None:
                raise LookupError(f"No table {table} in {self._root}")
            return empty_table(self.spark, schema)
        folders = self._tables[table]["folders"]
        return self._scan(
            table,
            folders if buckets is None else _filter_bucket_folders(folders, buckets),
        )

    def folders(self) -> set[str]:
        """Return the data subfolders referenced by this version."""
        return {
            folder for table in self._tables.values() for folder in table["folders"]
        }

    def _scan(self, table: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[table]["schema"])
        if not folders:
            return empty_table(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(
            *(f"{self._root}/{f}" for f in folders)
        )
        # Restore the column order, since a scan puts partition columns last.
        return df if df.columns == schema.names else df.select(*schema.names)


def _filter_bucket_folders(folders: list[str], buckets: Collection[int]) -> list[str]:
    names = {f"{_BUCKET}={bucket}" for bucket in buckets}
    return [folder for folder in folders if folder.rpartition("/")[2] in names]


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. Other readers see them only after commit."""

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with `df` and return the written rows."""
        folder = self._write(table, df, partition_by)
        self._tables[table] = {
            "schema": df.schema.toNullable().jsonValue(),
            "folders": [folder],
        }
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append to an unpartitioned table, creating it if needed, and return the written rows."""
        if table not in self._tables:
            return self.replace(table, df)
        metadata = self._tables[table]
        folder = self._write(table, df.to(StructType.fromJson(metadata["schema"])))
        metadata["folders"].append(folder)
        return self._scan(table, [folder])

    def write_buckets(
        self, table: str, df: DataFrame, bucket: Column, replacing: Collection[int] = ()
    ) -> DataFrame:
        """Like `append`, but partition by `bucket` and overwrite the buckets in `replacing`."""
        initial_metadata = {"schema": df.schema.toNullable().jsonValue(), "folders": []}
        metadata = self._tables.setdefault(table, initial_metadata)
        folder = self._write(table, df.withColumn(_BUCKET, bucket), [_BUCKET])
        names = Folder(self.spark, f"{self._root}/{folder}").names()
        new_folders = {f"{folder}/{name}" for name in names if name.startswith(_BUCKET)}
        replaced_folders = _filter_bucket_folders(metadata["folders"], replacing)
        metadata["folders"] = sorted(
            new_folders.union(metadata["folders"]).difference(replaced_folders)
        )
        return self._scan(table, sorted(new_folders))

    def forget(self, *tables: str) -> None:
        """Drop the tables from this version. They remain available in earlier versions."""
        for table in tables:
            self._tables.pop(table, None)

    def _write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        folder = f"{table}/{self.version + 1}-{uuid.uuid4().hex}"
        # Rebalance to avoid a small file per task in every partition. Large partitions are split.
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        output_df.write.partitionBy(*partition_by).parquet(f"{self._root}/{folder}")
        return folder


class Warehouse:
    """A collection of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._commits = Folder(spark, f"{root}/_commits")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a consistent view of all tables at `version`, defaulting to the latest."""
        return Snapshot(self.spark, self.root, *self._commit(version))

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table from the latest snapshot; see `Snapshot.read`."""
        return self.snapshot().read(table, schema)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes atomically on exit. Nothing is committed if it raises."""
        version, manifest = self._commit(None)
        original_json = json.dumps(manifest)
        yield Transaction(self.spark, self.root, version, manifest)
        updated_json = json.dumps(manifest)
        if updated_json != original_json:
            self._commits.publish_text(f"{version + 1}.json", updated_json)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by table replacements and failed jobs, for archival or deletion."""
        all_folders = {
            f"{table}/{subfolder}"
            for table in Folder(self.spark, self.root).names()
            if not table.startswith("_")
            for subfolder in Folder(self.spark, f"{self.root}/{table}").names()
        }
        active_folders = {
            folder.partition(f"/{_BUCKET}=")[0] for folder in self.snapshot().folders()
        }
        return sorted(
            f"{self.root}/{folder}" for folder in all_folders - active_folders
        )

    def _commit(self, version: int | None) -> tuple[int, dict]:
        if version is None:
            manifest_files = (
                name for name in self._commits.names() if name.endswith(".json")
            )
            version = max(
                (int(name.removesuffix(".json")) for name in manifest_files), default=0
            )
        if version == 0:
            return 0, {"tables": {}, "batches": {}, "settings": {}}
        return version, json.loads(self._commits.read_text(f"{version}.json"))
