"""Read a folder of XLSX workbooks into a DataFrame of text cells.

Workbooks are not splittable, so decoding is parallelized by file. Tasks open the files directly and
stream out decoded records, which are materialized once. Failed files are filtered out afterwards,
so a file's rows always agree with its reported status, even if storage changes in the meantime.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rosterflow.operators.joins import lookup_join
from rosterflow.sources import xlsx
from rosterflow.sources.files import MAX_FILE_AGE, Folder
from rosterflow.sources.listing import Listing, list_folder
from rosterflow.sources.scratch import materialize
from rosterflow.sources.tables import ARRIVAL_COLUMN, LINEAGE_COLUMNS, estimated_bytes

SHARED_STRING_BYTES_SETTING = "spark.rosterflow.read.sharedStringBytes"

_BYTES_PER_TASK = 16 * 2**20
_MAX_TASKS = 2**31 - 1

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_OPTIONS = {
    # Disable partition discovery: a subfolder like `year=2024` would hide all its sibling files.
    "recursiveFileLookup": "true",
    # Without this, a deleted file would fail its batch again on every restart.
    "ignoreMissingFiles": "true",
    # On a mounted disk, the checksum file lookup fails if a file name contains a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class DecodedSheets:
    """The result of decoding a set of workbooks.

    Attributes:
        files: One row per file, with its `size_bytes`, whether it was `opened`, and any `error`.
        rows: The `cells` of successfully decoded files, with the file's arrival time on each row.
    """

    files: DataFrame
    rows: DataFrame

    def unreadable_files(self) -> DataFrame:
        """Return the missing, unreadable or corrupt files with their errors."""
        return self.files.where(F.col("error").isNotNull()).select(
            "source_file", "error"
        )


def decode_listed_files(listing: Listing) -> DecodedSheets:
    """Decode the first sheet of each `wanted` file. Failures are isolated per file."""
    decode = partial(
        xlsx.decode_files,
        held_bytes=_shared_string_byte_limit(listing.entries.sparkSession),
    )
    return _finalize_sheets(listing.map_files(decode, xlsx.DECODED_SCHEMA))


def decode_workbooks(files: DataFrame) -> DecodedSheets:
    """Decode a DataFrame of `source_file` and `content` columns, like `decode_listed_files`."""
    decode = partial(
        xlsx.decode_files, held_bytes=_shared_string_byte_limit(files.sparkSession)
    )

    def iter_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            content = file["content"] or b""
            yield file | {
                "size_bytes": len(content),
                "open": partial(io.BytesIO, content),
            }

    # Without coalescing, a file scan would launch a task for every few dozen small files.
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        max(parallelism, estimated_bytes(files) // _BYTES_PER_TASK), _MAX_TASKS
    )
    schema = from_arrow_schema(xlsx.DECODED_SCHEMA)
    return _finalize_sheets(
        files.coalesce(num_tasks).mapInArrow(
            lambda batches: decode(iter_files(batches)), schema
        )
    )


def scan_workbooks(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the first sheet of each readable workbook matching `pattern` as rows of text cells."""
    return decode_listed_files(list_folder(spark, folder, pattern)).rows.drop(
        ARRIVAL_COLUMN
    )


def watch_files(
    spark: SparkSession, folder: str, pattern: str, files_per_batch: int
) -> DataFrame:
    """Return a stream of `Listing.entries` for matching files, which must be moved in atomically.

    Spark skips zero-byte files and files that are deleted before their batch starts.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    files = reader.load(
        folder, "binaryFile", _FILE_SCHEMA, pathGlobFilter=pattern, **_FILE_OPTIONS
    )
    name = F.substring_index("path", "/", -1)
    parent = Folder(spark, folder).path
    return files.where(F.col("path") == F.concat(F.lit(f"{parent}/"), name)).select(
        name.alias("source_file"), F.lit(True).alias("wanted")
    )


def zero_byte_files(listing: Listing) -> DataFrame:
    """Return empty `wanted` files, which streams skip, as in `DecodedSheets.unreadable_files`."""
    existing_files = listing.described().where(
        F.col("wanted") & F.col(ARRIVAL_COLUMN).isNotNull()
    )
    empty_files = existing_files.where(F.col("size_bytes") == 0)
    return empty_files.select("source_file", F.lit(xlsx.NO_BYTES).alias("error"))


def _shared_string_byte_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(SHARED_STRING_BYTES_SETTING, str(xlsx.HELD_STRING_BYTES)))


def _finalize_sheets(decoded: DataFrame) -> DecodedSheets:
    """Drop failed files' rows and resolve shared strings. Only very large files need either join."""
    records = materialize(decoded, "sheets")
    file_statuses = records.where(F.col("opened").isNotNull())
    rows = records.where(F.col("source_row").isNotNull())
    withdrawn_count, unresolved_count = records.agg(
        F.count_if("withdrawn"), F.count("references")
    ).first()
    if withdrawn_count:
        failed_files = materialize(
            file_statuses.where("withdrawn").select("source_file"), "broken"
        )
        rows = lookup_join(rows, failed_files, ["source_file"], "left_anti")
    columns = [*LINEAGE_COLUMNS, "cells", ARRIVAL_COLUMN]
    is_resolved = F.col("references").isNull()
    result = rows.where(is_resolved).select(*columns)
    if unresolved_count:
        resolved_rows = _with_shared_strings(rows.where(~is_resolved), records)
        result = result.union(materialize(resolved_rows.select(*columns), "completed"))
    return DecodedSheets(
        file_statuses.select("source_file", "size_bytes", "opened", "error"), result
    )


def _with_shared_strings(rows: DataFrame, records: DataFrame) -> DataFrame:
    """Resolve shared string `references`. Strings that denote a missing value leave a null cell."""
    join_keys = ["source_file", "string_number"]
    shared_strings = records.dropna(subset="string_number").select(
        *join_keys, F.col("cells")[0].alias("text")
    )
    references = rows.select(
        *LINEAGE_COLUMNS, F.explode("references").alias("column", "string_number")
    )
    strings_by_row = (
        lookup_join(references, shared_strings, join_keys, "inner")
        .groupBy(*LINEAGE_COLUMNS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("column", "text"))).alias(
                "texts"
            )
        )
    )

    def resolve_cell(cell: Column, index: Column) -> Column:
        return F.coalesce(cell, F.try_element_at("texts", index))

    non_null_positions = F.transform(
        "cells", lambda cell, index: F.when(cell.isNotNull(), index + 1)
    )
    return (
        rows.join(strings_by_row, list(LINEAGE_COLUMNS), "left")
        .withColumn("cells", F.transform("cells", resolve_cell))
        .withColumn("cells", F.slice("cells", 1, F.array_max(non_null_positions)))
        .dropna(subset="cells")
    )
