"""List a folder of any size as a DataFrame of file names.

Spark's built-in file scan holds the entire listing in driver memory and omits hidden and zero-byte
files. This module paginates the listing and forwards each page immediately. Only names are listed;
sizes and modification times are fetched in parallel by the tasks that receive the names.
"""

import math
import os
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rosterflow.session import get_shuffle_partitions
from rosterflow.sources.files import Folder
from rosterflow.sources.scratch import materialize, create_scratch_folder
from rosterflow.sources.storage import SerializableFolder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILES_PER_TASK_SETTING = "spark.rosterflow.read.filesPerTask"

NAMES_PER_PAGE = 50_000
FILES_PER_TASK = 1000

_FILE_NAME_SCHEMA = "source_file string"
_FILE_METADATA_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "size_bytes": pa.int64(),
        "received_at": pa.timestamp("us", "UTC"),
        "wanted": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Listing:
    """A point-in-time listing of a `folder`.

    Attributes:
        entries: One row per `source_file`, with a `wanted` flag marking the files to read.
        size: The approximate entry count. Larger listings get more tasks rather than longer ones.
    """

    folder: SerializableFolder
    entries: DataFrame
    size: int = 0

    def __str__(self) -> str:
        return self.folder.path

    def map_files(
        self,
        func: Callable[[Iterator[dict]], Iterator[pa.RecordBatch]],
        schema: pa.Schema,
    ) -> DataFrame:
        """Repartition the entries and apply `func` to each partition to produce rows.

        For each entry, `func` receives the fields returned by `described`. Entries marked `wanted`
        also have `open`, a callable that opens the file or raises `ReadFailure`.
        """
        spark = self.entries.sparkSession
        folder = self.folder
        min_tasks = math.ceil(
            self.size / int(spark.conf.get(FILES_PER_TASK_SETTING, str(FILES_PER_TASK)))
        )
        num_tasks = max(
            spark.sparkContext.defaultParallelism,
            get_shuffle_partitions(spark),
            min_tasks,
        )
        return self.entries.repartition(num_tasks, "source_file").mapInArrow(
            lambda batches: func(_files(folder, batches)), from_arrow_schema(schema)
        )

    def described(self) -> DataFrame:
        """Return the entries with their current `size_bytes` and `received_at` metadata.

        No files are opened. Subfolders are included with size zero and `wanted` set to false, so
        reports show them as skipped. Entries deleted since listing have size zero and no timestamp.
        """
        return self.map_files(_file_metadata_batches, _FILE_METADATA_SCHEMA)


def list_folder(
    spark: SparkSession, folder: str, pattern: str, page_size: int = NAMES_PER_PAGE
) -> Listing:
    """List a folder non-recursively, marking names that match the glob `pattern` as `wanted`.

    A mounted folder is listed in a task. For other storage, only Hadoop's connectors support
    pagination, so the driver fetches pages and tasks write them. The listing is saved to shared
    storage so retried tasks see the same names. Raises `FileNotFoundError` for a missing folder.
    """
    source_folder = Folder(spark, folder)
    task_folder = source_folder.for_tasks()
    if source_folder.is_mounted:
        seed_df = spark.range(1, numPartitions=1)
        pages = seed_df.mapInArrow(
            lambda _: list_mounted_folder(task_folder.path, page_size),
            _FILE_NAME_SCHEMA,
        )
        names = materialize(pages, "listing")
    else:
        scratch_path = create_scratch_folder(spark, "listing")
        for page in source_folder.name_pages(page_size):
            page_df = spark.createDataFrame(pa.table({"source_file": page}))
            page_df.coalesce(1).write.mode("append").parquet(scratch_path)
        names = spark.read.schema(_FILE_NAME_SCHEMA).parquet(scratch_path)
    matches_pattern = F.col("source_file").rlike(source_folder.glob_as_regex(pattern))
    return Listing(
        task_folder, names.withColumn("wanted", matches_pattern), names.count()
    )


def list_mounted_folder(path: str, page_size: int) -> Iterator[pa.RecordBatch]:
    """Yield pages of names from a mounted folder. Invalid UTF-8 becomes replacement characters."""
    with os.scandir(path.encode()) as entries:
        while page := [
            entry.name.decode(errors="replace") for entry in islice(entries, page_size)
        ]:
            yield pa.record_batch({"source_file": page})


def _files(
    folder: SerializableFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    filesystem = folder.connect()
    for batch in batches:
        names = batch["source_file"].to_pylist()
        wanted_flags = batch["wanted"].to_pylist()
        for name, matches, file_info in zip(
            names, wanted_flags, folder.describe(filesystem, names)
        ):
            is_wanted = matches and file_info.type != FileType.Directory
            yield {
                "source_file": name,
                "size_bytes": file_info.size or 0,
                "received_at": file_info.mtime,
                "wanted": is_wanted,
                "open": partial(folder.open, filesystem, name) if is_wanted else None,
            }


def _file_metadata_batches(files: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while page := list(islice(files, NAMES_PER_PAGE)):
        yield pa.RecordBatch.from_pylist(page, _FILE_METADATA_SCHEMA)
