"""Replay a stored table through a streaming job for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rosterflow.sources.archive import unpack
from rosterflow.sources.files import MAX_FILE_AGE, Folder
from rosterflow.sources.scratch import create_scratch_folder
from rosterflow.streaming.sink import run_available_now

DEFAULT_NUM_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files in a folder and its subfolders as a stream."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE)
    return reader.schema(schema).parquet(folder)


def _assign_batch(num_batches: int) -> Column:
    """Assign files to batches by a hash of their name, so that months arrive out of order."""
    return F.pmod(F.xxhash64("source_file"), F.lit(num_batches))


def replay_table(
    df: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay all rows through a job in batches, restarting it from its checkpoint for each."""
    spark = df.sparkSession
    staging_dir = Folder(spark, f"{create_scratch_folder(spark, 'depot')}/rows")
    input_dir = Folder(spark, create_scratch_folder(spark, "feed"))
    df.withColumn("delivery", _assign_batch(num_batches)).write.parquet(
        staging_dir.path, None, "delivery"
    )
    for name in sorted(staging_dir.names()):
        if name.startswith("delivery="):
            staging_dir.move(name, input_dir)
            run_available_now(
                job(read_parquet_stream(spark, input_dir.path, df.schema))
            )


def replay_archive(
    archive: DataFrame,
    job: Callable[[str], DataStreamWriter],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Unpack an archive into a watched folder in batches, restarting the job for each."""
    inbox = create_scratch_folder(archive.sparkSession, "inbox")
    for batch_index in range(num_batches):
        unpack(archive.filter(_assign_batch(num_batches) == batch_index), inbox)
        run_available_now(job(inbox))
