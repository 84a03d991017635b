"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rosterflow.sources.files import TemporaryFolder
from rosterflow.sources.warehouse import Warehouse

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary folder."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root is not None:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_folder = TemporaryFolder(spark, f"file:{tempfile.gettempdir()}", "rosterflow")
    context.setCheckpointDir(temp_folder.path)
    return context.getCheckpointDir()


def _create_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _shared_root(spark), label)
    if (scope := _scope.get()) is not None:
        scope.callback(folder.remove)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that lasts until the `scratch_scope` or application exits."""
    return _create_folder(spark, label).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. They must not be read afterwards."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse for running a job without modifying the real one."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute the DataFrame once, write it to Parquet and read it back.

    Downstream reads can prune columns, and the planner uses the actual size to pick a join strategy.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, label))


def materialize_steps(
    rows: DataFrame, steps: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Apply labelled transformations in order, materializing the result of each.

    Once a result is written, the step's scratch folders and the previous result are deleted, so at
    most two results are stored at a time. The source data of the input `rows` is not deleted.
    """
    previous_folder = None
    for label, step in steps:
        folder = _create_folder(rows.sparkSession, label)
        with scratch_scope():
            rows = _write_and_reload(step(rows), folder.path)
        if previous_folder is not None:
            previous_folder.remove()
        previous_folder = folder
    return rows


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
