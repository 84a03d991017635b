"""Tests for atomic multi-table transactions and scratch storage."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rosterflow.session import run_concurrently
from rosterflow.sources import scratch
from rosterflow.sources.warehouse import Warehouse
from tests.support import assert_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a warehouse"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key int, value string"
    ).coalesce(1)


def test_transaction_commits_writes_atomically_on_exit(warehouse, pairs):
    with warehouse.transaction() as transaction:
        transaction.replace("one", pairs((1, "a")))
        transaction.append("two", transaction.read("one"))
        assert warehouse.snapshot().tables == []
    assert warehouse.snapshot().tables == ["one", "two"]
    assert_rows(warehouse.read("two"), [(1, "a")])


def test_failed_transaction_rolls_back_and_orphaned_folder_is_listed(warehouse, pairs):
    with warehouse.transaction() as transaction:
        transaction.replace("table", pairs((1, "a")))
    with pytest.raises(RuntimeError), warehouse.transaction() as transaction:
        transaction.append("table", pairs((2, "b")))
        raise RuntimeError
    assert_rows(warehouse.read("table"), [(1, "a")])
    [orphaned_folder] = warehouse.unused_folders()
    assert Path(orphaned_folder).is_dir()


def test_overwrites_only_selected_buckets_and_preserves_earlier_snapshots(
    warehouse, pairs
):
    def write(rows, overwrite_buckets=()):
        with warehouse.transaction() as transaction:
            transaction.write_buckets(
                "table", pairs(*rows), F.col("key") % 11, overwrite_buckets
            )

    write([(0, "first"), (0, "twice"), (1, "one"), (10, "ten")])
    write([(0, "new"), (21, "added")], overwrite_buckets=[0, 1])
    assert_rows(warehouse.read("table"), [(0, "new"), (10, "ten"), (21, "added")])
    assert_rows(warehouse.snapshot().read("table", buckets=[0, 1]), [(0, "new")])
    assert_rows(
        warehouse.snapshot(1).read("table", buckets=[0]), [(0, "first"), (0, "twice")]
    )
    assert warehouse.unused_folders() == []


def test_concurrent_write_conflict_fails_second_commit(warehouse, pairs):
    with pytest.raises(FileExistsError), warehouse.transaction() as slow_transaction:
        slow_transaction.replace("table", pairs((1, "slow")))
        with warehouse.transaction() as quick_transaction:
            quick_transaction.replace("table", pairs((1, "quick")))
    assert_rows(warehouse.read("table"), [(1, "quick")])


def test_missing_table_reads_as_empty_only_with_schema(warehouse):
    assert warehouse.read("table", "key int").isEmpty()
    with pytest.raises(LookupError):
        warehouse.read("table")


def test_materialize_writes_to_configured_checkpoint_folder(spark):
    [file] = scratch.materialize(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    assert spark.conf.get(scratch.CHECKPOINT_SETTING) in file


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    def create_folder():
        return Path(scratch.create_scratch_folder(spark, "test").removeprefix("file:"))

    unscoped_folder = create_folder()
    with scratch.scratch_scope():
        scoped_folders = [create_folder(), *run_concurrently(spark, create_folder)]
        assert all(folder.is_dir() for folder in scoped_folders)
    assert unscoped_folder.is_dir() and not any(
        folder.exists() for folder in scoped_folders
    )


def test_materialize_steps_keeps_only_input_and_final_result(
    spark, tmp_path, monkeypatch
):
    input_df = scratch.materialize(spark.range(3), "given")
    labels_per_step = []

    def list_scratch_labels():
        return sorted(folder.name.partition("-")[0] for folder in tmp_path.iterdir())

    def double_ids(df):
        labels_per_step.append(list_scratch_labels())
        return scratch.materialize(df, "helper").withColumn("id", F.col("id") * 2)

    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path))
    result_df = scratch.materialize_steps(
        input_df, [(label, double_ids) for label in "abc"]
    )
    assert [*labels_per_step, list_scratch_labels()] == [
        ["a"],
        ["a", "b"],
        ["b", "c"],
        ["c"],
    ]
    assert_rows(result_df, [(0,), (8,), (16,)])
    assert input_df.count() == 3
