"""Tests for streaming job state across micro-batches and recovery from failures."""

import os
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from rosterflow.sources.files import Folder
from rosterflow.sources.tables import SCHEMAS
from rosterflow.sources.warehouse import Warehouse
from rosterflow.streaming import monitors, people, rosters
from rosterflow.streaming.changes import COMPACTION_SETTING
from rosterflow.streaming.replay import read_parquet_stream
from rosterflow.streaming.sink import run_available_now
from tests.support import (
    BRANCHES,
    assert_rows,
    frame,
    line,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def send(spark, tmp_path, warehouse):
    def append_and_process(job, rows, table="staging_lines"):
        feed_dir = str(tmp_path / "feed")
        frame(spark, table, rows).write.mode("append").parquet(feed_dir)
        run_available_now(
            job(warehouse, read_parquet_stream(spark, feed_dir, SCHEMAS[table]))
        )

    return append_and_process


@pytest.fixture(params=["1", "200"])
def compaction(spark, request):
    with settings(spark, {COMPACTION_SETTING: request.param}):
        yield


@pytest.fixture
def fail_once(monkeypatch):
    """Return a function that makes the next commit fail before or just after it is published."""
    original_publish = Folder.publish_text

    def inject_failure(after_publishing):
        def failing_publish(*args):
            monkeypatch.setattr(Folder, "publish_text", original_publish)
            if after_publishing:
                original_publish(*args)
            raise OSError("storage is away")

        monkeypatch.setattr(Folder, "publish_text", failing_publish)

    return inject_failure


@pytest.mark.parametrize("after_publishing", [False, True])
def test_totals_are_idempotent_on_retry_and_replay(
    warehouse, send, fail_once, after_publishing
):
    first = line("ANA PEREZ", 1, 100, source_row=1)
    second = line("EVA DIAZ", 1, 0, source_row=2)
    fail_once(after_publishing)
    with pytest.raises(StreamingQueryException, match="storage is away"):
        send(monitors.track_period_totals, [first, first])
    send(monitors.track_period_totals, [first, second])
    totals_df = monitors.PERIOD_TOTALS.read(warehouse.snapshot())
    assert collect_sorted_rows(
        totals_df, "line_count", "total_salary", "zero_salaries"
    ) == [(2, 100, 1)]


@pytest.mark.usefixtures("compaction")
def test_late_arriving_months_split_and_merge_intervals(spark, warehouse, send):
    job = partial(
        people.track_post_history, branches=frame(spark, "branches", BRANCHES)
    )

    def read_intervals():
        history_df = people.read_post_history(warehouse.snapshot()).filter(
            "name = 'ANA PEREZ'"
        )
        return history_df.select(F.month("start_date"), "title", "salary")

    send(job, [line("ANA PEREZ", 2, 10), line("ANA PEREZ", 4, 30), line("EVA DIAZ", 2)])
    assert_rows(read_intervals(), [(2, "AUXILIAR", 30)])
    send(job, [line("ANA PEREZ", 3, 50, posicion="GERENTE")])
    assert_rows(
        read_intervals(), [(2, "AUXILIAR", 10), (3, "GERENTE", 50), (4, "AUXILIAR", 30)]
    )
    send(
        job, [line("ANA PEREZ", month, 20, source_file="resent") for month in (1, 3, 4)]
    )
    assert_rows(read_intervals(), [(1, "AUXILIAR", 30)])
    assert people.read_post_history(warehouse.snapshot()).count() == 2


@pytest.mark.parametrize("job", ["totals", "records", "history", "genders"])
def test_rows_written_scale_with_batch_size_not_table_size(
    spark, tmp_path, warehouse, job
):
    table = "roster_lines" if job == "genders" else "staging_lines"
    feed_dir = str(tmp_path / "feed")
    job_fn = {
        "totals": monitors.track_period_totals,
        "records": people.track_people,
        "history": partial(
            people.track_post_history, branches=frame(spark, "branches", BRANCHES)
        ),
        "genders": rosters.track_genders,
    }[job]

    def run_batch_and_count_writes(num_rows, **overrides):
        raw_fields = (
            {"cantidad": "1", "sueldo_nominal": "5"} if job == "genders" else {}
        )
        template_df = frame(spark, table, [line("P X", 1, **overrides, **raw_fields)])
        df = template_df.withColumn(
            "source_row", F.explode(F.sequence(F.lit(1), F.lit(num_rows)))
        )
        key_cols = {
            "source_row": F.col("source_row").cast("long"),
            "nombres": F.hex("source_row"),
        }
        df.withColumns(key_cols).write.mode("append").parquet(feed_dir)
        before = warehouse.snapshot().folders()
        run_available_now(
            job_fn(warehouse, read_parquet_stream(spark, feed_dir, SCHEMAS[table]))
        )
        after = warehouse.snapshot().folders()
        assert before < after
        return sum(
            spark.read.parquet(f"{warehouse.root}/{path}").count()
            for path in after - before
        )

    run_batch_and_count_writes(100_000)
    assert (
        0
        < run_batch_and_count_writes(1000, source_file="ABRIL-2026", genero="F")
        <= 3000
    )


def test_compaction_keeps_one_row_per_key_plus_latest_changes(spark, warehouse, send):
    with settings(spark, {COMPACTION_SETTING: "2"}):
        for month in (1, 2, 3):
            send(people.track_people, [line("ANA PEREZ", month, month)])
    assert collect_sorted_rows(
        people.PERSON_RECORDS.changes(warehouse.snapshot()), "salary"
    ) == [(2,), (3,)]


def test_late_arriving_file_does_not_overwrite_newer_values(warehouse, send):
    send(people.track_people, [line("ANA PEREZ", 5, 300, posicion=None, estatus="")])
    send(people.track_people, [line("ANA PEREZ", 1, 100, genero="fem.")])
    person_df = people.PERSON_RECORDS.read(warehouse.snapshot())
    assert collect_sorted_rows(
        person_df, "posicion", "salary", "category", "gender"
    ) == [(None, 300, "FIJO", "F")]


@pytest.mark.usefixtures("compaction")
def test_backfills_gender_from_latest_trusted_record(warehouse, send):
    def ingest_and_read_january(filename, gender):
        row = {
            "source_file": filename,
            "nombres": "ANA",
            "apellidos": "PEREZ",
            "genero": gender,
        }
        send(rosters.track_genders, [row], "roster_lines")
        genders_df = rosters.LINE_GENDERS.read(warehouse.snapshot())
        return collect_sorted_rows(
            genders_df.filter(F.col("source_file") == "ENERO-2025"), "genero", "origin"
        )

    assert ingest_and_read_january("ENERO-2025", None) == [(None, "none")]
    assert ingest_and_read_january("ABRIL-2026", " F ") == [(" F ", "master")]
    assert ingest_and_read_january("MARZO-2026", "M") == [(" F ", "master")]
    own_gender_df = rosters.LINE_GENDERS.read(warehouse.snapshot()).filter(
        F.col("origin") == "own"
    )
    assert collect_sorted_rows(own_gender_df, "genero") == [("F",), ("M",)]
