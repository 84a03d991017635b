"""Tests that large jobs shuffle each line once and handle skewed names. All people are synthetic."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from rosterflow.identity.queries import standardized_position_history
from rosterflow.plans import careers
from rosterflow.plans.inputs import read_enriched_lines, read_staging
from rosterflow.profile import Profile
from rosterflow.sources.scratch import create_scratch_warehouse
from rosterflow.sources.tables import read_table
from rosterflow.streaming import people
from rosterflow.streaming.queries import stream_position_history
from rosterflow.streaming.replay import replay_table
from tests.support import (
    BRANCHES,
    assert_rows,
    line,
    month_end,
    collect_sorted_rows,
    settings,
    write_tables,
)
from tests.test_plan_shapes import get_formatted_plan

PERSON_MONTH_SHUFFLE_PATTERN = r"hashpartitioning\(.*name#\d+, (fecha|month)#"


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every table the test writes."""
    original_write = DataFrameWriter.parquet
    recorded_plans = []

    def record_plan_and_write(writer, *args):
        recorded_plans.append(get_formatted_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return recorded_plans


@pytest.fixture
def even(tmp_path):
    lines = [line(f"P{index} X", month) for index in range(200) for month in (1, 2, 3)]
    return write_tables(tmp_path, staging_lines=lines, branches=BRANCHES)


@pytest.fixture
def skewed(tmp_path):
    """Write tables where two names account for half the lines, spanning many posts or no valid post."""
    rng = random.Random(5)
    lines = [
        line(
            f"PLAZA {index % 4}" if index % 2 else f"P{rng.randrange(300)} X",
            rng.randint(1, 4),
            rng.randrange(1000),
            source_file=f"list-{rng.randrange(12)}",
            sucursal=rng.choice("1129"),
            posicion=f"T{rng.randrange(30 if index % 2 else 2)}",
            estatus=rng.choice(["FIJO", "TEMPORAL", "", *[None] * 20]),
            genero=rng.choice(["Masculino", "fem.", "m", "", *[None] * 20]),
            fecha_contratacion=rng.choice([month_end(-rng.randrange(1500)), None]),
        )
        for index in range(3000)
    ]
    return write_tables(tmp_path, staging_lines=lines + lines[:50], branches=BRANCHES)


def reference_history(lines_df):
    return careers.post_history(careers.post_runs(careers.post_months(lines_df)))


def test_micro_batch_shuffles_by_person_only(spark, even, plans):
    warehouse = create_scratch_warehouse(spark)
    branches_df = read_table(spark, even, "branches")
    staging_df = read_staging(spark, even)
    replay_table(
        staging_df, lambda df: people.track_post_history(warehouse, df, branches_df), 1
    )
    assert people.read_post_history(warehouse.snapshot()).count() == 200
    assert not re.search(PERSON_MONTH_SHUFFLE_PATTERN, "".join(plans))


def test_batches_too_large_to_broadcast_match_reference_history(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(people, "fits_broadcast", lambda names: False)
    expected = collect_sorted_rows(
        reference_history(read_enriched_lines(spark, skewed)), *careers.HISTORY_COLUMNS
    )
    assert_rows(stream_position_history(spark, skewed), expected)


def test_hot_key_is_preaggregated_to_two_rows_per_month(spark, skewed):
    months_df = careers.merge_post_months_by_person(
        careers.partial_post_months(read_enriched_lines(spark, skewed))
    )
    assert months_df.filter("name = 'PLAZA 1'").count() == 2 * 4


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_single_shuffle_runs_and_people_match_reference(spark, skewed, threshold):
    lines_df = read_enriched_lines(spark, skewed)
    profile = Profile(fall_back_on_category=True)
    reference_df = careers.post_runs(careers.post_months(lines_df))
    columns = [*reference_df.drop("payments").columns, "sort_array(payments)"]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        runs_df = careers.post_runs_with_attributes(lines_df)
        assert_rows(
            runs_df.selectExpr(*columns),
            collect_sorted_rows(reference_df.selectExpr(*columns)),
        )
        assert_rows(
            careers.people_from_runs(runs_df, profile),
            collect_sorted_rows(careers.people(lines_df, profile)),
        )


def test_standardized_history_avoids_person_month_shuffle(spark, even, plans):
    history_df = standardized_position_history(spark, even)
    assert not re.search(
        PERSON_MONTH_SHUFFLE_PATTERN, "".join([*plans, get_formatted_plan(history_df)])
    )
    expected = collect_sorted_rows(
        reference_history(read_enriched_lines(spark, even)), *careers.HISTORY_COLUMNS
    )
    assert_rows(history_df, expected)
