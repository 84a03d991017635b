"""Replay a folder of Parquet tables through the streaming jobs, restarting them between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from rosterflow.plans.inputs import read_staging
from rosterflow.sources.scratch import create_scratch_warehouse
from rosterflow.sources.tables import SCHEMAS, read_table
from rosterflow.streaming import monitors, people, rosters
from rosterflow.streaming.replay import replay_archive, replay_table


def stream_period_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the staging lines and return the totals per period and branch."""
    warehouse = create_scratch_warehouse(spark)
    staging = read_staging(spark, folder)
    replay_table(staging, partial(monitors.track_period_totals, warehouse))
    return monitors.PERIOD_TOTALS.read(warehouse.snapshot())


def stream_arrival_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the staging lines and return rolling seven-day arrival counts."""
    warehouse = create_scratch_warehouse(spark)
    staging = read_staging(spark, folder)
    replay_table(staging, partial(monitors.track_arrivals, warehouse))
    windows = monitors.arrival_windows(monitors.aggregate_daily_arrivals(staging))
    return warehouse.read(monitors.ARRIVAL_WINDOWS, windows.schema)


def stream_employee_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the staging lines and return each employee's current record."""
    warehouse = create_scratch_warehouse(spark)
    staging = read_staging(spark, folder)
    replay_table(staging, partial(people.track_people, warehouse))
    return people.PERSON_RECORDS.read(warehouse.snapshot())


def stream_position_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the staging lines and return each employee's position history as intervals."""
    warehouse = create_scratch_warehouse(spark)
    branches = read_table(spark, folder, "branches")
    job = partial(people.track_post_history, warehouse, branches=branches)
    replay_table(read_staging(spark, folder), job)
    return people.read_post_history(warehouse.snapshot())
