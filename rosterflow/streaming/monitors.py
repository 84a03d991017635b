"""Running aggregates over a stream of staging lines.

No watermark is set because files can arrive months late and must never be dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rosterflow.functions.dates import utc_date
from rosterflow.functions.numbers import total
from rosterflow.functions.periods import GRACE_PERIOD_DAYS, delay_days
from rosterflow.sources.tables import LINEAGE_COLUMNS
from rosterflow.sources.warehouse import Transaction, Warehouse
from rosterflow.streaming.changes import ChangeLog
from rosterflow.streaming.sink import build_transactional_writer

PERIOD_TOTALS = ChangeLog(
    "period_totals",
    "fecha date, sucursal string, line_count bigint, total_salary decimal(28,2), "
    "zero_salaries bigint, last_received timestamp",
    ("fecha", "sucursal"),
)
ARRIVAL_WINDOWS = "arrival_windows"


def period_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and salary totals by period and branch."""
    salary = F.col("sueldo_nominal")
    return lines.groupBy("fecha", "sucursal").agg(
        F.count("*").alias("line_count"),
        total(salary).alias("total_salary"),
        F.count_if(salary == 0).alias("zero_salaries"),
        F.max("received_at").alias("last_received"),
    )


def track_period_totals(warehouse: Warehouse, staging: DataFrame) -> DataStreamWriter:
    """Maintain `PERIOD_TOTALS`, deduplicating redelivered lines by source file and row.

    Deduplication keys and running totals are kept in Spark's state store, so batches read no tables.
    """
    totals = period_totals(staging.dropDuplicates(list(LINEAGE_COLUMNS)))
    return build_transactional_writer(
        totals, warehouse, PERIOD_TOTALS.table, PERIOD_TOTALS.append, "update"
    )


def aggregate_daily_arrivals(staging: DataFrame) -> DataFrame:
    """Aggregate row counts and delays since period end by UTC arrival `day`."""
    delay = delay_days(F.col("received_at"), F.col("fecha"))
    return staging.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.count("*").alias("row_count"),
        F.count_if(delay > GRACE_PERIOD_DAYS).alias("late_rows"),
        F.max(delay).alias("max_delay"),
        F.min("fecha").alias("oldest_period"),
    )


def arrival_windows(daily_arrivals: DataFrame, window_days: int = 7) -> DataFrame:
    """Roll up `aggregate_daily_arrivals` into windows of `window_days` days that slide by a day."""
    window_starts = F.explode(F.sequence(F.date_sub("day", window_days - 1), "day"))
    return (
        daily_arrivals.withColumn("window_start", window_starts)
        .groupBy("window_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("late_rows").alias("late_rows"),
            F.max("max_delay").alias("max_delay"),
            F.min("oldest_period").alias("oldest_period"),
        )
    )


def track_arrivals(warehouse: Warehouse, staging: DataFrame) -> DataStreamWriter:
    """Maintain `ARRIVAL_WINDOWS` from the staging stream.

    The stream's state is one row per day. A sliding window would copy every line seven times.
    """

    def write_batch(transaction: Transaction, daily_arrivals: DataFrame) -> None:
        transaction.replace(ARRIVAL_WINDOWS, arrival_windows(daily_arrivals))

    return build_transactional_writer(
        aggregate_daily_arrivals(staging),
        warehouse,
        ARRIVAL_WINDOWS,
        write_batch,
        "complete",
    )
