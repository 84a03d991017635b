"""Periodic snapshots: latest-row selection and period-over-period comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest(
    value: Column | str, order_by: Sequence[str], where: Column | None = None
) -> Column:
    """Return an aggregate for `value` from the latest row by `order_by` that satisfies `where`.

    Unlike a ranking window, this aggregates map-side, so a hot key shuffles only one row per task.
    """
    sort_struct = F.struct(
        *order_by, (F.col(value) if isinstance(value, str) else value).alias("_value")
    )
    return F.max(sort_struct if where is None else F.when(where, sort_struct))["_value"]


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `columns` from the latest row for each key, as ordered by `order_by`."""
    latest_df = df.groupBy(*keys).agg(
        latest(F.struct(*columns), order_by).alias("_row")
    )
    return latest_df.select(*keys, "_row.*")


def distinct_dates(df: DataFrame, date_column: str) -> DataFrame:
    """Return one row with a sorted `dates` array, bounded in size by the number of calendar days."""
    return df.agg(F.sort_array(F.collect_set(date_column)).alias("dates"))


def build_period_calendar(df: DataFrame, date_column: str) -> DataFrame:
    """Return each distinct date with its zero-based `period_number`, `next_period` and `period_count`.

    The result has at most one row per calendar day, so it is marked for broadcast.
    """
    periods_df = distinct_dates(df, date_column).select(
        "dates", F.posexplode("dates").alias("period_number", date_column)
    )
    calendar_df = periods_df.select(
        date_column,
        "period_number",
        F.get("dates", F.col("period_number") + 1).alias("next_period"),
        F.size("dates").alias("period_count"),
    )
    return F.broadcast(calendar_df)


def compare_periods(
    df: DataFrame,
    calendar_df: DataFrame,
    key: str,
    date_column: str,
    columns: Sequence[str],
) -> DataFrame:
    """Pair each key's state in a period with its state in the previous period.

    `df` has one row per key and date. The result has one row per key and period in which the key
    is present or has just exited. It includes `period_number`, the structs `before` and `now` of
    `columns` (null when absent), and `seen_earlier` (whether the key was in any earlier period).
    """
    key_window = Window.partitionBy(key).orderBy("period_number")
    period_number = F.col("period_number")
    state = F.col("now")
    in_next_period = (
        F.lead(period_number).over(key_window).eqNullSafe(period_number + 1)
    )
    present_df = (
        df.select(key, date_column, F.struct(*columns).alias("now"))
        .join(calendar_df, date_column)
        .withColumns(
            {
                "before": F.when(
                    F.lag(period_number).over(key_window) == period_number - 1,
                    F.lag(state).over(key_window),
                ),
                "seen_earlier": F.lag(period_number).over(key_window).isNotNull(),
                "leaves": F.col("next_period").isNotNull() & ~in_next_period,
            }
        )
    )
    exit_flags = F.when(F.col("leaves"), F.lit([False, True])).otherwise(F.lit([False]))
    is_exit = F.col("gone")
    return present_df.withColumn("gone", F.explode(exit_flags)).select(
        key,
        F.when(is_exit, F.col("next_period"))
        .otherwise(F.col(date_column))
        .alias(date_column),
        (period_number + is_exit.cast("int")).alias("period_number"),
        F.when(is_exit, state).otherwise(F.col("before")).alias("before"),
        F.when(~is_exit, state).alias("now"),
        (is_exit | F.col("seen_earlier")).alias("seen_earlier"),
    )
