"""Validity intervals: `start_date` and `end_date` are inclusive, and a null end is open-ended.

The window operators expect one row per key and date, so the date range bounds the rows per key.
They all partition by the same key and share one shuffle when chained.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.dates import month_number, previous_day


def previous_value(value: Column | str, key: str, date_col: str) -> Column:
    """Return the value from the key's previous row regardless of date gaps, or null if none."""
    return F.lag(value).over(Window.partitionBy(key).orderBy(date_col))


def mark_runs(df: DataFrame, key: str, date_col: str, value_col: str) -> DataFrame:
    """Add the `start_date` of each row's run of consecutive equal values. A, B, A is three runs.

    Nulls are forward-filled. Rows before the first non-null value have a null `start_date`.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    last_value = F.last(value_col, ignorenulls=True)
    is_run_start = F.col(value_col).isNotNull() & ~F.col(value_col).eqNullSafe(
        last_value.over(preceding_window)
    )
    return df.withColumn(
        "start_date", F.when(is_run_start, F.col(date_col))
    ).withColumns(
        {
            "start_date": F.max("start_date").over(running_window),
            value_col: last_value.over(running_window),
        }
    )


def collapse_runs(
    df: DataFrame, key: str, date_col: str, value_col: str, *measures: Column
) -> DataFrame:
    """Return one row per run of equal values, with its `start_date` and the given aggregates."""
    return (
        mark_runs(df, key, date_col, value_col)
        .groupBy(key, "start_date", value_col)
        .agg(*measures)
    )


def close_intervals(runs: DataFrame, key: str) -> DataFrame:
    """Set `end_date` to the day before the key's next `start_date`, or null if there is none."""
    next_start = F.lead("start_date").over(
        Window.partitionBy(key).orderBy("start_date")
    )
    return runs.withColumn("end_date", previous_day(next_start))


def covers(day: Column) -> Column:
    """Return whether the row's interval contains `day`."""
    end = F.col("end_date")
    return (F.col("start_date") <= day) & (end.isNull() | (end >= day))


def intervals_as_of(
    intervals: DataFrame, key: str, dates: Column, columns: Sequence[str] = ()
) -> DataFrame:
    """Build a map `held` per key, from each date in the `dates` array to its active interval.

    Intervals may overlap: `covering` counts the active ones, and `row` has the `start_date`, `id`
    and `columns` of the latest by (`start_date`, `id`). This turns a point-in-time join into an
    equi-join on the key, avoiding a many-to-many join between a hot key's rows and intervals.
    Intervals covering the same dates are merged first, so `dates` bounds the list size per key.
    """
    spans = (
        intervals.filter(F.col(key).isNotNull())
        .withColumn("_dates", dates)
        .withColumn("_dates", F.filter("_dates", covers))
        .groupBy(
            key,
            F.array_min("_dates").alias("first"),
            F.array_max("_dates").alias("last"),
        )
        .agg(
            F.max(F.struct("start_date", "id", *columns)).alias("newest"),
            F.count("*").alias("n"),
        )
        .groupBy(key)
        .agg(F.collect_list(F.struct("newest", "n", "first", "last")).alias("spans"))
    )

    def get_active_spans(day: Column) -> Column:
        return F.filter("spans", lambda span: day.between(span["first"], span["last"]))

    def resolve_overlaps(_: Column, active: Column) -> Column:
        active_count = F.aggregate(
            active["n"], F.lit(0).cast("bigint"), lambda acc, n: acc + n
        )
        return F.struct(
            F.array_max(active["newest"]).alias("row"), active_count.alias("covering")
        )

    by_date = F.map_from_arrays("_dates", F.transform("_dates", get_active_spans))
    latest_by_date = F.transform_values(
        F.map_filter(by_date, lambda _, active: F.size(active) > 0), resolve_overlaps
    )
    return spans.withColumn("_dates", dates).select(key, latest_by_date.alias("held"))


def changed_dates(
    before: DataFrame, after: DataFrame, key: str, dates: Column
) -> DataFrame:
    """Return each `date` in the `dates` array that an interval covers in only one of two versions.

    On all other dates, `intervals_as_of` returns the same IDs for both. Intervals are identified by
    `id`, key and `start_date`. Unchanged intervals cancel out before the dates are exploded.
    """
    interval_keys = ["id", key, "start_date"]

    def add_sign(df: DataFrame, sign: int) -> DataFrame:
        return df.select(*interval_keys, "end_date", F.lit(sign).alias("sign"))

    def get_net_changes(df: DataFrame, column: str) -> DataFrame:
        return (
            df.groupBy(*interval_keys, column)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
        )

    changed_intervals = get_net_changes(
        add_sign(before, -1).union(add_sign(after, 1)), "end_date"
    )
    covered_date = F.explode(F.filter("_dates", covers))
    interval_dates = changed_intervals.withColumn("_dates", dates).withColumn(
        "date", covered_date
    )
    return get_net_changes(interval_dates, "date").select("date").distinct()


def effective_month_ranges(
    intervals: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Split each key's intervals into non-overlapping month ranges, evaluated at month end.

    A range runs from month number `first` (inclusive) to `stop` (exclusive, null if open-ended).
    Its `row` is as in `intervals_as_of`. Cost scales with the interval count, not months spanned.
    """
    first = month_number(F.col("start_date"))
    stop = month_number(F.date_add("end_date", 1))
    spans = (
        intervals.filter(F.col(key).isNotNull())
        .groupBy(key, first.alias("first"), stop.alias("stop"))
        .agg(F.max(F.struct("start_date", "id", *columns)).alias("row"))
        .groupBy(key)
        .agg(F.collect_list(F.struct("row", "first", "stop")).alias("spans"))
    )

    def build_range(month: Column, index: Column) -> Column:
        def is_active(span: Column) -> Column:
            return (span["first"] <= month) & (
                span["stop"].isNull() | (month < span["stop"])
            )

        latest_row = F.array_max(F.filter("spans", is_active))["row"]
        next_boundary = F.get("changes", index + 1)
        return F.struct(
            month.alias("first"), next_boundary.alias("stop"), latest_row.alias("row")
        )

    boundaries = F.sort_array(
        F.array_compact(F.array_union("spans.first", "spans.stop"))
    )
    ranges = F.inline(F.transform("changes", build_range))
    ranges_df = spans.withColumn("changes", boundaries).select(key, ranges)
    return ranges_df.filter(F.col("row").isNotNull())
