"""Pair each document with the next one without a single-partition sort of the corpus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rosterflow.session import get_shuffle_partitions
from rosterflow.sources.scratch import materialize

RANGE_BYTES = 32 * 2**20

# Keys sampled per range to balance partition sizes, capped at one million in total.
_SAMPLES_PER_RANGE = 200
_MAX_SAMPLES = 10**6

# Estimated per-row overhead, excluding the text.
_ROW_BYTES = 200

_SORT_KEY_SCHEMA = "struct<known boolean, doc_id long, tie long>"


def with_next_row(
    docs: DataFrame, columns: Sequence[str], range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return `doc_id`, `columns` and a `next` struct of the next row's `columns` by descending id.

    The last row wraps around to the first, so a single row is paired with itself. Ties on id are
    broken by a hash of `text`, and null ids sort last. Empty input returns no rows.

    Rows are range-partitioned on sampled keys, with at most about `range_bytes` of text per task.
    Rows with the same id may span partitions. The first row of each range is also replicated to the
    end of the next higher range, so only one shuffle is needed.
    """
    doc_id = F.col("doc_id").cast("long")
    sort_key = F.struct(
        doc_id.isNotNull(), F.coalesce(doc_id, F.lit(0)), F.xxhash64("text")
    ).cast(_SORT_KEY_SCHEMA)
    bounds = _sample_range_bounds(docs, sort_key, range_bytes)
    field_csvs = (
        ",".join(str(int(bound[field])) for bound in bounds) or "0"
        for field in range(3)
    )
    bounds_col = F.arrays_zip(*(F.split(F.lit(csv), ",") for csv in field_csvs)).cast(
        f"array<{_SORT_KEY_SCHEMA}>"
    )

    range_id = F.col("range")
    replica_flag = F.col("guest")
    num_ranges = max(len(bounds), 1)
    is_upper_bound = F.get(bounds_col, range_id) == F.col("key")
    partitioned = (
        docs.select("doc_id", F.struct(*columns).alias("row"), sort_key.alias("key"))
        .withColumn("range", _count_below(bounds_col, num_ranges, F.col("key")))
        .withColumn(
            "guest",
            F.explode(F.when(is_upper_bound, F.lit([0, 1])).otherwise(F.lit([0]))),
        )
        .withColumn("range", (range_id + replica_flag) % num_ranges)
        .repartitionById(num_ranges, "range")
    )
    window = Window.partitionBy("range").orderBy("guest", F.desc("key"))
    paired = partitioned.withColumn("next", F.lead("row").over(window))
    return paired.filter(replica_flag == 0).select("doc_id", "row.*", "next")


def _sample_range_bounds(
    docs: DataFrame, sort_key: Column, range_bytes: int
) -> list[Row]:
    """Return the inclusive upper bound of each range, ascending, from a size-weighted sample."""
    row_size = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
    sizes = materialize(
        docs.select(sort_key.alias("key"), row_size.alias("size")), "sizes"
    )
    total_bytes, max_key = sizes.agg(F.sum("size"), F.max("key")).first()
    if total_bytes is None:
        return []
    num_ranges = max(
        get_shuffle_partitions(docs.sparkSession), total_bytes // range_bytes
    )
    samples_per_range = max(min(_SAMPLES_PER_RANGE, _MAX_SAMPLES // num_ranges), 1)
    is_sampled = F.pmod(
        F.xxhash64("key"), F.lit(total_bytes // (num_ranges * samples_per_range) + 1)
    ) < F.col("size")
    sample = sorted(
        row.key for row in sizes.filter(is_sampled).select("key").distinct().collect()
    )
    return sorted(
        {
            max_key,
            *(
                sample[len(sample) * n // num_ranges]
                for n in range(1, num_ranges)
                if sample
            ),
        }
    )


def _count_below(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements of an ascending array that are less than `value`, using binary search."""
    strides = F.lit([2**power for power in reversed(range(size.bit_length()))])

    def advance(acc: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, acc + stride - 1) < value, acc + stride
        ).otherwise(acc)

    return F.aggregate(strides, F.lit(0), advance)
