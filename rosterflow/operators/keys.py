"""Natural key matching and surrogate key generation."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.sources.scratch import materialize

# Existing ids at or above this are treated as sentinels. New ids stay below it and cannot overflow.
ID_CEILING = 2**62

# monotonically_increasing_id() has the row index in this many low bits and the partition id above.
_ROW_BITS = 33


def find_new_rows(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str], unique: bool = False
) -> DataFrame:
    """Return one row per key that is missing from `existing_df`, for an idempotent append.

    Deduplicates by keeping the smallest row per key. Set `unique` if the keys are already unique.
    """
    if not unique:
        df = (
            df.groupBy(*key)
            .agg(F.min(F.struct(*df.columns)).alias("_row"))
            .select("_row.*")
        )
    return df.join(existing_df.select(*key).distinct(), list(key), "left_anti")


def superseded(
    existing_df: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return `existing_df` with `updates_df` upserted, replacing all rows with a matching key."""
    unchanged_df = existing_df.join(
        updates_df.select(*key).distinct(), list(key), "left_anti"
    )
    return (
        unchanged_df.select(*existing_df.columns)
        .unionByName(updates_df)
        .to(existing_df.schema.toNullable())
    )


def max_id() -> Column:
    """Return an aggregate for the maximum non-sentinel `id`, with a lower bound of 0."""
    valid_id = F.when(F.col("id") < ID_CEILING, F.col("id"))
    return F.greatest(F.max(valid_id), F.lit(0))


def assign_sequential_ids(df: DataFrame, after: int = 0) -> tuple[DataFrame, int]:
    """Add a gapless `id` starting at `after` + 1, and return the DataFrame and the last id.

    Each id is the row's index in its partition, offset by the sizes of the preceding partitions.
    This avoids shuffling the rows and preserves their sort order. The rows are materialized before
    they are counted, so a task retry cannot change an id.
    """
    indexed_df = materialize(
        df.withColumn("id", F.monotonically_increasing_id()), "numbered"
    )
    partition_id = F.shiftright("id", _ROW_BITS)
    row_index = F.col("id") % 2**_ROW_BITS
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0) + 1)
    )
    *offsets, last_id = accumulate(ordered_sizes, initial=after)
    if last_id >= ID_CEILING:
        raise OverflowError("No unused ids are left")
    offset_array = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
        "array<bigint>"
    )
    return (
        indexed_df.withColumn(
            "id", F.get(offset_array, partition_id.cast("int")) + row_index + 1
        ),
        last_id,
    )


def with_new_ids(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Assign sequential ids starting after the `max_id` of `existing_df`."""
    return assign_sequential_ids(df, existing_df.agg(max_id()).first()[0])[0]


def id_by_key(df: DataFrame, id_name: str, **key: str) -> DataFrame:
    """Map each natural key to its id, using the lowest id for duplicate keys.

    Each keyword argument maps an output column name to its source key column.
    """
    key_columns = [F.col(source).alias(name) for name, source in key.items()]
    return df.groupBy(*key_columns).agg(F.min("id").alias(id_name))
