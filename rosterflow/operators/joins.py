"""Skew-resistant joins and aggregations for data with hot keys on the large side."""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.text import first_matching_label
from rosterflow.session import get_shuffle_partitions
from rosterflow.sources.scratch import materialize
from rosterflow.sources.tables import LINEAGE_COLUMNS, estimated_bytes

# A key is hot if its row count exceeds the average shuffle partition size divided by this value.
_HOT_KEYS_PER_PARTITION = 4

# Salt buckets are hashed to partitions, so many small buckets are needed to balance the tasks.
_SALTS_PER_HOT_SHARE = 8

# Maximum number of items that Spark's frequent-items sketch can return.
_MAX_HOT_KEYS = 100_000


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def inputs_fit_broadcast(df: DataFrame) -> bool:
    """Check whether the total size of the plan's input tables is within the broadcast threshold.

    The planner multiplies the sizes of joined tables, which greatly overestimates lookup joins.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(sizes) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_columns: Sequence[str] = (),
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df`, which has one or a few rows per key.

    A lookup table within the broadcast threshold is left for Spark to broadcast. Otherwise each
    hot key is salted in proportion to its row count, and its lookup rows are replicated for every
    salt value. AQE skew join handling is not enough: it skips joins that reuse the partitioning
    of an aggregation, as most lookups here would.

    `how` is `left`, `inner`, `left_semi` or `left_anti`. `salt_columns` distinguish rows with the
    same key. They default to the lineage columns if present, or else all hashable columns.
    """
    hot_keys = None if fits_broadcast(lookup_df) else _find_hot_keys(df, keys)
    if not hot_keys:
        return df.join(lookup_df, list(keys), how)
    hash_lists = (
        (count, ", ".join(map(str, hashes))) for count, hashes in hot_keys.items()
    )
    num_salts = first_matching_label(
        [(count, F.expr(f"_key IN ({hashes})")) for count, hashes in hash_lists], 1
    )

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        return (
            side_df.withColumn("_key", F.xxhash64(*keys))
            .withColumn("_slice", num_salts)
            .drop("_key")
        )

    salted_df = with_salt_count(df).withColumn(
        "_slice", F.pmod(_salt(df, salt_columns), "_slice")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_slice").cast("long") - 1))
    cast_lookup_df = lookup_df.withColumns(
        {key: F.col(key).try_cast(df.schema[key].dataType) for key in keys}
    )
    replicated_df = with_salt_count(cast_lookup_df).withColumn("_slice", all_salts)
    return salted_df.join(replicated_df, [*keys, "_slice"], how).drop("_slice")


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = 1000
) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key.

    Each key's rows in `right` are hashed into blocks of about `block_rows`, and its rows in `left`
    are replicated to every block. This spreads the output for one key across many tasks.
    """
    block_counts_df = right.groupBy(*keys).agg(
        F.ceil(F.count("*") / block_rows).alias("_blocks")
    )
    block_counts_df = materialize(
        block_counts_df.filter(F.col("_blocks") > 1), "blocks"
    )
    if block_counts_df.isEmpty():
        return lookup_join(left, right, keys, "inner")
    num_blocks = F.coalesce("_blocks", F.lit(1))
    join_keys = [*keys, "_block"]
    block_id = F.pmod(F.xxhash64(*right.columns), num_blocks)
    all_block_ids = F.sequence(F.lit(0), num_blocks - 1)
    salted_df = lookup_join(right, block_counts_df, keys).withColumn("_block", block_id)
    replicated_df = lookup_join(left, block_counts_df, keys).withColumn(
        "_block", F.explode(all_block_ids)
    )
    # The join can fan out heavily, so set the partition count rather than size tasks by their input.
    repartitioned_df = replicated_df.repartition(
        get_shuffle_partitions(left.sparkSession), *left.columns, "_block"
    )
    return lookup_join(
        repartitioned_df.drop("_blocks"), salted_df.drop("_blocks"), join_keys, "inner"
    ).drop("_block")


def repartition_by_key(
    df: DataFrame, key: str, pre_aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by `key` once, so later aggregations and windows on it can reuse the shuffle.

    Rows with hot keys first pass through `pre_aggregate`, so that no task receives them all. It
    must return few rows per key, keep the same columns, and leave downstream results unchanged.
    """
    hashes = [
        str(value) for values in _find_hot_keys(df, [key]).values() for value in values
    ]
    if hashes:
        is_hot = F.expr(f"xxhash64(`{key}`) IN ({', '.join(hashes)})")
        df = df.filter(~is_hot).unionByName(pre_aggregate(df.filter(is_hot)))
    return df.repartition(key)


def _salt(df: DataFrame, salt_columns: Sequence[str]) -> Column:
    """Return a hash that is stable across task retries. The partition id spreads duplicate rows."""
    if not salt_columns:
        hashable_columns = [name for name, dtype in df.dtypes if "map<" not in dtype]
        salt_columns = (
            LINEAGE_COLUMNS
            if set(LINEAGE_COLUMNS) <= set(hashable_columns)
            else hashable_columns
        )
    return F.xxhash64(F.spark_partition_id(), *salt_columns)


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, list[int]]:
    """Return hot key hashes, grouped by the number of salts they need (always a power of two).

    A hot key has over 1 / `top_k` of the rows, so there are at most about `top_k`. Each partition
    finds its frequent keys with a sketch, so rare keys are never shuffled. The hashes are collected
    eagerly; left in the query plan, they would multiply its size with each additional lookup.
    """
    top_k = min(
        _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_HOT_KEYS
    )
    hashes_df = df.select(
        F.spark_partition_id().alias("part"), F.xxhash64(*keys).alias("key")
    )
    sketches_df = hashes_df.groupBy("part").agg(
        F.expr(f"approx_top_k(key, {top_k}, {10 * top_k})").alias("frequent"),
        F.struct(
            F.lit(None).cast("long").alias("item"), F.count("*").alias("count")
        ).alias("all"),
    )
    counts_df = (
        sketches_df.select(F.inline(F.array_append("frequent", F.col("all"))))
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )
    top_counts = dict(counts_df.orderBy(F.desc("count"), "item").take(top_k + 1))
    total_rows = top_counts.pop(None, 0)
    hot_keys = defaultdict(list)
    for key_hash, count in top_counts.items():
        if count * top_k > total_rows and count > 1:
            num_salts = (
                min(_SALTS_PER_HOT_SHARE * top_k, total_rows) * count // total_rows
            )
            hot_keys[2 ** (num_salts - 1).bit_length()].append(key_hash)
    return hot_keys
