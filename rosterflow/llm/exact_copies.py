"""Exact deduplication by most-significant-digit radix partitioning.

All documents start in one group. Each pass splits unresolved groups by their next bytes, until a
group has one member or its texts are exhausted. Comparison uses the actual bytes, never hashes.
"""

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.joins import lookup_join
from rosterflow.session import short_lived_shuffles
from rosterflow.sources.scratch import materialize

# Grow the prefix each pass so long duplicates need few passes; cap it to bound the join key size.
_PREFIX_GROWTH_FACTOR = 16
_MAX_PREFIX_BYTES = 2**20

_OUTPUT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def exact_copy_groups(
    docs: DataFrame, keep: Sequence[str] = (), first_digit_bytes: int = 256
) -> DataFrame:
    """Group documents whose texts are exact duplicates, ignoring ASCII case.

    Returns one row per input row: `doc_id`, `keep_id` (the group's maximum id), `group_size`,
    a `kept` flag, and the passthrough columns in `keep`.

    Null text is treated as empty. Duplicate rows are all counted and get the same `kept` flag. A
    row with a null id is kept only if every id in its group is null. Empty input returns no rows.
    """
    passthrough_cols = [name for name in keep if name not in _OUTPUT_COLUMNS]
    unresolved = docs.select(
        "doc_id",
        F.struct("doc_id", *passthrough_cols).alias("carried"),
        F.lit(0).cast("long").alias("group"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("rest"),
    )
    resolved_dfs, prefix_bytes = [], first_digit_bytes
    with short_lived_shuffles(docs.sparkSession):
        while not (resolved_dfs and unresolved.isEmpty()):
            regrouped = materialize(_split_groups(unresolved, prefix_bytes), "radix")
            resolved_dfs.append(regrouped.filter(F.col("group").isNull()))
            unresolved = regrouped.filter(F.col("group").isNotNull()).select(
                *unresolved.columns
            )
            prefix_bytes = min(prefix_bytes * _PREFIX_GROWTH_FACTOR, _MAX_PREFIX_BYTES)
    return reduce(DataFrame.unionByName, resolved_dfs).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *(F.col("carried")[name].alias(name) for name in passthrough_cols),
    )


def _split_groups(df: DataFrame, prefix_bytes: int) -> DataFrame:
    """Split each `group` by the first `prefix_bytes` of `rest`, nulling both on resolved rows.

    Groups are counted by partial aggregation and joined back with a salted lookup join, so a
    large group is never collected in a single task.
    """
    # Latin-1 maps each byte to one character, even if the prefix ends inside a UTF-8 sequence.
    prefix = lower_ascii(F.decode(F.substring("rest", 1, prefix_bytes), "ISO-8859-1"))
    with_prefix = df.withColumn("digit", prefix)
    shared_prefixes = (
        with_prefix.groupBy("group", "digit")
        .agg(F.count("*").alias("members"), F.max("doc_id").alias("largest"))
        .filter(F.col("members") > 1)
        .withColumn(
            "child",
            F.when(F.length("digit") == prefix_bytes, F.monotonically_increasing_id()),
        )
    )
    with_suffix = with_prefix.withColumn(
        "rest", F.substr("rest", F.lit(prefix_bytes + 1))
    )
    joined = lookup_join(
        with_suffix,
        materialize(shared_prefixes, "digits"),
        ["group", "digit"],
        "left",
        ["doc_id"],
    )
    return joined.select(
        "doc_id",
        "carried",
        F.col("child").alias("group"),
        F.when(F.col("child").isNotNull(), F.col("rest")).alias("rest"),
        F.coalesce("largest", "doc_id").alias("keep_id"),
        F.coalesce("members", F.lit(1)).alias("group_size"),
    )
