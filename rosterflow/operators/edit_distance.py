"""An exact edit distance join that uses blocking to avoid comparing all pairs.

If a text is split into k + 1 segments, k edits leave at least one unchanged and near its original
position (Li et al., "Pass-Join", 2011). Texts are therefore compared only within blocks that share
a segment.

Frequent segments, such as a popular given name, produce oversized blocks. Short texts in those
blocks are joined on deletion variants instead: two texts within k edits become equal when at most
k characters are deleted from each. Long texts have too many variants, so their shared segment is
removed, which keeps a matching pair within k edits. Segment blocking is then repeated on the span
where the remainders differ, until the blocks are small. No matches are dropped or capped.

At two or more edits, a name has hundreds of variants, and more names fall into oversized blocks as
a table grows. A stricter filter therefore runs first: of k + 3 segments, three must be unchanged.
Few texts share three segments, and only blocks that are still oversized use the methods above.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from functools import reduce
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.joins import lookup_join
from rosterflow.session import get_shuffle_partitions
from rosterflow.sources.scratch import materialize

MAX_BLOCK_SIZE = 64
MAX_VARIANTS = 500

_MATCHING_SEGMENTS = 3

# Smaller distances yield few deletion variants; larger ones yield too many segment placements.
_MULTI_SEGMENT_DISTANCES = (2, 3)


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    max_distance: int,
    within: Sequence[str] = (),
    crowded_block: int = MAX_BLOCK_SIZE,
    max_variants: int = MAX_VARIANTS,
) -> DataFrame:
    """Return all (`left_text`, `right_text`) pairs within `max_distance`, with their `distance`.

    Both inputs need a `text` column. Pairs must match on the non-null join keys `within`, which
    are included in the result. An edit inserts, deletes or replaces one code point. Blocks with
    more than `crowded_block` texts on one side are split further, and a text with at most
    `max_variants` deletion variants counts as short. Both settings affect only performance.
    """
    candidates, sides = [], [left, right]
    if max_distance in _MULTI_SEGMENT_DISTANCES:
        matches, sides = _multi_segment_join(
            left, right, max_distance, within, crowded_block
        )
        candidates.append(matches)
    if sides:
        candidates += _single_segment_candidates(
            *sides, max_distance, within, crowded_block, max_variants
        )
    return _verify_candidates(candidates, max_distance)


def _multi_segment_join(
    left: DataFrame,
    right: DataFrame,
    max_distance: int,
    within: Sequence[str],
    crowded_block: int,
) -> tuple[DataFrame, list[DataFrame]]:
    """Return matches from small blocks, and each side's texts from shared oversized blocks."""
    block = [*within, "_block"]
    sides = {"left_text": left, "right_text": right}
    # Probe with the smaller side, since each probe is expanded to every possible segment shift.
    smaller, larger = sorted(sides, key=lambda name: sides[name].count())
    probes = _blocks(
        sides[smaller], within, max_distance, _probe_placements(max_distance)
    )
    indexed = _blocks(
        sides[larger], within, max_distance, _index_placements(max_distance)
    )
    oversized = indexed.groupBy(*block).count().filter(F.col("count") > crowded_block)
    oversized = materialize(oversized.drop("count"), "crowded")
    remaining = {}
    if not oversized.isEmpty():
        hot_probes = materialize(
            lookup_join(probes, oversized, block, "left_semi"), "met"
        )
        hot_indexed = lookup_join(indexed, oversized, block, "left_semi")
        hot_indexed = lookup_join(
            hot_indexed, hot_probes.select(*block).distinct(), block, "left_semi"
        )
        for name, texts in ((smaller, hot_probes), (larger, hot_indexed)):
            remaining[name] = materialize(texts.drop("_block").distinct(), "remaining")
        indexed = lookup_join(indexed, oversized, block, "left_anti")
    # Both sides are many times larger than Spark estimates, so neither should be broadcast.
    indexed = indexed.withColumnRenamed("text", larger).hint("merge")
    pairs = lookup_join(
        probes.withColumnRenamed("text", smaller), indexed, block, "inner"
    )
    matches = pairs.filter(F.levenshtein(*sides, max_distance) >= 0).select(
        *within, *sides
    )
    return matches, [remaining[name] for name in sides if remaining]


def _index_placements(max_distance: int) -> list[tuple[int, ...]]:
    choices = combinations(range(max_distance + _MATCHING_SEGMENTS), _MATCHING_SEGMENTS)
    return [(0, *selected, *[0] * _MATCHING_SEGMENTS) for selected in choices]


def _probe_placements(max_distance: int) -> list[tuple[int, ...]]:
    """List placements for all assignments of edits (length delta -1, 0 or 1) to segments."""
    segments = range(max_distance + _MATCHING_SEGMENTS)
    placements = set()
    for edits in combinations_with_replacement(
        product(segments, (-1, 0, 1)), max_distance
    ):
        by_distance = sorted(
            segments, key=lambda segment: min(abs(segment - i) for i, _ in edits)
        )
        selected = sorted(by_distance[max_distance:])
        shifts = (
            sum(delta for i, delta in edits if i < segment) for segment in selected
        )
        placements.add((sum(delta for _, delta in edits), *selected, *shifts))
    return sorted(placements)


def _blocks(
    texts: DataFrame,
    within: Sequence[str],
    max_distance: int,
    placements: list[tuple[int, ...]],
) -> DataFrame:
    """Emit a `_block` key for each `text` and placement `(length_delta, *segments, *shifts)`.

    Segment boundaries use the text length minus `length_delta`, then move right by their shift.
    """
    placements_sql = ", ".join(f"array{placement}" for placement in placements)
    placement_col = F.col("_place")
    length = F.col("_length") - placement_col[0]
    key_parts = [length]
    for i in range(1, _MATCHING_SEGMENTS + 1):
        segment, shift = placement_col[i], placement_col[i + _MATCHING_SEGMENTS]
        start, end = (
            (length * n / (max_distance + _MATCHING_SEGMENTS)).cast("int")
            for n in (segment, segment + 1)
        )
        key_parts += [segment, F.substring("text", start + shift + 1, end - start)]
    return (
        texts.select(*within, "text", F.length("text").alias("_length"))
        .withColumn("_place", F.explode(F.expr(f"array({placements_sql})")))
        .filter(length >= 0)
        .select(*within, "text", F.xxhash64(*key_parts).alias("_block"))
    )


def _single_segment_candidates(
    left: DataFrame,
    right: DataFrame,
    max_distance: int,
    within: Sequence[str],
    crowded_block: int,
    max_variants: int,
) -> list[DataFrame]:
    """Return candidate DataFrames that together contain every match, regardless of block size."""
    block = [*within, "_block"]
    initial_columns = dict.fromkeys(("_block", "_head", "_tail"), F.lit(0))
    probes, indexed = (
        side.select(*within, "text", "text")
        .toDF(*within, name, "_rest")
        .withColumns(initial_columns)
        for side, name in ((left, "left_text"), (right, "right_text"))
    )
    candidates = []
    while True:
        probes = _probe_segments(probes, max_distance)
        indexed = _index_segments(indexed, max_distance)
        oversized = materialize(
            _find_oversized_blocks(indexed, block, crowded_block, max_distance),
            "crowded",
        )
        if oversized.isEmpty():
            candidates.append(
                _find_candidate_pairs(probes, indexed, block, max_distance)
            )
            return candidates
        small_block_rows = lookup_join(indexed, oversized, block, "left_anti")
        candidates.append(
            _find_candidate_pairs(probes, small_block_rows, block, max_distance)
        )
        probes = lookup_join(probes, oversized, block, "inner")
        if len(candidates) == 1:
            max_short_length = _max_short_text_length(max_distance, max_variants)
            is_short = F.length("right_text") <= max_short_length
            length = F.length("left_text")
            short_indexed = lookup_join(
                indexed.filter(is_short), oversized, block, "left_semi"
            )
            short_probes = probes.filter(length <= max_short_length + max_distance)
            candidates.append(
                _sharing_a_variant(short_probes, short_indexed, within, max_distance)
            )
            probes = probes.filter(length > max_short_length - max_distance)
            indexed = indexed.filter(~is_short)
            pending_blocks = (
                lookup_join(indexed, oversized, block, "left_semi")
                .select(*block)
                .distinct()
            )
            pending_blocks = materialize(pending_blocks, "unsettled")
            if pending_blocks.isEmpty():
                return candidates
            probes = lookup_join(probes, pending_blocks, block, "left_semi")
        probes = materialize(probes.distinct(), "probes")
        probed_blocks = probes.select(*oversized.columns).distinct()
        indexed = materialize(
            lookup_join(indexed, probed_blocks, block, "inner"), "indexed"
        )


def _max_short_text_length(max_distance: int, max_variants: int) -> int:
    def count_variants(length: int) -> int:
        return sum(
            math.comb(length, deletions) for deletions in range(max_distance + 1)
        )

    return bisect_right(range(max_variants), max_variants, key=count_variants) - 1


def _sharing_a_variant(
    probes: DataFrame, indexed: DataFrame, within: Sequence[str], max_distance: int
) -> DataFrame:
    """Return pairs that become equal after deleting up to `max_distance` characters from each."""

    def generate_variants(side: DataFrame, text_col: str) -> DataFrame:
        # Repartition explicitly: each text explodes into many rows, so input size is misleading.
        texts = side.select(*within, text_col).repartition(
            get_shuffle_partitions(side.sparkSession), text_col
        )
        df = texts.distinct().withColumns(
            {"_rest": F.col(text_col), "_at": F.length(text_col) + 1}
        )
        for _ in range(max_distance):
            position = F.explode(
                F.sequence(F.lit(0), F.greatest(F.col("_at") - 1, F.lit(0)))
            )
            variant = F.when(F.col("_at") > 0, F.overlay("_rest", F.lit(""), "_at", 1))
            df = df.withColumn("_at", position).withColumn(
                "_rest", F.coalesce(variant, "_rest")
            )
        return df.select(*within, text_col, F.xxhash64("_rest").alias("_variant"))

    variant_index = materialize(
        generate_variants(indexed, "right_text").distinct(), "variants"
    )
    pairs = lookup_join(
        generate_variants(probes, "left_text"),
        variant_index,
        [*within, "_variant"],
        "inner",
    )
    return pairs.drop("_variant")


def _find_oversized_blocks(
    indexed: DataFrame, block: list[str], size: int, max_distance: int
) -> DataFrame:
    """Return blocks to split, with their common prefix (`_head`) and suffix (`_tail`) lengths.

    Texts that differ in at most `max_distance` positions all match each other and are not split.
    """
    remainder = F.col("_rest")

    def common_prefix_length(text: Column) -> Column:
        is_equal = F.zip_with(
            F.split(F.min(text), ""), F.split(F.max(text), ""), lambda a, b: a == b
        )
        return F.array_position(F.array_append(is_equal, False), False).cast("int") - 1

    return (
        indexed.groupBy(*block)
        .agg(
            F.count("*").alias("_size"),
            F.min(F.length(remainder)).alias("_length"),
            common_prefix_length(remainder).alias("_head"),
            common_prefix_length(F.reverse(remainder)).alias("_tail"),
        )
        .filter(F.col("_size") > size)
        .filter(F.col("_length") - F.col("_head") - F.col("_tail") > max_distance)
        .drop("_size", "_length")
    )


def _find_candidate_pairs(
    probes: DataFrame, indexed: DataFrame, block: list[str], max_distance: int
) -> DataFrame:
    """Find pairs in each block by comparing remainders, which is cheaper than using full texts."""
    pairs = lookup_join(
        probes, indexed.withColumnRenamed("_rest", "_other"), block, "inner"
    )
    candidates = pairs.filter(F.levenshtein("_rest", "_other", max_distance) >= 0)
    return candidates.drop("_block", "_rest", "_other")


def _verify_candidates(candidates: list[DataFrame], max_distance: int) -> DataFrame:
    # Wrapping the distance in a generator stops the optimizer from recomputing it in the filter.
    distance = F.explode(
        F.array(F.levenshtein("left_text", "right_text", max_distance))
    )
    pairs = reduce(DataFrame.unionByName, candidates).distinct()
    return pairs.withColumn("distance", distance).filter(F.col("distance") >= 0)


def _index_segments(texts: DataFrame, max_distance: int) -> DataFrame:
    return _extract_segments(
        texts, max_distance, [(segment, 0, 0) for segment in range(max_distance + 1)]
    )


def _probe_segments(texts: DataFrame, max_distance: int) -> DataFrame:
    """Extract a substring at every position where a matching text's segment could occur.

    Some unchanged segment i has at most i edits before it and `max_distance - i` after it, which
    bounds how far it can have shifted from either end.
    """
    placements = [
        (segment, shift + suffix_delta, shift)
        for segment in range(max_distance + 1)
        for shift in range(-segment, segment + 1)
        for suffix_delta in range(segment - max_distance, max_distance - segment + 1)
    ]
    return _extract_segments(texts, max_distance, placements)


def _extract_segments(
    texts: DataFrame, max_distance: int, placements: list[tuple[int, int, int]]
) -> DataFrame:
    """Emit a row per `(segment, length_delta, shift)`, moving the segment from `_rest` to `_block`.

    Segments lie between the common prefix (`_head`) and suffix (`_tail`). Their boundaries use the
    text length minus `length_delta`, then move right by `shift`.
    """
    remainder = F.col("_rest")
    prefix_length = F.col("_head")
    placement_col = F.col("_place")
    segment = placement_col[0]
    span_length = (
        F.length(remainder) - placement_col[1] - prefix_length - F.col("_tail")
    )

    def boundary(index: Column) -> Column:
        return (
            prefix_length
            + F.floor(span_length * index / (max_distance + 1)).cast("int")
            + placement_col[2]
        )

    start, end = F.col("_start"), F.col("_end")
    segment_text = F.substring(remainder, start + 1, end - start)
    return (
        texts.withColumn(
            "_place", F.explode(F.lit([list(placement) for placement in placements]))
        )
        .withColumns({"_start": boundary(segment), "_end": boundary(segment + 1)})
        .filter((span_length >= 0) & (start >= 0) & (end <= F.length(remainder)))
        .withColumns(
            {
                "_block": F.xxhash64("_block", span_length, segment, segment_text),
                "_rest": F.overlay(remainder, F.lit(""), start + 1, end - start),
            }
        )
        .drop("_place", "_start", "_end", "_head", "_tail")
    )
