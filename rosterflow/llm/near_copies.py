"""Near-duplicate detection using b-bit MinHash signatures, a multi-index Hamming join for candidate
generation, and exact Jaccard similarity on the full shingle sets for verification.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.hamming import (
    ChunkIndex,
    find_bucket_members,
    find_leader_pairs,
    find_remaining_pairs,
)
from rosterflow.llm.texts import (
    map_texts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    slice_text_batches,
    whole_text,
)
from rosterflow.llm.words import TokenizedTexts, hash_words
from rosterflow.operators.graphs import connected_components
from rosterflow.operators.joins import lookup_join
from rosterflow.session import short_lived_shuffles
from rosterflow.sources.scratch import materialize

# Join key from a signature back to its source row, even when ids are null or duplicated.
_ROW_KEY = ["id_hash", "text_hash"]

_PARITY_WORDS = 16

# A slice's hashes are scanned once per permutation, so they should fit in the CPU cache.
_SLICE_BYTES = 2**21

# Minimum bucket collisions with other groups for a group to be worth prefix filtering.
_HOT_BUCKET_THRESHOLD = 512

# Sentinel component shared by groups that cannot match each other, so their pairs are skipped.
_ISOLATED_COMPONENT = -1

_OUTPUT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the set sizes."""
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    lengths = words.lengths
    hashes = np.zeros(len(words.codes) + shingle_words * (len(texts) + 1), np.uint64)
    starts = words.offsets[:-1] + shingle_words * np.arange(len(texts))
    hashes[concat_ranges(starts, lengths)] = hash_words(words.vocabulary)[words.codes]

    # Zero padding after each text completes the single shingle of a short text.
    shingles = np.zeros(len(hashes) - shingle_words, np.uint64)
    for shift in range(shingle_words):
        shingles = mix64(shingles + hashes[shift : shift + len(shingles)])
    counts = np.maximum(lengths - shingle_words + 1, np.minimum(lengths, 1))
    shingles = shingles[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)

    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_new = np.append(True, shingles[1:] != shingles[:-1])[: len(shingles)]
    is_new[offsets[np.flatnonzero(counts)]] = True
    return shingles[is_new], segment_sums(is_new, offsets, np.int64)


def sign_texts(
    texts: pa.Array, shingle_words: int, symbols: int
) -> tuple[np.ndarray, list, list]:
    """Return the size, digest and MinHash signature of each text's shingle set.

    Each symbol is 16 bits of the minimum shingle hash under one permutation. The set size and
    parity bits are appended to the symbols. The digest and signature of an empty set are None.
    """
    shingles, sizes = _build_shingle_sets(texts, shingle_words)
    offsets = lengths_to_offsets(sizes)
    non_empty = np.flatnonzero(sizes)
    hashes32 = shingles.astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, symbols + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = [
        np.minimum.reduceat(hashes32 * m, offsets[non_empty]) for m in multipliers
    ]
    low_bits = mix64(np.column_stack(min_hashes).astype(np.uint64)).astype("<u2")

    sets = np.split(shingles, offsets[1:-1])
    sketches = _build_parity_sketches(shingles, sizes)[non_empty]
    digests = [None] * len(texts)
    signatures = [None] * len(texts)
    for i, signature in zip(non_empty, np.hstack([low_bits, sketches.view("<u2")])):
        digests[i], signatures[i] = (
            hashlib.sha256(sets[i]).digest(),
            signature.tobytes(),
        )
    return sizes, digests, signatures


def _build_parity_sketches(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one sketch per set: its size, then a bitmap in which each shingle toggles one bit."""
    sketches = np.zeros((len(sizes), 1 + _PARITY_WORDS), "<u8")
    sketches[:, 0] = sizes
    bitmap_starts = np.repeat(np.arange(1, sketches.size, 1 + _PARITY_WORDS), sizes)
    word_indices = bitmap_starts + ((shingles >> 48) % _PARITY_WORDS).view(np.int64)
    np.bitwise_xor.at(
        sketches.ravel(), word_indices, np.uint64(1) << (shingles >> 40 & 63)
    )
    return sketches


def may_be_similar(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Prefilter pairs by their parity sketches, with no false negatives (Sandes et al., 2017).

    Shared shingles toggle the same bits, so the Hamming distance is a lower bound on the number of
    unshared shingles.
    """
    distance = np.bitwise_count(left ^ right)[:, 1:].sum(1, np.uint64)
    return (100 + percent) * distance <= (100 - percent) * (left[:, 0] + right[:, 0])


def shingle_set(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    """Return the distinct word n-grams, ASCII-lowercased. A text under n words is one shingle."""
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(shingle_words, len(words))))))


def near_copy_groups(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    index: ChunkIndex = ChunkIndex(),
    block_size: int = 512,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cluster texts into connected components using a Jaccard similarity threshold of `percent`.

    Returns one row per input row: `doc_id`, `n_shingles` (the shingle set size), `component_id`
    (the smallest id in the group), `kept` (whether the row has that id), and the `keep` columns.

    The default index finds all pairs whose 160 symbols differ in at most 63 positions. It misses
    about 1 in 50,000 pairs at exactly 75 percent similarity, and about 1 in 200 million at 80
    percent. A lower `percent` requires narrower chunks.

    Null or blank texts have no shingles and never match. Rows with duplicate ids are each compared
    by their own text, and a row with a null id is kept only if all ids in its group are null. Empty
    input returns no rows. Long texts are shingled in full, so memory grows with text length.
    """
    passthrough = [name for name in keep if name not in _OUTPUT_COLUMNS]
    rows = docs.select(
        "doc_id", whole_text(), F.struct("doc_id", *passthrough).alias("carried")
    )
    rows = rows.withColumns(
        {"id_hash": F.xxhash64("doc_id"), "text_hash": F.xxhash64("text")}
    )
    minhash = partial(sign_texts, shingle_words=shingle_words, symbols=index.symbols)
    schema = "n_shingles long, digest binary, signature binary"
    with short_lived_shuffles(docs.sparkSession):
        signatures = map_texts(
            rows, minhash, schema, ["doc_id", "carried", *_ROW_KEY], _SLICE_BYTES
        )
        signatures = materialize(signatures, "signatures")
        nodes = materialize(_deduplicate_shingle_sets(signatures), "sets")
        members = find_bucket_members(nodes, index)
        texts = (
            rows.join(members, _ROW_KEY).dropDuplicates(_ROW_KEY).select("node", "text")
        )
        texts = materialize(texts, "texts")

        prefilter = partial(may_be_similar, percent=percent)
        verify = partial(
            _confirm, texts=texts, percent=percent, shingle_words=shingle_words
        )
        components = connected_components(
            verify(find_leader_pairs(members, index, prefilter))
        )
        collapsed = _collapse_isolated_groups(
            members, components, texts, percent, shingle_words
        )
        remaining_pairs = find_remaining_pairs(
            members, collapsed, index, prefilter, block_size
        )
        new_edges = materialize(verify(remaining_pairs), "links")
        if not new_edges.isEmpty():
            components = connected_components(
                components.toDF("a", "b").unionByName(new_edges)
            )
        groups = materialize(_assign_component_ids(nodes, components), "groups")

    component_id = F.coalesce("component_id", "doc_id")
    return lookup_join(signatures, groups, ["digest"], "left", ["doc_id"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
        *(F.col("carried")[name].alias(name) for name in passthrough),
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Assign one `node` id per distinct shingle set, so identical sets are never compared."""
    return (
        signatures.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.min(F.struct(*_ROW_KEY, "n_shingles", "signature")).alias("first"),
        )
        .select("digest", "doc_id", "copies", "first.*")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _collapse_isolated_groups(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    percent: int,
    shingle_words: int,
) -> DataFrame:
    """Map each `node` to its `component`, merging all isolated groups into one sentinel component.

    Pages built from one template create hot buckets even when no two are similar. In a similar
    pair, at most (100 - percent) / (100 + percent) of the smaller set's shingles are unshared. A
    hot group is isolated if, for every member, more than that fraction appears in no other hot
    group. This prefix filter on the rarest shingles is exact, so comparisons between isolated
    groups can safely be skipped.
    """
    nodes = members.join(components, "node", "left").select(
        "node",
        F.coalesce("component", "node").alias("component"),
        "n_shingles",
        "company",
        F.size("keys").alias("buckets"),
    )
    nodes = materialize(nodes, "nodes")
    group_stats = nodes.groupBy("component").agg(
        F.count("*").alias("members"),
        F.max("n_shingles").alias("largest"),
        (F.avg("company") - F.sum("buckets")).alias("meetings"),
    )
    hot_groups = materialize(
        group_stats.filter(F.col("meetings") >= _HOT_BUCKET_THRESHOLD), "crowded"
    )
    if hot_groups.isEmpty():
        return components

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            shingles, sizes = _build_shingle_sets(
                batch["text"].cast(pa.string()), shingle_words
            )
            component_ids = np.repeat(batch["component"].to_numpy(), sizes)
            yield pa.record_batch(
                {"shingle": shingles.view(np.int64), "component": component_ids}
            )

    hot_nodes = materialize(
        lookup_join(nodes, hot_groups, ["component"], "left_semi", ["node"]), "counted"
    )
    exclusive_counts = (
        texts.join(hot_nodes.select("node", "component"), "node")
        .mapInArrow(explode_shingles, "shingle long, component long")
        .groupBy("shingle")
        .agg(F.min("component"), F.max("component"), F.count("*"))
        .toDF("shingle", "component", "other", "members")
        .filter(F.col("component") == F.col("other"))
        .groupBy("component", "members")
        .count()
    )
    is_isolated = (100 + percent) * F.col("count") > (100 - percent) * F.col("largest")
    isolated = exclusive_counts.join(hot_groups, ["component", "members"]).filter(
        is_isolated
    )
    isolated = materialize(
        isolated.select("component", F.lit(_ISOLATED_COMPONENT).alias("merged")),
        "aloof",
    )
    flagged = lookup_join(nodes, isolated, ["component"], "left", ["node"])
    collapsed = flagged.select(
        "node", F.coalesce("merged", "component").alias("component")
    )
    return materialize(collapsed, "settled")


def _confirm(
    pairs: DataFrame, texts: DataFrame, percent: int, shingle_words: int
) -> DataFrame:
    """Return the node pairs (`a`, `b`) whose exact Jaccard similarity is at least `percent`."""

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=4)(
            partial(shingle_set, shingle_words=shingle_words)
        )

        def is_similar(left: bytes, right: bytes) -> bool:
            left_set = get_shingles(left)
            right_set = get_shingles(right)
            overlap = len(left_set & right_set)
            return 100 * overlap >= percent * (len(left_set) + len(right_set) - overlap)

        for batch in slice_text_batches(batches, column="left"):
            mask = map(
                is_similar, batch["left"].to_pylist(), batch["right"].to_pylist()
            )
            yield batch.select(["a", "b"]).filter(list(mask))

    binary_texts = texts.select("node", F.col("text").cast("binary"))
    pairs = materialize(pairs, "candidates")
    for node_col, text_col in (("a", "left"), ("b", "right")):
        pairs = lookup_join(
            pairs,
            binary_texts.toDF(node_col, text_col),
            [node_col],
            "inner",
            ["a", "b"],
        )
    return pairs.mapInArrow(filter_similar_pairs, "a long, b long")


def _assign_component_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return the `component_id` of each shingle set `digest` with exact or near duplicates."""
    grouped = (
        nodes.join(components, "node", "left")
        .filter(F.col("component").isNotNull() | (F.col("copies") > 1))
        .select("digest", "doc_id", F.coalesce("component", "node").alias("component"))
    )
    min_ids = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(grouped, min_ids, ["component"], "inner").select(
        "digest", "component_id"
    )
