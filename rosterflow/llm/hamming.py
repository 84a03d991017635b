"""A multi-index Hamming join on signatures of 16-bit symbols, based on Norouzi, Punjani and Fleet,
"Fast Search in Hamming Space with Multi-Index Hashing" (2012).

A signature is split into chunks. By the pigeonhole principle, two signatures that differ in fewer
than `chunks * (errors + 1)` symbols have a chunk with at most `errors` differences. Each choice of
error positions in a chunk is a probe, and the chunk's remaining symbols form a bucket key. Every
pair within that radius therefore shares a bucket.

Buckets can be heavily skewed (one may hold a third of all rows), so their pairs are not enumerated
directly. `find_leader_pairs` emits one pair per member, which connects a large cluster of similar
rows. `find_remaining_pairs` then searches all pairs not yet connected, in tiles of bounded size.

The symbols may be followed by a fixed-size sketch. The caller's `pair_filter` receives the sketches
of each pair as rows of 64-bit words, and rejected pairs are dropped within the task.
"""

from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.texts import mix64, concat_ranges, to_raw_bytes, slice_text_batches
from rosterflow.operators.joins import lookup_join
from rosterflow.sources.scratch import materialize

_SIGNATURE_SLICE_BYTES = 2**19
_PAIR_BATCH_SIZE = 2**12

PairFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


class ChunkIndex(NamedTuple):
    """Index layout: `chunks` chunks of `width` symbols, each allowing up to `errors` mismatches."""

    chunks: int = 32
    width: int = 5
    errors: int = 1

    @property
    def symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.width

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which every pair is guaranteed to be found."""
        return self.chunks * (self.errors + 1) - 1

    @property
    def probes(self) -> np.ndarray:
        """The signature positions that must match for each probe."""
        chunk_positions = np.array(
            list(combinations(range(self.width), self.width - self.errors))
        )
        return np.vstack(
            [chunk_positions + start for start in range(0, self.symbols, self.width)]
        )

    def unpack(self, signatures: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Decode one or more binary signatures into a symbol matrix and a sketch matrix."""
        rows = to_raw_bytes(signatures.cast(pa.binary()))[1].reshape(
            len(signatures), -1
        )
        symbols, sketches = map(
            np.ascontiguousarray, np.hsplit(rows, [2 * self.symbols])
        )
        return symbols.view("<u2"), sketches.view("<u8")

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a bucket key per signature and probe. `key % len(probes)` is the probe index."""
        probes = self.probes
        hashes = np.zeros((len(signatures), len(probes)), np.uint64)
        for positions in probes.T:
            hashes = hashes * np.uint64(0x10001) + signatures[:, positions]
        mixed_hashes = (mix64(hashes) >> 1).view(np.int64) // len(probes) - 1
        return mixed_hashes * len(probes) + np.arange(len(probes))


def _accept_all_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.ones(len(left), bool)


def find_bucket_members(signatures: DataFrame, index: ChunkIndex) -> DataFrame:
    """Return rows whose `signature` shares a bucket with another row, adding those buckets' `keys`
    and their total size as `company`. Each row must have a unique `node` id of type long.
    """

    def emit_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SIGNATURE_SLICE_BYTES, "signature"):
            keys = index.keys(index.unpack(batch["signature"])[0])
            nodes = np.repeat(batch["node"].to_numpy(), keys.shape[1])
            yield pa.record_batch({"node": nodes, "key": keys.ravel()})

    entries = signatures.select("node", "signature").mapInArrow(
        emit_bucket_keys, "node long, key long"
    )
    shared_buckets = materialize(
        entries.groupBy("key").count().filter(F.col("count") > 1), "buckets"
    )
    members = (
        lookup_join(entries, shared_buckets, ["key"], "inner", ["node"])
        .groupBy("node")
        .agg(F.collect_list("key").alias("keys"), F.sum("count").alias("company"))
    )
    return materialize(members.join(signatures, "node"), "members")


def find_leader_pairs(
    members: DataFrame, index: ChunkIndex, pair_filter: PairFilter = _accept_all_pairs
) -> DataFrame:
    """Return pairs (`a`, `b`) within the radius where `b` is the leader of a bucket containing `a`.

    The leader is the member with the largest total bucket size (`company`), since it is likely to
    be near the centre of a cluster.
    """

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            symbols, sketches = zip(
                index.unpack(batch["left"]), index.unpack(batch["right"])
            )
            within_radius = np.not_equal(*symbols).sum(1) <= index.radius
            yield batch.select(["a", "b"]).filter(
                within_radius & pair_filter(*sketches)
            )

    entries = members.select("node", "company", F.explode("keys").alias("key"))
    leaders = entries.groupBy("key").agg(
        F.max(F.struct("company", "node"))["node"].alias("b")
    )
    non_leaders = lookup_join(entries, leaders, ["key"], "inner", ["node"]).filter(
        F.col("node") != F.col("b")
    )
    pairs = materialize(
        non_leaders.select(F.col("node").alias("a"), "b").distinct(), "led"
    )
    signatures = members.select("node", "signature")
    candidates = lookup_join(pairs, signatures.toDF("b", "right"), ["b"], "inner")
    candidates = candidates.join(signatures.toDF("a", "left"), "a")
    return candidates.mapInArrow(verify_candidates, "a long, b long")


def find_remaining_pairs(
    members: DataFrame,
    components: DataFrame,
    index: ChunkIndex,
    pair_filter: PairFilter = _accept_all_pairs,
    block_size: int = 512,
) -> DataFrame:
    """Return each pair (`a`, `b`) within the radius once, skipping pairs in the same `component`.

    Each bucket is hash-partitioned into blocks of about `block_size` members, and each pair of
    blocks forms a tile. Blocks of the bucket's largest component are not compared with each other,
    so the cost is linear for a large cluster with a few outliers.
    """
    nodes = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    entries = nodes.select(
        "node", "component", "signature", F.explode("keys").alias("key")
    )
    largest = F.max(F.struct("count", "component"))
    multi_component_buckets = (
        entries.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            largest["component"].alias("core"),
            F.ceil(largest["count"] / block_size).alias("inner"),
            F.ceil((F.sum("count") - largest["count"]) / block_size).alias("outer"),
        )
        .filter(F.col("outer") > 0)
    )

    # Outer blocks (outside the largest component) are numbered first and paired with every block.
    # Inner blocks are paired only with outer blocks.
    n_inner = F.col("inner")
    n_outer = F.col("outer")
    entry_hash = F.xxhash64("node", "key")
    in_core = F.col("component") == F.col("core")
    block = F.when(in_core, n_outer + F.pmod(entry_hash, n_inner)).otherwise(
        F.pmod(entry_hash, n_outer)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_core, n_outer).otherwise(n_outer + n_inner) - 1
    )
    member = F.struct("node", "component", "signature")
    tiles = (
        lookup_join(
            entries,
            materialize(multi_component_buckets, "divided"),
            ["key"],
            "inner",
            ["node"],
        )
        .withColumn("block", block)
        .withColumn("partner", F.explode(paired_blocks))
        .groupBy("key", F.least("block", "partner"), F.greatest("block", "partner"))
        .agg(
            F.bool_and(F.col("block") == F.col("partner")).alias("diagonal"),
            F.collect_list(F.when(F.col("block") <= F.col("partner"), member)).alias(
                "rows"
            ),
            F.collect_list(F.when(F.col("block") > F.col("partner"), member)).alias(
                "columns"
            ),
        )
        .select("key", "diagonal", F.size("rows"), F.concat("rows", "columns"))
        .toDF("key", "diagonal", "rows", "all")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _search_tiles(batch, index, pair_filter)

    return tiles.mapInArrow(search_partition, "a long, b long")


def _search_tiles(
    tiles: pa.RecordBatch, index: ChunkIndex, pair_filter: PairFilter
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's first `rows` members with the rest, or with each other in diagonal tiles.

    To avoid duplicates, a pair is emitted only from the bucket of its first matching probe.
    """
    members = tiles["all"].flatten()
    offsets = tiles["all"].offsets.to_numpy()
    nodes = members.field("node").to_numpy()
    components = members.field("component").to_numpy()
    (signatures, sketches), probes = (
        index.unpack(members.field("signature")),
        index.probes,
    )
    row_counts = tiles["rows"].to_numpy()
    rows = concat_ranges(offsets[:-1], row_counts)
    tile_ids = np.repeat(np.arange(len(tiles)), row_counts)
    is_diagonal = tiles["diagonal"].to_numpy(zero_copy_only=False)[tile_ids]
    right_starts = np.where(
        is_diagonal, rows + 1, (offsets[:-1] + row_counts)[tile_ids]
    )
    pair_counts = offsets[1:][tile_ids] - right_starts
    probe_ids = (tiles["key"].to_numpy() % len(probes))[tile_ids]

    split_points = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // _PAIR_BATCH_SIZE)) + 1
    )
    for batch in np.split(np.arange(len(rows)), split_points):
        row_ids = np.repeat(batch, pair_counts[batch])
        right = concat_ranges(right_starts[batch], pair_counts[batch])
        is_candidate = components[rows[row_ids]] != components[right]
        is_candidate &= pair_filter(
            sketches.take(rows[row_ids], axis=0), sketches.take(right, axis=0)
        )
        row_ids = row_ids[is_candidate]
        right = right[is_candidate]
        symbols_equal = signatures[rows[row_ids]] == signatures[right]
        matches = np.flatnonzero(
            symbols_equal.sum(1, np.int16) >= index.symbols - index.radius
        )
        matches = matches[
            symbols_equal[matches][:, probes].all(2).argmax(1)
            == probe_ids[row_ids[matches]]
        ]
        if len(matches):
            yield pa.record_batch(
                {"a": nodes[rows[row_ids[matches]]], "b": nodes[right[matches]]}
            )
