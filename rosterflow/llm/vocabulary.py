"""Build per-language vocabularies of frequent terms as transducers and use them to count terms.

A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. Vocabulary terms
are numbered by language and then in UTF-8 order, so comparing ordinals is equivalent to comparing
terms. The vocabulary is built in bounded ranges of terms, called shards, to limit task size.

All functions here require non-null `text`, `lang` and `source` values.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.term_transducer import UNKNOWN, TermTransducer
from rosterflow.llm.texts import (
    from_raw_bytes,
    lengths_to_offsets,
    cache_per_worker,
    to_raw_bytes,
    slice_text_batches,
)
from rosterflow.llm.words import TokenizedTexts
from rosterflow.operators.keys import assign_sequential_ids
from rosterflow.session import get_shuffle_partitions
from rosterflow.sources.scratch import materialize

SHARD_TERMS = 2**13

# Broadcast the transducers up to this total size. Above it, shuffle the terms to their shards.
BROADCAST_BYTES = 32 * 2**20

_SHARD_BYTES = 2**21

# Each source's counts are packed into one row per block of this many ordinals for the shuffle.
_BLOCK_ORDINALS = 2**13

# Lowercases A to Z and maps non-letter ASCII characters to spaces.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()

_SHARDS_SCHEMA = (
    "lang string, first_term binary, first_ordinal long, terms long, transducer binary"
)
_ROUTED_TERMS_SCHEMA = "lang string, source string, term binary, count long, shard long"
_PACKED_COUNTS_SCHEMA = (
    "lang string, source string, block long, places binary, counts binary"
)
_COUNTS_SCHEMA = "lang string, source string, ordinal long, count long"


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary terms and transducer shards for all languages.

    Attributes:
        terms: Each `term` with its `lang` and its `ordinal`.
        shards: One row per term range of a `lang`, with its `first_term`, `first_ordinal`, number
            of `terms`, and the serialized `transducer` that numbers them from 0.
    """

    terms: DataFrame
    shards: DataFrame


class _Shard(NamedTuple):
    """A deserialized shard. `lead` is the eight-byte prefix of its first term, as an integer."""

    lead: int
    first_ordinal: int
    transducer: TermTransducer


def build_vocabulary(
    texts: DataFrame, min_documents: int, shard_terms: int = SHARD_TERMS
) -> Vocabulary:
    """Build each language's vocabulary from terms found in at least `min_documents` of its rows."""
    frequent_terms = (
        texts.select("lang", "text")
        .mapInArrow(_document_counts, "lang string, term string, documents long")
        .groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"))
        .filter(F.col("documents") >= min_documents)
    )
    numbered, _ = assign_sequential_ids(
        materialize(frequent_terms, "kept").orderBy("lang", "term"), after=-1
    )
    terms = numbered.select("lang", "term", F.col("id").alias("ordinal"))
    ranges = terms.withColumn("range", F.floor(F.col("ordinal") / shard_terms))
    shards = ranges.groupBy("lang", "range").applyInArrow(_build_shards, _SHARDS_SCHEMA)
    return Vocabulary(terms, materialize(shards, "transducers"))


def count_vocabulary_terms(
    texts: DataFrame, vocabulary: Vocabulary, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Count vocabulary terms by `lang`, `source` and `ordinal`, omitting zero counts."""
    texts = texts.select("lang", "source", "text")
    shards = vocabulary.shards
    total_bytes = shards.agg(F.sum(F.length("transducer"))).first()[0] or 0
    count_terms = (
        _count_by_broadcast if total_bytes <= broadcast_bytes else _count_by_shuffle
    )
    return count_terms(texts, shards)


def _count_by_broadcast(texts: DataFrame, shards: DataFrame) -> DataFrame:
    """Count terms by streaming text bytes through the broadcast transducers for their language."""
    spark = texts.sparkSession
    broadcast_shards = spark.sparkContext.broadcast(shards.collect())

    def deserialize_shards() -> dict[str, list[_Shard]]:
        by_language = defaultdict(list)
        for row in sorted(broadcast_shards.value, key=lambda row: row.first_ordinal):
            prefix = int.from_bytes(row.first_term.ljust(8, b"\0")[:8])
            transducer = TermTransducer.from_bytes(row.transducer)
            by_language[row.lang].append(_Shard(prefix, row.first_ordinal, transducer))
        return by_language

    get_shards = cache_per_worker(spark, deserialize_shards)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, batch in _split_by_language(batches):
            data, starts, stops, text_indices = _term_spans(batch["text"])
            ordinals = _lookup_ordinals(get_shards().get(lang, []), data, starts, stops)
            sources = batch["source"].dictionary_encode()
            is_known = ordinals != UNKNOWN
            pair_counts = _count_pairs(
                sources.indices.to_numpy()[text_indices[is_known]], ordinals[is_known]
            )
            yield _pack(lang, sources.dictionary, *pair_counts)

    keys = ["lang", "source", "block"]
    blocks = (
        texts.mapInArrow(count_partition, _PACKED_COUNTS_SCHEMA)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
    )
    return blocks.mapInArrow(_sum_packed_counts, _COUNTS_SCHEMA)


def _pack(
    lang: str,
    sources: pa.Array,
    source_codes: np.ndarray,
    ordinals: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    blocks, positions = np.divmod(ordinals, _BLOCK_ORDINALS)
    group_starts = np.flatnonzero(
        np.diff(source_codes, prepend=-1) | np.diff(blocks, prepend=-1)
    )
    offsets = np.append(group_starts, len(source_codes))
    return _build_language_batch(
        lang,
        source=sources.take(source_codes[group_starts]),
        block=blocks[group_starts],
        places=from_raw_bytes(2 * offsets, positions.astype("<u2"), pa.binary()),
        counts=from_raw_bytes(4 * offsets, counts.astype("<u4"), pa.binary()),
    )


def _sum_packed_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum a sorted stream of `_pack` rows, keeping only one block's totals in memory."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (lang, source, block), group in groupby(
        rows, itemgetter("lang", "source", "block")
    ):
        totals = np.zeros(_BLOCK_ORDINALS, np.int64)
        for packed in group:
            totals[np.frombuffer(packed["places"], "<u2")] += np.frombuffer(
                packed["counts"], "<u4"
            )
        positions = np.flatnonzero(totals)
        sources = pa.repeat(source, len(positions))
        ordinals = block * _BLOCK_ORDINALS + positions
        yield _build_language_batch(
            lang, source=sources, ordinal=ordinals, count=totals[positions]
        )


def _lookup_ordinals(
    shards: list[_Shard], data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Look up each term's ordinal, probing only shards whose range covers its eight-byte prefix.

    A shorter term is followed by a space, which sorts before all letters and so preserves order.
    """
    windows = np.ndarray(
        len(data), ">u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    prefixes = windows[starts].astype(np.uint64)
    order = np.argsort(prefixes)
    ordinals = np.full(len(starts), UNKNOWN)
    sorted_prefixes = prefixes[order]
    bounds = np.uint64([*(shard.lead for shard in shards), 2**64 - 1])
    lows = sorted_prefixes.searchsorted(bounds)
    highs = sorted_prefixes.searchsorted(bounds[1:], "right")
    for shard, low, high in zip(shards, lows, highs):
        indices = order[low:high]
        local_ordinals = shard.transducer.ordinals(
            data, starts[indices], stops[indices]
        )
        ordinals[indices[local_ordinals != UNKNOWN]] = (
            shard.first_ordinal + local_ordinals[local_ordinals != UNKNOWN]
        )
    return ordinals


def _count_by_shuffle(texts: DataFrame, shards: DataFrame) -> DataFrame:
    """Pre-aggregate term counts in each task and shuffle them to a replica of the matching shard.

    Only the first term of each shard is broadcast. The shuffle key is salted with the input
    partition ID, so a frequent term or a large source is spread across all replicas.
    """
    spark = texts.sparkSession
    shard_index = defaultdict(lambda: ([], [UNKNOWN]))
    bounds = shards.select("first_ordinal", "lang", "first_term").collect()
    for ordinal, lang, term in sorted(bounds):
        shard_index[lang][0].append(bytes(term))
        shard_index[lang][1].append(ordinal)
    broadcast_index = spark.sparkContext.broadcast(dict(shard_index))

    def route_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, batch in _split_by_language(batches):
            first_terms, shard_ids = broadcast_index.value.get(lang, ([], [UNKNOWN]))
            words = _split(batch["text"])
            sources = batch["source"].dictionary_encode()
            term_bytes = words.vocabulary.cast(pa.binary())
            positions = [
                bisect_right(first_terms, term) for term in term_bytes.to_pylist()
            ]
            source_codes, term_codes, counts = _count_pairs(
                sources.indices.to_numpy()[words.owners], words.codes
            )
            shard = np.array(shard_ids)[np.array(positions, int)[term_codes]]
            columns = {
                "source": sources.dictionary.take(source_codes),
                "term": term_bytes.take(term_codes),
            }
            yield _build_language_batch(
                lang, **columns, count=counts, shard=shard
            ).filter(shard != UNKNOWN)

    num_partitions = get_shuffle_partitions(spark)
    num_replicas = 1 + 4 * num_partitions // max(len(bounds), 1)
    terms = texts.mapInArrow(route_terms, _ROUTED_TERMS_SCHEMA)
    replicas = shards.select(
        F.col("first_ordinal").alias("shard"),
        "transducer",
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias("copy"),
    )
    return (
        terms.withColumn("copy", F.spark_partition_id() % num_replicas)
        .unionByName(replicas, allowMissingColumns=True)
        .repartition(num_partitions, "shard", "copy")
        .sortWithinPartitions("shard", F.col("transducer").isNull())
        .mapInArrow(_encode_terms, _COUNTS_SCHEMA)
        .groupBy("lang", "source", "ordinal")
        .agg(F.sum("count").alias("count"))
    )


def _encode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode terms as ordinals using the nearest preceding transducer row; drop unknown terms."""
    transducer = None
    for batch in batches:
        header_indices = pc.indices_nonzero(batch["transducer"].is_valid()).to_pylist()
        for header_index, stop in zip(
            [-1, *header_indices], [*header_indices, len(batch)]
        ):
            if header_index >= 0:
                transducer = TermTransducer.from_bytes(
                    batch["transducer"][header_index].as_py()
                )
            if rows := batch[header_index + 1 : stop]:
                offsets, data = to_raw_bytes(rows["term"].cast(pa.binary()))
                local_ordinals = transducer.ordinals(data, offsets[:-1], offsets[1:])
                rows = rows.append_column(
                    "ordinal", pa.array(local_ordinals + rows["shard"].to_numpy())
                )
                yield rows.select(["lang", "source", "ordinal", "count"]).filter(
                    local_ordinals != UNKNOWN
                )


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate document frequencies in each task so that no term becomes a hot key."""
    for lang, batch in _split_by_language(batches):
        words = _split(batch["text"])
        _, codes, _ = _count_pairs(words.owners, words.codes)
        doc_counts = np.bincount(codes, minlength=len(words.vocabulary))
        yield _build_language_batch(
            lang, term=words.vocabulary, documents=doc_counts
        ).filter(doc_counts > 0)


def _build_shards(terms: pa.Table) -> pa.Table:
    """Build one shard for a range of terms, or several if the terms exceed `_SHARD_BYTES`."""
    sorted_batches = terms.sort_by("ordinal").combine_chunks().to_batches()
    shards = []
    for batch in slice_text_batches(sorted_batches, _SHARD_BYTES, "term"):
        term_bytes = batch["term"].cast(pa.binary()).to_pylist()
        shards.append(
            {
                "lang": batch["lang"][0].as_py(),
                "first_term": term_bytes[0],
                "first_ordinal": batch["ordinal"][0].as_py(),
                "terms": len(term_bytes),
                "transducer": TermTransducer.build(term_bytes).to_bytes(),
            }
        )
    return pa.Table.from_pylist(shards)


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in slice_text_batches(batches):
        languages = batch["lang"].dictionary_encode()
        codes = languages.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        bounds = lengths_to_offsets(np.bincount(codes))
        for lang, start, stop in zip(
            languages.dictionary.to_pylist(), bounds, bounds[1:]
        ):
            yield lang, batch.take(order[start:stop])


def _split(texts: pa.Array) -> TokenizedTexts:
    offsets, data = to_raw_bytes(texts.cast(pa.string()))
    return TokenizedTexts.split(
        from_raw_bytes(offsets, data.tobytes().translate(_CASE_FOLD_TABLE), pa.string())
    )


def _term_spans(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the case-folded bytes and each term's start offset, stop offset and text index."""
    offsets, data = to_raw_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    data = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    boundaries = np.flatnonzero(np.diff(data != ord(" "), prepend=False))
    starts, stops = boundaries[::2], boundaries[1::2]
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return data, starts, stops, text_indices


def _count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct pairs from two parallel non-negative integer arrays, with counts."""
    width = int(right.max(initial=0)) + 1
    pairs, counts = np.unique(left.astype(np.int64) * width + right, return_counts=True)
    return *np.divmod(pairs, width), counts


def _build_language_batch(
    lang: str, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    batch = pa.record_batch(columns)
    return batch.add_column(0, "lang", pa.repeat(lang, len(batch)))
