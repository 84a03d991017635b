"""Test the source audit and its transducers against Python references. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterflow.definitions import build_standalone_sql
from rosterflow.llm import queries
from rosterflow.llm.divergence import PartitionConfig, TermWeighting, audit_sources
from rosterflow.llm.term_transducer import UNKNOWN, TermTransducer
from rosterflow.llm.texts import to_raw_bytes
from rosterflow.llm.vocabulary import build_vocabulary
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    lower_ascii,
    generate_text,
    run_sql,
)
from tests.support import assert_rows, assert_same_table

TERM_BYTES_STRATEGY = st.lists(
    st.sampled_from(b"\x00ab?@\x7f\x80\xff"), min_size=1, max_size=5
).map(bytes)

# Small enough that the test data exceeds every shard, tile and broadcast limit.
SMALL_SIZES = PartitionConfig(
    shard_terms=40, broadcast_bytes=0, tile_sources=2, tile_terms=64
)


def create_source_documents_df(spark, rows):
    """Create a DataFrame from (lang, source, text) rows, adding columns with conflicting names."""
    schema = pa.schema(dict.fromkeys(["lang", "source", "text"], pa.string()))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_cols = [
        *CONFLICTING_COLUMNS,
        "term",
        "ordinal",
        "value",
        "item",
        "part",
        "rank",
        "weight",
    ]
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumns(dict.fromkeys(extra_cols, F.lit("x")))
    )


def reference_audit(rows, min_documents, top_terms):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_weights(counter, vocab):
        smoothed_total = sum(counter[term] + 2 for term in vocab)
        return {
            term: 1 + 10**9 * (counter[term] + 2) // smoothed_total for term in vocab
        }

    def divergence(p, q):
        return (p - q) ** 2 // (p + q)

    for lang, sources in term_counts.items():
        vocab = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        q = compute_weights(sum(sources.values(), Counter()), vocab)
        weights = {
            source: compute_weights(counter, vocab)
            for source, counter in sources.items()
        }
        for source, p in weights.items():
            pairs = {
                s: sum(divergence(p[t], weights[s][t]) for t in vocab)
                for s in weights
                if s != source
            }
            terms = {
                t: divergence(p[t], q[t])
                for t in vocab
                if sources[source][t] and p[t] > q[t]
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    (-value, item.encode()) for item, value in values.items()
                )
                for rank, (value, item) in enumerate(ranked[:limit], start=1):
                    yield lang, source, part, item.decode(), -value, rank


@settings(database=None, deadline=None)
@given(st.sets(TERM_BYTES_STRATEGY), st.lists(TERM_BYTES_STRATEGY))
def test_transducer_maps_only_known_terms_to_ordinals_and_is_minimal(
    terms, other_terms
):
    terms = sorted(terms)
    transducer = TermTransducer.from_bytes(TermTransducer.build(terms).to_bytes())
    offsets, data = to_raw_bytes(pa.array(terms + other_terms, pa.binary()))
    expected = [
        terms.index(term) if term in terms else UNKNOWN for term in terms + other_terms
    ]
    assert transducer.ordinals(data, offsets[:-1], offsets[1:]).tolist() == expected

    prefixes = {term[:size] for term in [b"", *terms] for size in range(len(term) + 1)}
    suffix_sets = {
        frozenset(t[len(p) :] for t in terms if t.startswith(p)) for p in prefixes
    }
    assert len(transducer.final) == len(suffix_sets)


def test_state_supports_an_arc_for_every_byte():
    transducer = TermTransducer.build(bytes([n]) for n in range(256))
    positions = np.arange(256)
    assert (
        transducer.ordinals(positions.astype(np.uint8), positions, positions + 1)
        == positions
    ).all()


@pytest.mark.parametrize("terms", [[b"b", b"a"], [b"a", b"a"], [b""]])
def test_rejects_unsorted_duplicate_and_empty_terms(terms):
    with pytest.raises(ValueError, match="does not follow"):
        TermTransducer.build(terms)


def test_ordinals_follow_utf8_byte_order_across_languages_and_shards(spark):
    rows = [("b", "", "Zoo a \U0001f600 ～ É é"), ("a", "", "zoo zoos")]
    vocab = build_vocabulary(
        create_source_documents_df(spark, rows).select("lang", "text"), 1, shard_terms=3
    )
    ordered_terms = [row.term for row in vocab.terms.orderBy("ordinal").collect()]
    assert ordered_terms == ["zoo", "zoos", "a", "zoo", "É", "é", "～", "\U0001f600"]
    shards = vocab.shards.select("lang", "first_ordinal", "terms")
    assert_rows(shards, [("a", 0, 2), ("b", 2, 1), ("b", 3, 3), ("b", 6, 2)])


def generate_edge_case_corpus():
    rng = random.Random(3)
    sources = ["hot"] * 5 + ["a", "B", "é", "\U0001f600", "～", None, ""]
    random_rows = [
        (rng.choice(["en", "de"]), rng.choice(sources), generate_text(n, 40))
        for n in range(90)
    ]
    return [
        *random_rows,
        *(
            (None, rng.choice(sources), text)
            for _, text in EDGE_CASE_ROWS[:7] + EDGE_CASE_ROWS[9:]
        ),
        *[
            ("", "a", EDGE_CASE_ROWS[5][1]),
            ("", "B", "x" * 20_000),
            ("en", "long", generate_text(1, 100_000)),
        ],
        *[("en", "silent", None), ("en", "digits", "12 34"), ("lone", "a", "one one")]
        * 2,
        *[("rare", "a", "each"), ("rare", "b", "term"), ("rare", "c", "once")],
        *[
            ("tied", "a", "z y \U0001f600 ～ é x"),
            ("tied", "b", "k"),
            ("tied", "c", "k"),
        ]
        * 2,
    ]


@pytest.mark.parametrize("sizes", [PartitionConfig(), PartitionConfig(shard_terms=40)])
def test_edge_case_rows_and_ties_match_reference(spark, sizes):
    rows = generate_edge_case_corpus()
    assert_rows(
        audit_sources(create_source_documents_df(spark, rows), 2, 5, sizes=sizes),
        reference_audit(rows, 2, 5),
    )


@pytest.mark.usefixtures("no_broadcast")
def test_matches_reference_when_partition_and_broadcast_limits_are_exceeded(spark):
    rows = generate_edge_case_corpus()
    assert_rows(
        audit_sources(create_source_documents_df(spark, rows), 2, 5, sizes=SMALL_SIZES),
        reference_audit(rows, 2, 5),
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(create_source_documents_df(spark, [])).isEmpty()


def test_weights_are_exact_for_very_large_counts(spark):
    count, total = 3 * 10**15 - 3, 9 * 10**15
    weight = TermWeighting(scale=3 * 10**8).weight(F.lit(count), F.lit(total))
    assert (
        spark.range(1).select(weight).first()[0]
        == 1 + 3 * 10**8 * (count + 2) // total
        == 10**8
    )


def test_query_matches_sql_on_sample_data(spark, sample):
    expected = run_sql(sample, build_standalone_sql("source_divergence"))
    assert_same_table(queries.source_divergence(spark, sample), expected)
