"""Test fingerprints against the true similarity of synthetic texts, and test next-row pairing."""

import random
import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rosterflow.llm.fingerprints import Fingerprinter, with_fingerprints
from rosterflow.llm.neighbours import with_next_row
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows, collect_sorted_rows, settings


def compute_similarities(spark, fingerprinter, pairs):
    df = spark.createDataFrame(pairs, "left string, right string").coalesce(2)
    fingerprints = (fingerprinter.fingerprint(F.col(side)) for side in df.columns)
    return np.array(
        [row[0] for row in df.select(fingerprinter.likeness(*fingerprints)).collect()]
    )


@pytest.mark.parametrize("method", [Fingerprinter(), Fingerprinter(bins=256, bits=1)])
def test_similarity_is_unbiased_for_sparse_and_full_bins(spark, method):
    cases = [(4, 2), (4, 3), (40, 20), (40, 30), (1000, 500), (1000, 900)]
    pairs = [
        (generate_text(n, total + 4), generate_text(n, shared + 4))
        for total, shared in cases
        for n in range(80)
    ]
    estimates = compute_similarities(spark, method, pairs).reshape(len(cases), -1)
    assert estimates.mean(1) == pytest.approx(
        [shared / total for total, shared in cases], abs=0.025
    )
    assert estimates.std(1).max() < 0.08


def reference_fingerprint(text, probes):
    """Compute a MinHash of 128 4-bit bins. `probes` lists the bins each empty bin tries first."""

    def xxhash64(*parts):
        seed = 42
        for part in parts:
            seed = xxhash.xxh64_intdigest(part, seed)
        return seed - (seed >> 63 << 64)

    words = (text or "").lower().encode().split()
    bins = {}
    hex_digits = ""
    pack_int = struct.Struct("<i").pack
    pack_long = struct.Struct("<q").pack
    for shingle_hash in sorted(
        xxhash64(*words[i : i + 5]) for i in range(max(len(words) - 4, 1))
    ):
        bins.setdefault(shingle_hash % 2**64 >> 57, shingle_hash)
    for bin_index in range(128):
        ranked = sorted(
            bins, key=lambda other: xxhash64(pack_int(bin_index), pack_int(other))
        )
        source_bin = next(
            other for other in [bin_index, *probes[bin_index], *ranked] if other in bins
        )
        hex_digits += (
            f"{xxhash64(pack_long(bins[source_bin]), pack_int(bin_index)) & 15:x}"
        )
    return hex_digits


def test_fingerprints_and_similarities_match_reference(spark):
    probe_cols = [
        F.pmod(F.hash(F.col("id").cast("int"), F.lit(n)), F.lit(128)) for n in range(6)
    ]
    probes = spark.range(128).select(*probe_cols).collect()
    fingerprinter = Fingerprinter()
    texts = [
        None,
        "",
        " A\tb ",
        "é 語 \U0001f600",
        *(generate_text(1, num_words) for num_words in (5, 9, 60, 3000)),
    ]
    expected = [reference_fingerprint(text, probes) for text in texts]
    match_rates = [
        np.mean([a == b for a, b in zip(fingerprint, expected[-2])])
        for fingerprint in expected
    ]
    similarity = fingerprinter.likeness(F.col("fingerprint"), F.lit(expected[-2]))
    actual = with_fingerprints(documents(spark, enumerate(texts))).select(
        "fingerprint", similarity
    )
    assert_rows(
        actual,
        zip(expected, (max(0.0, float(16 * rate - 1) / 15) for rate in match_rates)),
    )


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    pairs = [(f"left {n}", f"right {n}") for n in range(200)]
    assert compute_similarities(spark, Fingerprinter(), pairs).max() < 0.15


def test_handles_edge_case_rows(spark):
    fingerprinter = Fingerprinter()
    df = with_fingerprints(documents(spark, EDGE_CASE_ROWS))
    rows = collect_sorted_rows(df, "doc_id", "fingerprint")
    fingerprints = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) and {
        len(packed) for packed in fingerprints.values()
    } == {128}
    assert (
        fingerprints[1]
        == fingerprints[2]
        == fingerprints[3]
        != fingerprints[4]
        == fingerprints[5]
    )
    col = F.col("fingerprint")
    null_col = F.lit(None).cast("string")
    similarities = collect_sorted_rows(
        df, fingerprinter.likeness(col, col), fingerprinter.likeness(col, null_col)
    )
    assert set(similarities) == {(1.0, None)}
    assert with_fingerprints(documents(spark, [])).isEmpty()


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="power of two"):
        Fingerprinter(bins=100)


@pytest.mark.parametrize("count", [0, 1, 2, 900])
def test_pairs_each_row_with_next_by_descending_id(spark, count):
    random_ids = sorted(random.Random(1).sample(range(-999, 999), 897), reverse=True)
    ids = [2**63 - 1, 2**63 - 2, *random_ids, None][:count]
    docs = documents(spark, [(doc_id, str(doc_id)) for doc_id in ids])
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        paired = with_next_row(docs, ["text"]).select("doc_id", "next.text")
        assert_rows(paired, zip(ids, map(str, ids[1:] + ids[:1])))


def test_rows_with_duplicate_ids_form_a_single_cycle(spark):
    docs = documents(spark, [(n // 3, str(n)) for n in range(12)])
    successors = dict(
        collect_sorted_rows(with_next_row(docs, ["text"]), "text", "next.text")
    )
    text, visited = "0", []
    for _ in range(12):
        visited.append(text := successors[text])
    assert sorted(map(int, visited)) == list(range(12))


def test_partitions_are_sized_by_bytes_with_skewed_and_null_ids(spark):
    docs = documents(spark, [([None, 7, n][n % 3], f"{n:0800}") for n in range(3000)])
    paired = with_next_row(docs, ["text"], range_bytes=100_000)
    partition_sizes = [
        count for _, count in paired.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) <= 150
    assert paired.select("next.text").distinct().count() == 3000
