"""Test the Hamming join and near-duplicate groups against brute force. Texts are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rosterflow.llm import near_copies, queries
from rosterflow.llm.hamming import (
    ChunkIndex,
    find_bucket_members,
    find_leader_pairs,
    find_remaining_pairs,
)
from rosterflow.llm.near_copies import may_be_similar, near_copy_groups, sign_texts
from tests import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    plain_words,
    generate_text,
    read_column_by_doc_id,
)
from tests.support import assert_rows, collect_sorted_rows


def shingles(text):
    words = plain_words(text)
    return {" ".join(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def reference_duplicate_groups(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_index, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(row_index)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    sizes = list(map(len, shingle_sets))
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 4 * n >= 3 * (sizes[a] + sizes[b] - n)
    ]
    components = brute_force.connected_components(edges)
    for row_index, (doc_id, _) in enumerate(rows):
        ids = {rows[member][0] for member in components.get(row_index, [row_index])} - {
            None
        }
        component_id = min(ids, default=None)
        yield doc_id, len(shingle_sets[row_index]), component_id, doc_id == component_id


def edited(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def get_bucket_members(spark, signatures, index):
    packed = [row.astype("<u2").tobytes() for row in signatures]
    signatures_df = spark.createDataFrame(
        pa.table({"node": range(len(packed)), "signature": packed})
    )
    return find_bucket_members(signatures_df, index)


@pytest.mark.parametrize(
    "index", [ChunkIndex(3, 4, 1), ChunkIndex(2, 6, 2), ChunkIndex(4, 3, 0)]
)
def test_finds_each_pair_within_radius_once_unless_already_connected(spark, index):
    signatures = np.random.default_rng(3).integers(0, 3, (150, index.symbols))
    signatures[::3, :7] = 0
    components = spark.range(0, 90, 3, 1).selectExpr("id AS node", "0L AS component")
    expected = [
        (a, b)
        for a, b in combinations(range(150), 2)
        if (signatures[a] != signatures[b]).sum() <= index.radius
        and (a % 3 or b % 3 or b >= 90)
    ]
    actual = find_remaining_pairs(
        get_bucket_members(spark, signatures, index), components, index, block_size=8
    )
    assert (
        sorted(tuple(sorted(pair)) for pair in collect_sorted_rows(actual)) == expected
    )


def test_pair_count_is_linear_in_group_size(spark):
    rng, index = random.Random(1), ChunkIndex()
    texts = pa.array([edited(generate_text(1, 300), 1, rng) for _ in range(600)])
    signatures = index.unpack(pa.array(sign_texts(texts, 5, index.symbols)[2]))[0]
    members = get_bucket_members(spark, signatures, index)
    assert 599 <= find_leader_pairs(members, index).count() <= 3 * 600
    assert find_remaining_pairs(
        members, members.selectExpr("node", "0L component"), index
    ).isEmpty()


def test_signature_agreement_matches_independent_permutations():
    texts = [
        " ".join(generate_text(n, 74).split()[start:][:69])
        for n in range(400)
        for start in (0, 5)
    ]
    signatures = ChunkIndex().unpack(pa.array(sign_texts(pa.array(texts), 5, 160)[2]))[
        0
    ]
    match_counts = (signatures[::2] == signatures[1::2]).sum(1)
    similarity = 60 / 70
    assert match_counts.mean() == pytest.approx(160 * similarity, rel=0.01)
    assert match_counts.var() == pytest.approx(
        160 * similarity * (1 - similarity), rel=0.25
    )


def test_prefilter_passes_all_similar_pairs_with_few_false_positives():
    sizes = [
        (set_size, subset_size)
        for set_size in (4, 40, 400, 4000)
        for subset_size in range(set_size // 2, set_size, 9)
    ]
    sizes += [(4, 3), (40, 30), (400, 300)]
    words = [f"w{i}" for i in range(4004)]
    texts = pa.array([" ".join(words[: size + 4]) for pair in sizes for size in pair])
    _, sketches = ChunkIndex().unpack(pa.array(sign_texts(texts, 5, 160)[2]))
    for (set_size, subset_size), passed in zip(
        sizes, may_be_similar(sketches[::2], sketches[1::2], 75)
    ):
        assert passed or subset_size < 0.75 * set_size
        assert not passed or subset_size > 0.7 * set_size or set_size > 400


def test_edge_case_groups_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "leading\tand TRAILING space"),
        (20, "another text"),
        (None, "one"),
    ]
    assert_rows(
        near_copy_groups(documents(spark, rows)), reference_duplicate_groups(rows)
    )
    assert near_copy_groups(documents(spark, [])).isEmpty()


@pytest.mark.usefixtures("no_broadcast")
def test_chains_sparse_clusters_shared_passages_and_exact_threshold_match_reference(
    spark,
):
    rng = random.Random(2)
    words = generate_text(2, 400).split()
    texts = [" ".join(words[start : start + 100]) for start in range(0, 200, 10)]
    texts += [edited(generate_text(3, 120), rng.randint(1, 4), rng) for _ in range(120)]
    texts += [
        f"{generate_text(4, 60)} {generate_text(100 + n, rng.randint(1, 40))}"
        for n in range(80)
    ]
    texts += [
        generate_text(5, 64),
        generate_text(5, 84),
        generate_text(6, 63),
        generate_text(6, 84),
        *[generate_text(7, 30)] * 100,
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert_rows(
        near_copy_groups(documents(spark, rows), block_size=16),
        reference_duplicate_groups(rows),
    )


def generate_templated_page(page_id, num_shared_words, page_word_ids):
    """Return shared boilerplate followed by page-specific words."""
    return " ".join(
        [
            *map("s{}".format, range(num_shared_words)),
            *(f"{page_id}.{n}" for n in page_word_ids),
        ]
    )


@pytest.mark.parametrize(("pages", "words"), [(600, 1000), (200, 5000)])
def test_candidate_count_is_linear_for_templated_pages(
    spark, monkeypatch, pages, words
):
    def confirm_spy(pairs, **kwargs):
        candidate_counts.append(pairs.count())
        return original_confirm(pairs, **kwargs)

    original_confirm = near_copies._confirm
    candidate_counts = []
    num_unique = words * 183 // 1000
    monkeypatch.setattr(near_copies, "_confirm", confirm_spy)
    rows = [
        (page, generate_templated_page(page, words - num_unique, range(num_unique)))
        for page in range(pages)
    ]
    near_duplicates = [
        (pages + page, f"{text} edited") for page, text in rows[: pages // 4]
    ]
    actual = near_copy_groups(documents(spark, rows + near_duplicates)).select(
        "doc_id", "component_id"
    )
    assert_rows(
        actual, [(doc_id, doc_id % pages) for doc_id, _ in rows + near_duplicates]
    )
    assert sum(candidate_counts) < 15 * pages


def test_finds_pairs_at_threshold_among_many_templated_pages(spark):
    texts = [generate_templated_page(page, 604, range(140)) for page in range(60)]
    texts += [
        generate_templated_page(f"x{page}", 604, range(num_unique))
        for page, num_unique in enumerate([100, 100, 101])
    ]
    texts += [
        generate_templated_page(0, 604, range(105, 245)),
        generate_templated_page(1, 604, range(101, 241)),
    ]
    rows = list(enumerate(texts))
    expected = list(reference_duplicate_groups(rows))
    assert [doc_id for doc_id, _, _, is_retained in expected if not is_retained] == [
        61,
        64,
    ]
    assert_rows(near_copy_groups(documents(spark, rows)), expected)


def test_near_duplicate_query_matches_reference_on_sample(spark, sample):
    rows = list(read_column_by_doc_id(sample, "documents", "text").items())
    assert_rows(queries.near_copies(spark, sample), reference_duplicate_groups(rows))
