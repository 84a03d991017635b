"""Test radix-partitioned exact deduplication against in-memory grouping. Texts are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from rosterflow.definitions import build_standalone_sql
from rosterflow.llm import queries
from rosterflow.llm.exact_copies import exact_copy_groups
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    run_sql,
    read_column_by_doc_id,
)
from tests.support import assert_rows, assert_same_table, collect_sorted_rows


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower_ascii(text)].append(doc_id)
    for ids in groups.values():
        max_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from ((doc_id, max_id, len(ids), doc_id == max_id) for doc_id in ids)


def test_edge_case_rows_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, LONG_TEXT.upper()),
        (20, "one"),
        (None, "ONE"),
        (21, "É"),
        (22, "é"),
    ]
    assert_rows(
        exact_copy_groups(documents(spark, rows)), reference_duplicate_groups(rows)
    )
    assert exact_copy_groups(documents(spark, [])).isEmpty()


@pytest.mark.usefixtures("no_broadcast")
def test_handles_skew_and_radix_digits_ending_mid_character_or_at_end_of_text(spark):
    rng = random.Random(6)
    suffixes = (
        "".join(rng.choices("aAéèÉ€\0", k=rng.randrange(4))) for _ in range(600)
    )
    texts = [rng.choice(["", "same beginning "]) + suffix for suffix in suffixes]
    rows = list(enumerate(texts + ["one text that a third of all rows hold"] * 300))
    assert_rows(
        exact_copy_groups(documents(spark, rows), first_digit_bytes=1),
        reference_duplicate_groups(rows),
    )


def test_passthrough_columns_may_have_conflicting_names(spark):
    groups = exact_copy_groups(documents(spark, [(1, "a")]), keep=["group", "kept"])
    assert collect_sorted_rows(groups, "group", "kept") == [("clash", True)]


def test_query_matches_sql_on_sample_data(spark, sample):
    result = queries.exact_copies(spark, sample)
    assert_same_table(result, run_sql(sample, build_standalone_sql("exact_copies")))
    doc_id, text = read_column_by_doc_id(sample, "documents", "text").popitem()
    digest = hashlib.sha256(lower_ascii(text).encode()).hexdigest()
    assert (doc_id, digest) in collect_sorted_rows(result, "doc_id", "text_sha256")
