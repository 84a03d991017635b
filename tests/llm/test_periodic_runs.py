"""Test periodic run detection against a brute-force search of all periods. Texts are synthetic."""

import random
import re
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterflow.llm.periodic_runs import (
    iter_basic_factors,
    detect_runs,
    find_runs,
    strongest_run,
)
from rosterflow.llm.words import TokenizedTexts
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text

# Recursively concatenate and repeat words so that runs nest and overlap.
NESTED_REPEATS_STRATEGY = st.recursive(
    st.sampled_from(["a ", "b ", "c "]),
    lambda children: st.tuples(
        st.lists(children, min_size=1, max_size=4), st.integers(1, 5)
    ).map(lambda repeat_spec: ("".join(repeat_spec[0]) * repeat_spec[1])[:600]),
)


def reference_runs(words, min_repeats=4, min_words=6):
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            count = len(list(group))
            if is_match and count + period >= max(min_words, min_repeats * period):
                span = words[start : start + count + period]
                if not any(span[shift:] == span[:-shift] for shift in range(1, period)):
                    runs.append((start, len(span), period))
            start += count
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_result(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = reference_runs(words)
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return (
        len(words),
        runs,
        " ".join(word for n, word in enumerate(words) if n not in dropped),
    )


def collect_results(runs_df):
    return [
        (r.doc_id, (r.n_words, list(map(tuple, r.runs)), r.collapsed))
        for r in runs_df.collect()
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(NESTED_REPEATS_STRATEGY, max_size=3), st.integers(3, 6), st.integers(1, 8)
)
def test_nested_runs_match_reference_and_respect_text_boundaries(
    texts, min_repeats, min_words
):
    words = TokenizedTexts.split(pa.array(texts * 2, pa.string()))
    expected = [
        [offset + start, length, period]
        for offset, text in zip(words.offsets, texts * 2)
        for start, length, period in reference_runs(
            text.split(), min_repeats, min_words
        )
    ]
    assert find_runs(words, min_repeats, min_words).T.tolist() == expected


@pytest.mark.parametrize("period", [2, 3, 4, 5, 8, 9, 31, 32, 33, 257])
def test_run_requires_four_complete_periods(period):
    periodic_words = [f"w{i % period}" for i in range(4 * period)]
    texts = pa.array(
        [" ".join(["start", *periodic_words, "end"]), " ".join(periodic_words[1:])]
    )
    assert find_runs(TokenizedTexts.split(texts), 4, 6).T.tolist() == [
        [1, 4 * period, period]
    ]


def test_edge_case_runs_match_reference(spark):
    rng = random.Random(5)
    repetitive_texts = [
        "Go go go go go go",
        "a\ta\na\va\fa\ra a\xa0a",
        "x x x x x x y " * 5,
        "é \U0001f600 " * 4 + "\U0001f600 " * 5,
        *(" ".join(rng.choices("ab", weights=[3, 1], k=400)) for _ in range(20)),
    ]
    rows = [row for row in EDGE_CASE_ROWS if LONG_TEXT not in (row[1] or "")]
    rows += enumerate(repetitive_texts, start=100)
    expected = [(doc_id, reference_result(text)) for doc_id, text in rows]
    actual = collect_results(detect_runs(documents(spark, rows)))
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_long_texts_and_periods_are_not_truncated(spark):
    rows = [
        (1, "la " * 300_000),
        (2, f"first {f'{LONG_TEXT} ' * 10}last"),
        (3, LONG_TEXT),
    ]
    assert dict(collect_results(detect_runs(documents(spark, rows)))) == {
        1: (300_000, [(0, 300_000, 1)], "la"),
        2: (300_002, [(1, 300_000, 30_000)], f"first {LONG_TEXT} last"),
        3: (30_000, [], LONG_TEXT),
    }


def test_basic_factor_iteration_stops_early_on_non_repetitive_text():
    assert (
        len(
            list(
                iter_basic_factors(
                    TokenizedTexts.split(pa.array([generate_text(2, 100_000)]))
                )
            )
        )
        <= 4
    )


def test_strongest_run_returns_first_run_with_highest_exact_exponent(spark):
    def make_periodic_text(period, length):
        return " ".join(f"{period}-{i % period}" for i in range(length))

    rows = [
        (1, f"{make_periodic_text(3, 12)} {make_periodic_text(2, 8)}"),
        (2, f"{make_periodic_text(2001, 8005)} {make_periodic_text(2000, 8001)}"),
        (3, "no run"),
    ]
    actual = detect_runs(documents(spark, rows)).select(
        "doc_id", strongest_run(F.col("runs"))
    )
    assert dict(actual.collect()) == {1: (0, 12, 3), 2: (8005, 8001, 2000), 3: None}


def test_empty_input_returns_no_rows_and_low_min_repeats_raises(spark):
    assert detect_runs(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="three times"):
        detect_runs(documents(spark, []), min_repeats=2)
