"""Detect periodic runs (consecutively repeated word sequences) with a dictionary of basic factors.

A basic factor is a word n-gram whose length is a power of two. Each gets an id derived from the ids
of its two halves (Karp, Miller and Rosenberg, 1972). For a given run, take the smallest factor
length that is at least its period. Each factor in the run recurs one period later and no sooner, so
its next occurrences within twice that length form an arithmetic progression, whose step is a
candidate period. The next position has the same candidate if and only if the run continues, so
adjacent positions with equal candidates are merged into one run. Each period is a candidate at only
one factor length.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.texts import group_records_by_text, map_texts
from rosterflow.llm.words import TokenizedTexts

_RUNS_SCHEMA = "array<struct<start long, length long, period long>>"

_NO_FACTOR_ID = -1


class Factors(NamedTuple):
    """The factors of a given `length` that occur more than once in their text.

    `places` holds their start positions. For each word position, `gaps` holds the distance to the
    next occurrence of the factor starting there, or 0 if there is none.
    """

    length: int
    places: np.ndarray
    gaps: np.ndarray


def iter_basic_factors(words: TokenizedTexts) -> Iterator[Factors]:
    """Yield the repeated factors for each power-of-two length, until none remain.

    A factor that occurs only once cannot be part of a longer repeated factor. It is pruned, so
    ordinary prose is eliminated after a few iterations.
    """
    num_words = len(words.codes)
    text_ends = np.repeat(words.offsets[1:], words.lengths)
    length, positions = 1, np.arange(num_words)
    keys = words.owners * len(words.vocabulary) + words.codes
    while len(positions):
        order = np.argsort(keys, kind="stable")
        same_key = np.diff(keys[order]) == 0
        earlier = positions[order[:-1][same_key]]
        later = positions[order[1:][same_key]]
        factor_ids = np.full(num_words, _NO_FACTOR_ID)
        gaps = np.zeros(num_words, np.int64)
        factor_ids[earlier] = factor_ids[later] = np.cumsum(~same_key)[same_key]
        gaps[earlier] = later - earlier
        positions = positions[factor_ids[positions] != _NO_FACTOR_ID]
        yield Factors(length, positions, gaps)

        positions = positions[positions + length < text_ends[positions]]
        positions = positions[factor_ids[positions + length] != _NO_FACTOR_ID]
        keys = factor_ids[positions] * num_words + factor_ids[positions + length]
        length = 2 * length


def find_runs(words: TokenizedTexts, min_repeats: int, min_words: int) -> np.ndarray:
    """Return the starts, lengths and periods of the runs in all texts, sorted by start and period."""
    # Three repeats guarantee only one later occurrence of a factor; four guarantee two.
    num_successors = min(min_repeats - 2, 2)
    candidates = [np.zeros((3, 0), np.int64)]
    for length, positions, gaps in iter_basic_factors(words):
        steps = gaps[positions]
        in_progression = gaps[positions + (num_successors - 1) * steps] == steps
        is_candidate = in_progression & (steps <= length) & (2 * steps > length)
        positions = positions[is_candidate]
        steps = steps[is_candidate]
        is_start = (np.diff(positions, prepend=-2) != 1) | (
            np.diff(steps, prepend=0) != 0
        )
        starts = positions[is_start]
        periods = steps[is_start]
        last_positions = positions[np.roll(is_start, -1)]
        candidates.append(
            np.stack(
                [
                    starts,
                    last_positions - starts + num_successors * periods + length,
                    periods,
                ]
            )
        )
    runs = np.hstack(candidates)
    runs = runs[:, runs[1] >= np.maximum(min_words, min_repeats * runs[2])]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def detect_runs(
    docs: DataFrame,
    min_repeats: int = 4,
    min_words: int = 6,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Find all periodic runs in each full text and collapse each run to a single period.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of at
    least `min_words` words that repeats its smallest period at least `min_repeats` times. Runs may
    overlap or be nested.

    Returns one row per input row: the `keep` columns, `n_words`, `runs` (each with its `length`,
    sorted by zero-based `start` and then `period`), and the `collapsed` text, which drops the words
    after each run's first period and joins the rest with single spaces.

    A null or blank text has no runs and collapses to an empty string. Duplicate rows and null ids
    are preserved, and empty input returns no rows. No shuffle is needed. A text of n words takes
    about 100 * n bytes of memory and at most one sort of its words per power of two up to n.
    """
    if min_repeats < 3:
        raise ValueError("A run must repeat its period at least three times")

    def detect_batch(texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        words = TokenizedTexts.split(texts)
        starts, lengths, periods = find_runs(words, min_repeats, min_words)
        text_indices = words.owners_at(starts)
        fields = {
            "start": starts - words.offsets[text_indices],
            "length": lengths,
            "period": periods,
        }
        collapsed = _remove_spans(words, starts + periods, starts + lengths)
        return (
            words.lengths,
            group_records_by_text(text_indices, len(texts), **fields),
            collapsed,
        )

    return map_texts(
        docs, detect_batch, f"n_words long, runs {_RUNS_SCHEMA}, collapsed string", keep
    )


def strongest_run(runs: Column) -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if none exist."""

    def max_by_ratio(best: Column, run: Column) -> Column:
        has_higher_ratio = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_higher_ratio, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_ratio)


def _remove_spans(
    words: TokenizedTexts, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Return the texts with the given word spans removed. Spans may overlap."""
    size = len(words.codes) + 1
    coverage = np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
    )
    kept_positions = np.flatnonzero(coverage[:-1] == 0)
    offsets = np.searchsorted(kept_positions, words.offsets).astype(np.int32)
    word_lists = pa.ListArray.from_arrays(
        offsets, words.vocabulary.take(words.codes[kept_positions])
    )
    return pc.binary_join(word_lists, " ")
