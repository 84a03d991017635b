"""Dictionary-encoded tokenization, so that string operations run once per distinct word."""

from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.texts import (
    SLICE_BYTES,
    segment_sums,
    slice_text_batches,
    whole_text,
)


class TokenizedTexts(NamedTuple):
    """Text `i` consists of the words `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace (space and character codes 9 to 13)."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        return cls(
            offsets, encoded.indices.to_numpy(), encoded.dictionary
        )._without_empty()

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def owners_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each of the given word positions."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def before(self, values: np.ndarray) -> np.ndarray:
        """Return the previous word's value for each word, or 0 at the start of a text."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1][self.lengths > 0]] = 0
        return shifted

    def after(self, values: np.ndarray) -> np.ndarray:
        """Return the next word's value for each word, or 0 at the end of a text."""
        shifted = np.roll(values, -1)
        shifted[self.offsets[1:][self.lengths > 0] - 1] = 0
        return shifted

    def bounds(self, split_points: np.ndarray) -> np.ndarray:
        """Return the segment offsets after splitting at text boundaries and `split_points`."""
        merged = np.sort(np.append(self.offsets, split_points))
        return merged[np.diff(merged, prepend=-1) > 0]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, indexed by vocabulary entry, over the words of each text."""
        return segment_sums(values[self.codes], self.offsets)

    def respell(self, replacements: pa.Array) -> Self:
        """Replace each vocabulary entry with the zero or more words in its replacement string."""
        tokens = type(self).split(replacements)
        code_lists = pa.LargeListArray.from_arrays(tokens.offsets, tokens.codes).take(
            self.codes
        )
        offsets = code_lists.offsets.to_numpy()[self.offsets]
        return type(self)(offsets, code_lists.flatten().to_numpy(), tokens.vocabulary)

    def _without_empty(self) -> Self:
        empty_positions = np.flatnonzero(
            self.codes == self.vocabulary.index("").as_py()
        )
        offsets = self.offsets - np.searchsorted(empty_positions, self.offsets)
        return type(self)(
            offsets, np.delete(self.codes, empty_positions), self.vocabulary
        )


def find_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in `vocabulary`, or `len(vocabulary)` if it is missing."""
    return (
        pc.index_in(words, value_set=vocabulary).fill_null(len(vocabulary)).to_numpy()
    )


def find_distinct_word_indices(
    distinct_words: pa.Array, vocabulary: pa.Array
) -> np.ndarray:
    """Like `find_word_indices` for distinct words; faster when `vocabulary` is much larger."""
    indices = np.full(len(distinct_words) + 1, len(vocabulary))
    indices[find_word_indices(vocabulary, distinct_words)] = np.arange(len(vocabulary))
    return indices[:-1]


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def count_words(
    docs: DataFrame, tokenize: Callable[[pa.Array], TokenizedTexts]
) -> DataFrame:
    """Return the `count` of each `word`, pre-aggregating in each task to avoid hot keys."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 2 * SLICE_BYTES):
            words = tokenize(batch["text"])
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            yield pa.record_batch({"word": words.vocabulary, "count": counts}).filter(
                counts > 0
            )

    partial_counts = docs.select(whole_text()).mapInArrow(
        count_partition, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
