"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its affixes, its byte n-grams and its entry in a lexicon of common words.
Transition weights model how likely a text is to switch language. Only document-level labels are
available, so training sequences are built by concatenating spans of documents in different
languages.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.averaging import Adam, train_and_average
from rosterflow.llm.crf import forward_backward, label_chains
from rosterflow.llm.texts import (
    group_records_by_text,
    map_texts,
    concat_ranges,
    to_raw_bytes,
    segment_sums,
    slice_text_batches,
    whole_text,
)
from rosterflow.llm.words import TokenizedTexts, count_words, find_word_indices
from rosterflow.operators.joins import lookup_join
from rosterflow.sources.scratch import materialize

UNDETERMINED = "und"

_HASH_BITS = 16
_NGRAM_BYTES = (2, 3, 4)
_AFFIX_BYTES = (1, 2, 3, 4, 5)

_SHARD_ROWS = 1000
_CHAIN_WORDS = 32
_MEAN_SPAN_WORDS = 16
_SPANS_PER_UPDATE = 192

_SPANS_SCHEMA = "array<struct<lang string, first_word long, words long>>"


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words, stripping non-letters and dropping words left empty."""
    words = TokenizedTexts.split(texts)
    lowercased = pc.utf8_lower(words.vocabulary)
    has_non_letters = pc.invert(pc.utf8_is_alpha(lowercased))
    stripped = pc.replace_substring_regex(
        lowercased.filter(has_non_letters), r"\PL+", ""
    )
    return words.respell(pc.replace_with_mask(lowercased, has_non_letters, stripped))


class WordFeatures:
    """The active feature indices for each word in a vocabulary."""

    def __init__(self, words: pa.Array, entries: np.ndarray) -> None:
        self._offsets, data = to_raw_bytes(words)
        self._sizes, starts, stops = (
            np.diff(self._offsets),
            self._offsets[:-1],
            self._offsets[1:],
        )
        padded = np.append(data, np.zeros(8, np.uint8))
        byte_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1).copy()
        masks = np.array([256**size - 1 for size in range(8)], np.uint64)

        def hash_features(
            feature_type: int, values: np.ndarray, sizes: np.ndarray
        ) -> np.ndarray:
            tagged = values & masks[sizes] | np.uint64(feature_type << 56)
            return (tagged * np.uint64(0x9E3779B97F4A7C15) >> 64 - _HASH_BITS).view(
                np.int64
            )

        remaining = np.repeat(stops, self._sizes) - np.arange(len(data))
        self._per_byte = [
            hash_features(size, byte_windows[:-1], np.minimum(remaining, size))
            for size in _NGRAM_BYTES
        ]
        self._per_word = [2**_HASH_BITS + entries]
        for size in _AFFIX_BYTES:
            sizes = np.minimum(self._sizes, size)
            self._per_word.append(hash_features(8 + size, byte_windows[starts], sizes))
            self._per_word.append(
                hash_features(16 + size, byte_windows[stops - sizes], sizes)
            )

    def scores(self, emissions: np.ndarray) -> np.ndarray:
        """Return the log potential of each word under each language."""
        return np.column_stack(
            [
                segment_sums(
                    sum(map(row.take, self._per_byte)), self._offsets, row.dtype
                )
                + sum(map(row.take, self._per_word))
                for row in emissions
            ]
        )

    def gradient(self, score_grads: np.ndarray, n_features: int) -> np.ndarray:
        """Backpropagate score gradients to the feature weights, returning one row per language."""
        feature_ids = np.concatenate([*self._per_byte, *self._per_word])
        word_ids = np.arange(len(self._sizes))
        ngram_word_ids = np.tile(np.repeat(word_ids, self._sizes), len(self._per_byte))
        feature_word_ids = np.append(
            ngram_word_ids, np.tile(word_ids, len(self._per_word))
        )
        return np.stack(
            [
                np.bincount(feature_ids, row[feature_word_ids], n_features)
                for row in score_grads
            ]
        )


class LanguageTagger(NamedTuple):
    """A trained CRF. `weights` holds the transition weights followed by the emission weights."""

    languages: list[str]
    lexicon: pa.Array
    weights: np.ndarray

    def parts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the transition and emission matrices, each with one row per language."""
        n_languages = len(self.languages)
        transitions, emissions = np.split(self.weights, [n_languages * n_languages])
        return transitions.reshape(n_languages, n_languages), emissions.reshape(
            n_languages, -1
        )

    def slopes(
        self,
        features: WordFeatures,
        codes: np.ndarray,
        chain_offsets: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Return the weight gradient of the negative log-likelihood of the labelled sequences."""
        transitions, emissions = self.parts()
        score_grads, transition_grads = forward_backward(
            features.scores(emissions), codes, chain_offsets, transitions
        )
        score_grads[np.arange(len(labels)), labels] -= 1
        next_positions = np.delete(np.arange(len(labels)), chain_offsets[:-1])
        np.subtract.at(
            transition_grads, (labels[next_positions - 1], labels[next_positions]), 1
        )
        word_grads = np.stack(
            [np.bincount(codes, language_grads) for language_grads in score_grads.T]
        )
        return np.append(
            transition_grads, features.gradient(word_grads, emissions.shape[1])
        )

    def tag(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
        """Return each text's dominant language, its expected word share, and all language spans."""
        words, (transitions, emissions) = split_words(texts), self.parts()
        entries = find_word_indices(words.vocabulary, self.lexicon)

        def score_words(codes: np.ndarray) -> np.ndarray:
            return WordFeatures(words.vocabulary.take(codes), entries[codes]).scores(
                emissions
            )

        labels, marginal_sums = label_chains(
            score_words, words.codes, words.offsets, transitions
        )
        shares = marginal_sums / np.maximum(words.lengths, 1)[:, None]
        language_names = pa.array([*self.languages, UNDETERMINED])
        dominant_labels = np.where(
            words.lengths > 0, shares.argmax(1), len(self.languages)
        )

        span_offsets = words.bounds(np.flatnonzero(np.diff(labels)) + 1)
        text_indices = words.owners_at(span_offsets[:-1])
        spans = group_records_by_text(
            text_indices,
            len(texts),
            lang=language_names.take(labels[span_offsets[:-1]]),
            first_word=span_offsets[:-1] - words.offsets[text_indices],
            words=np.diff(span_offsets),
        )
        return language_names.take(dominant_labels), np.minimum(shares.max(1), 1), spans


def fit_language_tagger(
    docs: DataFrame,
    max_rows_per_language: int = 1000,
    lexicon_words: int | None = 20_000,
    learning_rates: tuple[float, ...] = (0.02, 0.005),
    least_updates: int = 40,
) -> LanguageTagger:
    """Train a tagger on `text` and `lang`, using at most `max_rows_per_language` rows per language.

    Rows are sampled by a hash of their id, or of their text if the id is null. Rows with a null
    language or no letters are skipped. If no rows remain, the only language is `und`.

    The `lexicon_words` most frequent words that occur at least twice in the sample (all of them if
    `None`) get a dedicated feature; all words have affix and n-gram features. For each learning
    rate, each shard of the sample trains on about as many words as it contains, with a minimum of
    `least_updates` updates.
    """
    sample = _sample_per_language(docs, max_rows_per_language)
    row_counts = dict(sample.groupBy("lang").count().collect())
    languages = sorted(row_counts) or [UNDETERMINED]
    frequent_words = count_words(sample, split_words).filter(F.col("count") > 1)
    ranked = frequent_words.orderBy(F.desc("count"), "word")
    lexicon = (
        ranked if lexicon_words is None else ranked.limit(lexicon_words)
    ).toArrow()["word"]
    weights_per_language = len(languages) + 2**_HASH_BITS + len(lexicon) + 1
    weights = np.zeros(len(languages) * weights_per_language, np.float32)
    untrained = LanguageTagger(
        languages, lexicon.combine_chunks().cast(pa.string()), weights[:0]
    )

    # Each shard trains a full copy of the weights, so use a few balanced shards that each cover
    # all languages.
    shards = sample.repartition(sum(row_counts.values()) // _SHARD_ROWS + 1)
    shards = shards.sortWithinPartitions(F.xxhash64("lot"), "lang")
    for rate in learning_rates:
        train = partial(
            _train, tagger=untrained, rate=rate, least_updates=least_updates
        )
        weights = train_and_average(shards, weights, train)
    return untrained._replace(weights=weights)


def _sample_per_language(docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows per language, downsampling to slightly more before ranking."""
    labelled = docs.filter(F.col("lang").isNotNull())
    language_counts = materialize(labelled.groupBy("lang").count(), "languages")
    sample_hash = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(
        F.xxhash64("doc_id")
    )
    hashed_docs = labelled.select(sample_hash.alias("lot"), "lang", whole_text())
    ranked = (
        lookup_join(hashed_docs, language_counts, ["lang"], "inner", ["lot"])
        .filter(F.pmod("lot", "count") < 1.2 * max_rows + 20)
        .filter(F.col("text").rlike(r"\p{L}"))
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("lang").orderBy("lot", "text")),
        )
    )
    return materialize(
        ranked.filter(F.col("rank") <= max_rows).select(*hashed_docs.columns),
        "labelled",
    )


def _train(
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
    tagger: LanguageTagger,
    rate: float,
    least_updates: int,
) -> int:
    """Maximise the conditional likelihood of sequences built from randomly sampled spans.

    Samples about as many words as each slice contains. Returns the number of non-empty texts.
    """
    tagger = tagger._replace(weights=weights)
    optimiser = Adam(weights, rate)
    n_texts = 0
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"].cast(pa.string()))
        if not len(non_empty := np.flatnonzero(words.lengths)):
            continue
        entries = find_word_indices(words.vocabulary, tagger.lexicon)
        text_labels = find_word_indices(
            batch["lang"].cast(pa.string()), pa.array(tagger.languages)
        )
        rng = np.random.default_rng([len(words.codes), int(1 / rate)])
        n_updates = len(words.codes) // (_SPANS_PER_UPDATE * _MEAN_SPAN_WORDS)
        for _ in range(max(n_updates, 1 if n_texts else least_updates)):
            text_indices = rng.choice(non_empty, _SPANS_PER_UPDATE)
            target_lengths = rng.geometric(1 / _MEAN_SPAN_WORDS, len(text_indices))
            lengths = np.minimum(target_lengths, words.lengths[text_indices])
            starts = rng.integers(
                words.offsets[text_indices],
                words.offsets[text_indices + 1] - lengths + 1,
            )
            unique_codes, codes = np.unique(
                words.codes[concat_ranges(starts, lengths)], return_inverse=True
            )
            labels = np.repeat(text_labels[text_indices], lengths)
            chain_offsets = np.append(
                np.arange(0, len(codes), _CHAIN_WORDS), len(codes)
            )

            features = WordFeatures(
                words.vocabulary.take(unique_codes), entries[unique_codes]
            )
            gradient = tagger.slopes(features, codes, chain_offsets, labels)
            optimiser.descend((gradient / len(labels)).astype(np.float32))
        n_texts += len(non_empty)
    return n_texts


def identify_languages(
    docs: DataFrame, tagger: LanguageTagger, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep` columns, dominant language (`lang_pred`), that language's expected
    share of the words (`score`), and language `spans`. Only words containing a letter are counted.

    A text that is null or has no letters is labelled `und`, with score 0 and no spans. Ties go to
    the language that sorts first. Duplicate rows and null ids are preserved, and empty input
    returns no rows. No shuffle is required. A very long text is labelled in blocks as a single
    sequence: it takes about twice as long as the same words in short texts, and its memory use does
    not grow with the number of languages.
    """
    schema = f"lang_pred string, score double, spans {_SPANS_SCHEMA}"
    return map_texts(docs, tagger.tag, schema, keep)
