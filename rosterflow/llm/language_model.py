"""Document scoring with a recurrent language model trained on the full corpus.

A text's tokens are its ASCII-lowercased words followed by an end token. The network predicts each
token's output unit (its word class). The most frequent words have dedicated units, and the rest are
hashed into shared units by suffix. Within a unit, word probabilities come from corpus counts with
add-one smoothing. The counts table grows with the corpus and stays distributed; only a bounded head
of the most frequent words is sent to the tasks.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.averaging import Adam, train_and_average
from rosterflow.llm.gru import GRUNetwork, NetworkShape, initialize_weights
from rosterflow.llm.texts import (
    map_texts,
    mix64,
    to_raw_bytes,
    slice_text_batches,
    whole_text,
)
from rosterflow.llm.words import TokenizedTexts, count_words, find_word_indices
from rosterflow.operators.joins import lookup_join
from rosterflow.session import short_lived_shuffles
from rosterflow.sources.scratch import materialize

# Words never contain whitespace, so this token cannot collide with one.
END_TOKEN = "\n"

_SLICE_BYTES = 12 * 2**20


class TrainingSchedule(NamedTuple):
    """Settings for splitting a task's text into mini-batches. Every schedule covers every token.

    Attributes:
        truncation: Time steps per update in truncated backpropagation through time.
        slice_bytes: Bytes of text loaded at once and split into parallel sequences (lanes).
        updates_per_slice: Target number of updates per slice, which determines the lane count.
        max_lanes: Maximum lane count (batch size). Larger slices produce more updates instead.
    """

    truncation: int = 16
    slice_bytes: int = _SLICE_BYTES
    updates_per_slice: int = 128
    max_lanes: int = 512

    def lanes(self, n_tokens: int) -> int:
        """Return the number of parallel sequences for a slice of `n_tokens` tokens."""
        return min(
            n_tokens // (self.truncation * self.updates_per_slice) + 1, self.max_lanes
        )

    def windows(self, units: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each update's targets as a (step, lane) array, prefixed with the preceding step."""
        batch_size = self.lanes(len(units))
        n_steps = -(-len(units) // batch_size)
        for start in range(0, n_steps, self.truncation):
            step_indices = np.arange(start - 1, min(start + self.truncation, n_steps))
            yield units.take(
                n_steps * np.arange(batch_size) + step_indices[:, None], mode="wrap"
            )


def split_tokens(texts: pa.Array) -> TokenizedTexts:
    """Split each text into ASCII-lowercased words and append `END_TOKEN`."""
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    return TokenizedTexts(
        words.offsets + np.arange(len(words.offsets)),
        np.insert(words.codes, words.offsets[1:], len(words.vocabulary)),
        pa.concat_arrays(
            [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
        ),
    )


class HeadVocabulary(NamedTuple):
    """The end token followed by the most frequent `words`, in descending order of `counts`."""

    words: pa.Array
    counts: np.ndarray
    shape: NetworkShape

    @property
    def own_units(self) -> int:
        """The number of words with a dedicated unit. At least a quarter of the units are shared."""
        return min(
            1 + int(np.count_nonzero(self.counts[1:] > 1)), self.shape.units * 3 // 4
        )

    def shortened(self) -> Self:
        """Return a copy truncated to the words with dedicated units, which is all `units` needs."""
        indices = np.arange(self.own_units)
        return self._replace(
            words=self.words.take(indices), counts=self.counts[indices]
        )

    def units(self, words: pa.Array) -> np.ndarray:
        """Map each word to its dedicated unit, or hash its last two bytes to a shared unit."""
        n_dedicated, (offsets, data) = self.own_units, to_raw_bytes(
            words.cast(pa.string())
        )
        padded = np.append(data, np.uint8([0, 0]))
        sizes = np.diff(offsets)
        last, second_last = (
            padded[offsets[1:] - distance] * (sizes >= distance) for distance in (1, 2)
        )
        shared_units = n_dedicated + mix64(
            second_last.astype(np.uint64) << 8 | last
        ) % (self.shape.units - n_dedicated)
        ranks = find_word_indices(words, self.words[:n_dedicated])
        return np.where(ranks < n_dedicated, ranks, shared_units.astype(np.int32))


class LanguageModel(NamedTuple):
    """A trained model. `counts` has one row per `word` in the corpus; `unit_mass` is each unit's
    total smoothed count, plus one in shared units for out-of-vocabulary words.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    head: HeadVocabulary
    unit_mass: np.ndarray
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    learning_rates: tuple[float, ...] = (0.01, 0.006, 0.003),
    head_words: int = 2**18,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> LanguageModel:
    """Count all tokens and train the network on them for one epoch.

    Documents are hashed into one split per learning rate. Tasks train on a split with truncated
    backpropagation, and their weights are averaged before the next split. `head_words` does not
    affect results: it only limits how many counts are looked up without a join.

    The most frequent words get up to three quarters of `shape.units`, and the others share the
    rest. Each task trains on its rows in order, following `schedule`, so the weights depend on the
    table's file layout and partitioning. The counts do not.

    Null texts are treated as empty, and duplicate rows are counted each time. Empty input leaves
    the network untrained.
    """
    with short_lived_shuffles(docs.sparkSession):
        counts = materialize(count_words(docs, split_tokens), "counts")
    n_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    head = _head(counts, max(head_words, shape.units), shape)
    truncated_head = head.shortened()
    unit_mass = _compute_unit_mass(counts, truncated_head)

    weights = initialize_weights(shape, unit_mass)
    doc_split = F.pmod(F.xxhash64("doc_id"), F.lit(len(learning_rates)))
    for split_id, rate in enumerate(learning_rates):
        texts = docs.filter(doc_split == split_id).select(whole_text())
        train = partial(_train, head=truncated_head, rate=rate, schedule=schedule)
        weights = train_and_average(texts, weights, train)
    return LanguageModel(counts, n_tokens, vocab_size, head, unit_mass, weights)


def _head(counts: DataFrame, size: int, shape: NetworkShape) -> HeadVocabulary:
    """Build the head vocabulary, taking a count threshold from a histogram to sort fewer rows."""
    words = counts.filter(F.col("word") != END_TOKEN)
    histogram = words.groupBy(F.floor(F.log2("count")).alias("power")).agg(F.count("*"))
    min_count, n_candidates = 1, 0
    for power, bin_size in sorted(histogram.collect(), reverse=True):
        if n_candidates < size:
            min_count = 2**power
            n_candidates = n_candidates + bin_size
    ranked = (
        words.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(size - 1)
    )
    n_end_tokens = (
        counts.filter(F.col("word") == END_TOKEN).agg(F.sum("count")).first()[0] or 0
    )
    table = ranked.toArrow()
    vocabulary = pa.concat_arrays(
        [pa.array([END_TOKEN]), *table["word"].cast(pa.string()).chunks]
    )
    return HeadVocabulary(
        vocabulary, np.append(n_end_tokens, table["count"].to_numpy()), shape
    )


def _compute_unit_mass(counts: DataFrame, head: HeadVocabulary) -> np.ndarray:
    def sum_by_unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass = np.zeros(head.shape.units)
        for batch in batches:
            mass += np.bincount(
                head.units(batch["word"]), batch["count"].to_numpy() + 1, len(mass)
            )
        yield pa.record_batch({"unit": np.flatnonzero(mass), "mass": mass[mass > 0]})

    unit_totals = (
        counts.mapInArrow(sum_by_unit, "unit long, mass double")
        .groupBy("unit")
        .sum("mass")
    )
    mass = (np.arange(head.shape.units) >= head.own_units).astype(float)
    for unit, total in unit_totals.collect():
        mass[unit] += total
    return np.maximum(mass, 1)


def _train(
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
    head: HeadVocabulary,
    rate: float,
    schedule: TrainingSchedule,
) -> int:
    """Train on each slice as parallel sequences, carrying the hidden state across windows."""
    network = GRUNetwork(head.shape, weights)
    optimiser = Adam(weights, rate)
    n_tokens = 0
    for batch in slice_text_batches(batches, schedule.slice_bytes):
        words = split_tokens(batch["text"])
        units = head.units(words.vocabulary)[words.codes]
        state = network.blank_state(schedule.lanes(len(units)))
        for window in schedule.windows(units):
            gradient, state = network.gradient(window[:-1], window[1:], state)
            optimiser.descend(gradient / max(1.0, float(np.linalg.norm(gradient))))
        n_tokens += len(units)
    return n_tokens


def score_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, count of tokens seen in training (`n_known`), and
    log10 probability under the model (`score`) and an add-one unigram baseline (`base_score`).

    A null or empty text consists of just the end token. Rows are scored independently, even if ids
    are null or duplicated. Empty input returns no rows. A very long text is processed sequentially
    to carry the hidden state, which is far slower than scoring many short texts in a batch.
    """
    head = model.head
    weights = model.weights
    log_mass = np.log10(model.unit_mass)

    def score_batch(texts: pa.Array) -> list:
        words = split_tokens(texts)
        units = head.units(words.vocabulary)
        ranks = find_word_indices(words.vocabulary, head.words)
        counts = np.append(head.counts, 0)[ranks]
        unit_log_probs = GRUNetwork(head.shape, weights).log_likelihoods(
            units[words.codes], words.offsets
        )
        rare_positions = np.flatnonzero((ranks == len(head.words))[words.codes])
        rare_offsets = np.searchsorted(rare_positions, words.offsets).astype(np.int32)
        return [
            words.lengths,
            words.totals(counts > 0).astype(np.int64),
            words.totals(np.log10(counts + 1)),
            unit_log_probs / math.log(10) - words.totals(log_mass[units]),
            pa.ListArray.from_arrays(
                rare_offsets, words.vocabulary.take(words.codes[rare_positions])
            ),
        ]

    schema = "n_tokens long, known long, log_counts double, log_units double, rare array<string>"
    scored = map_texts(docs, score_batch, schema, slice_bytes=_SLICE_BYTES)
    scored = materialize(
        scored.withColumn("row", F.monotonically_increasing_id()), "scored"
    )
    rare_words = scored.select("row", F.posexplode("rare").alias("place", "word"))
    rare_counts = lookup_join(
        rare_words, model.counts, ["word"], "inner", ["row", "place"]
    )
    rare_totals = rare_counts.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))
    log_total = math.log10(model.tokens + model.distinct + 1)
    return scored.join(rare_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_units")).alias("score"),
    )
