"""Text quality classifier: an additive model over language-agnostic text statistics."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rosterflow.llm.additive import AdditiveModel, fit_additive_model
from rosterflow.llm.corpus import sample_labelled_documents, deduplicate_by_id
from rosterflow.llm.texts import map_texts, to_raw_bytes, segment_sums
from rosterflow.llm.words import TokenizedTexts

# Each class contributes one feature: the fraction of a text's bytes in that class.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES.values())
            if byte in chars
        ),
        255,
    )
    for byte in range(256)
)

FEATURES = (
    *_CHARACTER_CLASSES,
    "words",
    "word_length",
    "short_words",
    "long_words",
    "words_without_letter",
    "doubled_words",
    "distinct_words",
    "distinct_triples",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. All except `words` and `word_length` are fractions."""
    offsets, data = to_raw_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    class_counts = [
        np.diff(np.searchsorted(np.flatnonzero(byte_classes == class_id), offsets))
        for class_id in range(len(_CHARACTER_CLASSES))
    ]

    words = TokenizedTexts.split(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    text_indices = words.owners
    codes = words.codes.astype(np.int64) + 1
    base = len(word_lengths) + 1

    def count_distinct(values: np.ndarray) -> np.ndarray:
        """Count the distinct values per text, comparing them by a 44-bit hash."""
        hashes = (values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 20).view(
            np.int64
        )
        sorted_keys = np.sort(text_indices << 44 | hashes)
        return segment_sums(np.diff(sorted_keys, prepend=-1) != 0, words.offsets)

    prev_codes = words.before(codes)
    word_stats = [
        *map(
            words.totals,
            (word_lengths, word_lengths <= 3, word_lengths >= 15, ~has_letter),
        ),
        segment_sums(codes == prev_codes, words.offsets),
        count_distinct(codes),
        count_distinct((words.before(prev_codes) * base + prev_codes) * base + codes),
    ]
    byte_ratios = np.array(class_counts) / np.maximum(np.diff(offsets), 1)
    word_ratios = np.array(word_stats) / np.maximum(words.lengths, 1)
    return np.vstack([byte_ratios, words.lengths, word_ratios]).T


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 50_000
) -> AdditiveModel:
    """Fit the model on the full text of at most `max_rows` documents labelled 0 or 1 in `labels`.

    Features are computed on the executors, so no text is collected to the driver. Null labels are
    ignored. For duplicate ids, the row whose features sort first is used. With no labels, every
    text scores 0.5.
    """
    sample = sample_labelled_documents(docs, labels, label, max_rows)
    schema = ", ".join(f"{name} double" for name in FEATURES)
    feature_rows = map_texts(
        sample,
        lambda texts: extract_text_features(texts).T,
        schema,
        ["doc_id", "label"],
    )
    table = deduplicate_by_id(feature_rows).toArrow().sort_by("doc_id")
    features = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return fit_additive_model(features, table["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: AdditiveModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep` columns and `score`, the probability that its text is high quality.

    A null text is scored as an empty string, whose features are all 0. Duplicate rows and null ids
    are preserved, and empty input returns no rows. No shuffle is needed. Long texts are processed
    in full, so memory grows with text length.
    """
    return map_texts(
        docs,
        lambda texts: [model.probability(extract_text_features(texts))],
        "score double",
        keep,
    )
