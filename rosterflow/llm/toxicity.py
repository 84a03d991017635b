"""Toxicity scoring based on the clauses matched by a weighted finite-state grammar.

Two things are learned from labels: additional insult words and stems, in any language, and a
calibration that maps the total weight of a text's matched clauses to a probability.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.additive import sigmoid
from rosterflow.llm.corpus import sample_labelled_documents, deduplicate_by_id
from rosterflow.llm.texts import (
    group_records_by_text,
    map_texts,
    slice_text_batches,
    whole_text,
)
from rosterflow.llm.toxic_grammar import (
    CUES,
    INSULT,
    OTHER,
    QUOTE,
    SLIGHT,
    UNQUOTE,
    VIOLENCE,
    build_clause_grammar,
)
from rosterflow.llm.words import TokenizedTexts, find_word_indices, hash_words
from rosterflow.sources.scratch import materialize

# To cover inflections, a word also matches by its prefixes of these lengths, written as `prefix*`.
_STEM_LENGTHS = (7, 5, 4)

# Prior intercept and coefficients for evidence and evidence density: one targeted insult is toxic
# and one isolated word is not. The density coefficient is the most strongly regularized.
_PRIOR_CALIBRATION = (-3.0, 6.5, 0.0)
_PRIOR_STRENGTH = np.array([0.05, 0.02, 0.1])

_TERM_COLUMNS = ["term", "context", "texts", "uses"]
_CLAUSES_TYPE = "array<struct<clause string, weight double>>"


def _split(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase words, commas and quotes, with a period at each clause boundary.

    Opening quotes vary by language, so the character itself decides only when it stands alone.
    Otherwise a quote opens if a word immediately follows. A line break ends a clause only before a
    blank line or a capitalized word.
    """
    raw_tokens = TokenizedTexts.split(
        pc.replace_substring_regex(texts, r"\n(\s*\n|\p{Lu}\p{Ll})", r" . \1")
    )
    lowercased = pc.utf8_lower(raw_tokens.vocabulary)
    non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    normalized = lowercased.filter(non_alnum)
    for pattern, replacement in (
        ("['’¿¡]", ""),
        (r'[^\pL\pM\pN.!?;,"“”„«»]+', " "),
        ("[.!?;]+", " . "),
        (r'["“”„«»]+([\pL\pN])|^[“„«]$', r" < \1"),
        ('["“”„«»]+', f" {CUES[UNQUOTE]} "),
        ("<", CUES[QUOTE]),
        (",", " , "),
    ):
        normalized = pc.replace_substring_regex(normalized, pattern, replacement)
    return raw_tokens.respell(pc.replace_with_mask(lowercased, non_alnum, normalized))


def _is_quoted(tokens: TokenizedTexts, positions: np.ndarray) -> np.ndarray:
    """Return whether each position lies between consecutive opening and closing quotes in a text."""
    opening, closing = (
        tokens.vocabulary.index(CUES[role]).as_py() for role in (QUOTE, UNQUOTE)
    )
    quote_positions = np.flatnonzero(
        (tokens.codes == opening) | (tokens.codes == closing)
    )
    is_opening = tokens.codes[quote_positions] == opening
    paired = (
        is_opening[:-1]
        & ~is_opening[1:]
        & (np.diff(tokens.owners_at(quote_positions)) == 0)
    )
    return np.r_[False, paired, False][np.searchsorted(quote_positions, positions)]


def _term_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their stems of each length, with null where a word is too short."""
    yield vocabulary
    for length in _STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(vocabulary, 0, length)
        stems = pc.binary_join_element_wise(prefixes, "*", "")
        yield pc.if_else(pc.greater(pc.utf8_length(vocabulary), length), stems, None)


class ToxicityModel:
    """Scores texts using the grammar, its cue words, extra weighted `insults` and a calibration."""

    def __init__(
        self,
        insults: Mapping[str, float] | None = None,
        calibration: Sequence[float] = _PRIOR_CALIBRATION,
    ) -> None:
        self.insults = dict(insults or {})
        self.calibration = tuple(calibration)
        lexicon = {term: (INSULT, strength) for term, strength in self.insults.items()}
        lexicon |= {
            word: (role, 1.0) for role, words in CUES.items() for word in words.split()
        }
        roles, strengths = zip(*lexicon.values(), (OTHER, 1.0))
        self._terms = pa.array(list(lexicon), pa.string())
        self._roles = np.array(roles, object)
        self._strengths = np.array(strengths)
        self._heads = np.isin(roles, (INSULT, SLIGHT, VIOLENCE))
        self._grammar = build_clause_grammar()

    def score(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Return each text's toxicity probability, evidence, token count and matched clauses."""
        tokens = _split(texts)
        unknown_id = len(self._terms)
        term_ids = np.full(len(tokens.vocabulary), unknown_id)
        for forms in _term_forms(tokens.vocabulary):
            term_ids = np.where(
                term_ids == unknown_id, find_word_indices(forms, self._terms), term_ids
            )

        # Parse only clauses with a candidate head, since the grammar rejects all others.
        periods = np.flatnonzero(tokens.codes == tokens.vocabulary.index(".").as_py())
        bounds = tokens.bounds(periods + 1)
        heads = np.flatnonzero(self._heads[term_ids][tokens.codes])
        clauses = np.unique(np.searchsorted(bounds, heads, "right") - 1)
        clause_term_ids = (
            term_ids[tokens.codes[bounds[i] : bounds[i + 1]]] for i in clauses
        )
        is_quoted = _is_quoted(tokens, bounds[clauses])
        weights = np.fromiter(map(self._weigh, clause_term_ids, is_quoted), float)
        clauses, weights = clauses[weights > 0], weights[weights > 0]

        text_indices = tokens.owners_at(bounds[clauses])
        evidence = np.bincount(text_indices, weights, len(texts)).astype(float)
        codes = pa.ListArray.from_arrays(bounds.astype(np.int32), tokens.codes).take(
            clauses
        )
        words = pa.ListArray.from_arrays(
            codes.offsets, tokens.vocabulary.take(codes.flatten())
        )
        clause_texts = pc.binary_join(words, " ")
        matches = group_records_by_text(
            text_indices, len(texts), clause=clause_texts, weight=weights
        )
        probability = sigmoid(
            _calibration_features(evidence, tokens.lengths) @ self.calibration
        )
        return probability, evidence, tokens.lengths, matches

    def _weigh(self, term_ids: np.ndarray, is_quoted: bool) -> float:
        symbols = zip(self._roles[term_ids], self._strengths[term_ids].tolist())
        return self._grammar.best_weight(
            [(QUOTE, 1.0), *symbols] if is_quoted else symbols
        )


def _calibration_features(evidence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    density = 100 * evidence / np.maximum(lengths, 100)
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(density)]
    )


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency (`texts`) and occurrence count (`uses`) per batch.

    Non-toxic texts are aggregated into one row per term. Each toxic text gets its own row, with a
    hash of the words around the first occurrence as `context`. Consecutive repeats count once.
    """
    for batch in slice_text_batches(batches):
        tokens = _split(batch["text"])
        text_indices = tokens.owners
        is_toxic = batch["label"].to_numpy() == 1
        hashes = hash_words(tokens.vocabulary)[tokens.codes]
        contexts = (3 * tokens.before(hashes) + tokens.after(hashes)).view(np.int64)
        is_run_start = np.diff(text_indices << 32 | tokens.codes, prepend=-1) != 0
        for forms in _term_forms(tokens.vocabulary):
            terms = forms.dictionary_encode()
            codes = (
                terms.indices.fill_null(-1).to_numpy().astype(np.int64)[tokens.codes]
            )
            sorted_keys = np.sort(
                (codes << 32 | np.arange(len(codes)))[is_run_start & (codes >= 0)]
            )
            codes = sorted_keys >> 32
            positions = sorted_keys & 0xFFFFFFFF
            starts = np.flatnonzero(
                np.diff(codes << 32 | text_indices[positions], prepend=-1)
            )
            codes, positions, counts = (
                codes[starts],
                positions[starts],
                np.diff(starts, append=len(codes)),
            )
            toxic_mask = is_toxic[text_indices[positions]]
            yield _aggregate_term_counts(
                terms.dictionary, codes[~toxic_mask], counts[~toxic_mask]
            )
            codes = codes[toxic_mask]
            positions = positions[toxic_mask]
            counts = counts[toxic_mask]
            columns = [
                terms.dictionary.take(codes),
                contexts[positions],
                np.ones_like(counts),
                counts,
            ]
            yield pa.record_batch(columns, _TERM_COLUMNS)


def _aggregate_term_counts(
    terms: pa.Array, codes: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    doc_freqs = np.bincount(codes, minlength=len(terms))
    total_counts = np.bincount(codes, counts, len(terms)).astype(np.int64)
    columns = [terms, pa.nulls(len(terms), pa.int64()), doc_freqs, total_counts]
    return pa.record_batch(columns, _TERM_COLUMNS).filter(doc_freqs > 0)


def _learn_insults(sample_df: DataFrame, min_precision: float) -> dict[str, float]:
    """Map terms significantly associated with toxicity to their share of toxic occurrences.

    Toxic texts are deduplicated by term context; otherwise every word of a widely copied text would
    look like an insult. The likelihood ratio threshold rises with the number of terms tested.
    """
    base_rate = sample_df.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return {}
    is_toxic = F.col("context").isNotNull()
    counts_df = materialize(
        sample_df.mapInArrow(
            _term_counts, "term string, context long, texts long, uses long"
        )
        .repartition("term")
        .groupBy("term", "context")
        .agg(
            F.when(is_toxic, 1).otherwise(F.sum("texts")).alias("texts"),
            F.when(is_toxic, F.max("uses")).otherwise(F.sum("uses")).alias("uses"),
        )
        .groupBy("term")
        .agg(
            F.count("context").alias("toxic_texts"),
            F.sum("texts").alias("texts"),
            F.sum(F.when(is_toxic, F.col("uses"))).alias("toxic_uses"),
            F.sum("uses").alias("uses"),
        )
        .filter(F.col("toxic_texts") > 1),
        "terms",
    )
    positives = F.col("toxic_texts")
    negatives = F.col("texts") - F.col("toxic_texts")
    toxic_rate = positives / F.col("texts")
    strength = F.col("toxic_uses") / (F.col("uses") + 1)
    negatives_llr = F.when(
        negatives > 0, negatives * F.log((1 - toxic_rate) / (1 - base_rate))
    ).otherwise(0)
    significant_df = (
        counts_df.filter(
            (toxic_rate > base_rate)
            & (strength >= base_rate + min_precision * (1 - base_rate))
        )
        .withColumn("ratio", positives * F.log(toxic_rate / base_rate) + negatives_llr)
        .filter(F.col("ratio") > math.log(counts_df.count() + 1))
    )
    return dict(sorted(significant_df.select("term", strength).collect()))


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps, regularized toward the prior calibration."""
    weights = np.array(_PRIOR_CALIBRATION)
    for _ in range(60):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + _PRIOR_STRENGTH * (
            weights - _PRIOR_CALIBRATION
        )
        hessian = (features.T * probs * (1 - probs)) @ features + np.diag(
            _PRIOR_STRENGTH
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return weights


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 20_000,
    min_precision: float = 0.6,
) -> ToxicityModel:
    """Fit a model on the full text of at most `max_rows` documents labelled 0 or 1 in `labels`.

    A term is learned as an insult only if its share of toxic occurrences is at least
    `min_precision` of the way from the base rate to 1. Null labels are ignored. For duplicate ids,
    the least toxic row is used for calibration. With no labels, the model uses only the grammar and
    its built-in cue words.
    """
    labelled_df = sample_labelled_documents(docs, labels, label_col, max_rows)
    sample_df = materialize(
        labelled_df.select("doc_id", "label", whole_text()), "labelled"
    )
    insults = _learn_insults(sample_df, min_precision)
    scored_df = score_toxicity(sample_df, ToxicityModel(insults), ["doc_id", "label"])
    rows = deduplicate_by_id(scored_df.drop("clauses")).toArrow().sort_by("doc_id")
    features = _calibration_features(
        rows["evidence"].to_numpy(), rows["n_tokens"].to_numpy()
    )
    return ToxicityModel(insults, _calibrate(features, rows["label"].to_numpy()))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score the toxicity of each row without a shuffle.

    Returns the `keep` columns, a `score` from 0 to 1, the matched `clauses` with their weights, the
    sum of those weights as `evidence`, and the text's `n_tokens`.

    A null or empty text scores like any text with no matches. Duplicate rows and null ids are
    preserved, and empty input returns no rows. Cost is linear in text length.
    """
    schema = f"score double, evidence double, n_tokens long, clauses {_CLAUSES_TYPE}"
    return map_texts(docs, model.score, schema, keep)
