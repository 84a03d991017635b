"""Test forward-backward against brute force, and the tagger on held-out and mixed-language text."""

import tracemalloc
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from rosterflow.llm import production, queries
from rosterflow.llm.crf import forward_backward, label_chains
from rosterflow.llm.language_id import (
    LanguageTagger,
    WordFeatures,
    fit_language_tagger,
    identify_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    assign_fold,
    generate_text,
    read_column_by_doc_id,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def tagger(spark, sample):
    return production.train_language_tagger(spark, sample)


def test_marginals_and_expected_transitions_match_brute_force():
    rng = np.random.default_rng(1)
    scores = rng.normal(0, 2, (5, 3))
    transitions = rng.normal(0, 2, (3, 3))
    offsets = np.cumsum([0, 3, 0, 1, 6, 3])
    word_ids = rng.integers(0, 5, offsets[-1])
    marginals = np.zeros((len(word_ids), 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in pairwise(offsets):
        paths = np.array(list(product(range(3), repeat=stop - start)), int)
        log_scores = scores[word_ids[start:stop], paths].sum(1)
        log_scores += transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        for path, probability in zip(
            paths, np.exp(log_scores) / np.exp(log_scores).sum()
        ):
            marginals[np.arange(start, stop), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, word_ids, offsets, transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


@pytest.mark.parametrize(
    ("block_places", "stickiness"), [(1, 0), (4, 0), (4, 9), (50, 3)]
)
def test_blockwise_labelling_matches_full_forward_backward(block_places, stickiness):
    rng = np.random.default_rng(2)
    scores = rng.normal(0, 0.5, (30, 3))
    transitions = rng.normal(0, 1, (3, 3)) + stickiness * np.eye(3)
    offsets = np.cumsum([0, 0, 201, 1, 0, 8, 50, 0])
    word_ids = rng.integers(0, 30, offsets[-1])
    marginals, _ = forward_backward(scores, word_ids, offsets, transitions)
    labels, sums = label_chains(
        scores.__getitem__, word_ids, offsets, transitions, block_places, 200
    )
    assert (labels == marginals.argmax(1)).all()
    assert sums == pytest.approx(
        np.array([marginals[a:b].sum(0) for a, b in pairwise(offsets)]), 1e-3
    )


def create_random_tagger(num_languages, lexicon):
    num_weights = num_languages * (num_languages + 2**16 + len(lexicon) + 1)
    weights = np.random.default_rng(3).normal(0, 0.3, num_weights).astype(np.float32)
    return LanguageTagger(
        [f"l{i:03}" for i in range(num_languages)], pa.array(lexicon), weights
    )


def reference_feature_indices(word, lexicon):
    def hash_feature(kind, ngram):
        return (
            int.from_bytes(ngram, "little") | kind << 56
        ) * 0x9E3779B97F4A7C15 % 2**64 >> 48

    data = word.encode()
    return [
        2**16 + [*lexicon, word].index(word),
        *(
            hash_feature(size, data[i : i + size])
            for size in (2, 3, 4)
            for i in range(len(data))
        ),
        *(hash_feature(8 + size, data[:size]) for size in range(1, 6)),
        *(hash_feature(16 + size, data[-size:]) for size in range(1, 6)),
    ]


def test_predictions_match_reference_features_and_brute_force(spark):
    lexicon = ["the", "été"]
    texts = ["The Été, 42 longword's x the", "one", "語 b c"]
    tagger = create_random_tagger(3, lexicon)
    transitions, emissions = tagger.parts()
    for row in identify_languages(documents(spark, enumerate(texts)), tagger).collect():
        words = [
            "".join(filter(str.isalpha, word))
            for word in texts[row.doc_id].lower().split()
        ]
        scores = np.array(
            [
                emissions[:, reference_feature_indices(w, lexicon)].sum(1)
                for w in words
                if w
            ]
        )
        paths = np.array(list(product(range(3), repeat=len(scores))))
        log_scores = scores[np.arange(len(scores)), paths].sum(1)
        path_weights = np.exp(
            log_scores + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        marginals = (
            np.array([path_weights @ (paths == label) for label in range(3)])
            / path_weights.sum()
        )
        assert row.lang_pred == tagger.languages[marginals.mean(1).argmax()]
        assert row.score == pytest.approx(marginals.mean(1).max(), abs=1e-5)
        word_labels = [span.lang for span in row.spans for _ in range(span.words)]
        assert word_labels == [tagger.languages[label] for label in marginals.argmax(0)]


def test_peak_memory_is_bounded_for_long_text_and_100_languages():
    tagger = create_random_tagger(100, ["the"])
    texts = pa.array([f"{generate_text(1, 3000)} " * 150])
    tracemalloc.start()
    _, _, [spans] = tagger.tag(texts)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        spans.values.field("words").sum().as_py() == 450_000
        and peak_bytes < 150 * 2**20
    )


def test_query_is_accurate_on_held_out_documents(spark, sample):
    languages = read_column_by_doc_id(sample, "documents", "lang")
    rows = queries.document_languages(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(languages)
    assert all(row.held_out == (assign_fold(row.doc_id, 3) == 1) for row in rows)
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_mixed_language_text_is_split_into_language_spans(spark, sample, tagger):
    texts = read_column_by_doc_id(sample, "documents", "text")
    words_by_lang = {}
    for doc_id, language in read_column_by_doc_id(sample, "documents", "lang").items():
        words = [word for word in texts[doc_id].split() if word.isalpha()]
        if assign_fold(doc_id, 3) == 1 and len(set(words[:60])) > 40:
            words_by_lang.setdefault(language, words)
    mixed_text = " ".join(
        words_by_lang["en"][:20] + words_by_lang["de"][:20] + words_by_lang["es"][:60]
    )
    [row] = identify_languages(documents(spark, [(1, mixed_text)]), tagger).collect()
    assert row.lang_pred == "es" and row.score == pytest.approx(0.6, abs=0.05)
    assert [span.lang for span in row.spans] == ["en", "de", "es"]
    assert [span.first_word for span in row.spans] == pytest.approx([0, 20, 40], abs=2)
    transitions, _ = tagger.parts()
    assert (transitions.argmax(1) == np.arange(4)).all()


def test_handles_edge_case_rows(spark, tagger):
    rows = identify_languages(
        documents(spark, EDGE_CASE_ROWS), tagger, ["doc_id", "score"]
    ).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    for row in rows:
        if row.doc_id in (1, 2, 3, 7):
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
        else:
            assert row.lang_pred in tagger.languages and 0.25 <= row.score <= 1
    assert (
        sum(span.words for row in rows if row.doc_id == 8 for span in row.spans)
        == 30_000
    )
    assert identify_languages(documents(spark, []), tagger).isEmpty()


def test_learns_languages_whose_rows_all_have_null_ids(spark):
    row_counts = {"aa": 400, "bb": 500, "cc": 600}
    rows = [
        (None, f"{lang} {n}", lang)
        for lang, count in row_counts.items()
        for n in range(count)
    ]
    fitted_tagger = fit_language_tagger(documents(spark, rows), max_rows_per_language=5)
    assert fitted_tagger.languages == list(row_counts)


def test_training_ignores_rows_without_language_or_letters(spark):
    invalid_rows = [(1, None, "aa"), (2, "123", "bb"), (3, "words", None)]
    assert fit_language_tagger(
        documents(spark, [*invalid_rows, (None, "x", "cc")])
    ).languages == ["cc"]
    empty_tagger = fit_language_tagger(documents(spark, invalid_rows))
    tagged = identify_languages(documents(spark, invalid_rows), empty_tagger)
    assert collect_sorted_rows(tagged, "lang_pred") == [("und",)] * 3


def test_gradients_match_finite_differences_of_brute_force_loss():
    rng = np.random.default_rng(3)
    lexicon = pa.array(["the", "und"])
    features = WordFeatures(
        pa.array(["und", "the", "mañana", "a"]), np.array([1, 0, 2, 2])
    )
    offsets = np.array([0, 4, 5, 8])
    word_ids = np.array([0, 1, 2, 3, 2, 1, 1, 0])
    labels = rng.integers(0, 3, offsets[-1])
    weights = rng.normal(0, 0.2, 3 * (3 + 2**16 + len(lexicon) + 1))
    tagger = LanguageTagger(["de", "en", "es"], lexicon, weights)

    def loss(perturbed_weights):
        transitions, emissions = tagger._replace(weights=perturbed_weights).parts()
        scores, total = features.scores(emissions), 0.0
        for start, stop in pairwise(offsets):
            paths = np.array(
                [labels[start:stop], *product(range(3), repeat=stop - start)]
            )
            log_scores = scores[word_ids[start:stop], paths].sum(1)
            log_scores += transitions[paths[:, :-1], paths[:, 1:]].sum(1)
            total += np.logaddexp.reduce(log_scores[1:]) - log_scores[0]
        return total

    gradients = tagger.slopes(features, word_ids, offsets, labels)
    for step in rng.normal(0, 1e-6, (10, len(weights))):
        central_difference = (loss(weights + step) - loss(weights - step)) / 2
        assert gradients @ step == pytest.approx(central_difference, rel=1e-5)
