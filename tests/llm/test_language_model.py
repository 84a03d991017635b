"""Test the GRU against a reference implementation and baseline scores against unigram counts."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from rosterflow.llm import queries
from rosterflow.llm.gru import END_UNIT, GRUNetwork, NetworkShape, initialize_weights
from rosterflow.llm.language_model import (
    HeadVocabulary,
    TrainingSchedule,
    fit_language_model,
    score_likelihood,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    assign_fold,
    plain_words,
    read_column_by_doc_id,
)
from tests.support import assert_rows, collect_sorted_rows

SMALL_SHAPE = NetworkShape(embedding=3, hidden=4, classes=3, members=4)


def generate_random_weights():
    size = len(initialize_weights(SMALL_SHAPE, np.ones(SMALL_SHAPE.units)))
    return np.random.default_rng(1).normal(0, 0.5, size)


def reference_log_likelihood(weights, inputs, targets, state):
    """Compute the log-likelihood of one sequence by applying the GRU equations step by step."""
    views, total = SMALL_SHAPE.views(weights), 0.0
    for unit, target in zip(inputs, targets):
        state = state * (unit != END_UNIT)
        input_proj = np.split(
            views["input"] @ views["embedding"][unit] + views["gate_bias"][:, 0], 3
        )
        hidden_proj = np.split(views["recurrent"] @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[n] - hidden_proj[n])) for n in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(target, SMALL_SHAPE.members)
        for logits, target_index in (
            (views["classes"] @ state + views["class_bias"][:, 0], class_id),
            (
                views["members"][class_id] @ state
                + views["member_bias"][class_id, :, 0],
                member_id,
            ),
        ):
            total += logits[target_index] - np.log(np.exp(logits).sum())
    return total


def counted(rows, train_texts):
    counts = Counter(
        token for text in train_texts for token in [*plain_words(text), None]
    )
    total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*plain_words(text), None]]
        base_score = math.fsum(
            math.log10((count + 1) / total) for count in token_counts
        )
        yield doc_id, len(token_counts), np.count_nonzero(token_counts), base_score


def test_hidden_state_carries_across_windows_until_end_of_text():
    weights = generate_random_weights()
    rng = np.random.default_rng(2)
    texts = [
        [*rng.integers(1, SMALL_SHAPE.units, size), END_UNIT]
        for size in (0, 3000, 7, 0, 2200, 1)
    ]
    offsets = np.cumsum([0, *map(len, texts)])
    expected = [
        reference_log_likelihood(weights, [END_UNIT, *text], text, np.zeros(4))
        for text in texts
    ]
    actual = GRUNetwork(SMALL_SHAPE, weights).log_likelihoods(
        np.concatenate(texts), offsets
    )
    assert actual == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    weights = generate_random_weights()
    rng = np.random.default_rng(3)
    units = rng.integers(0, SMALL_SHAPE.units, (7, 2))
    states = rng.normal(size=(4, 2))
    units[3, 0] = END_UNIT

    def loss(params):
        sequences = zip(units[:-1].T, units[1:].T, states.T)
        return (
            -sum(reference_log_likelihood(params, *sequence) for sequence in sequences)
            / units[1:].size
        )

    steps = 1e-6 * np.eye(len(weights))
    expected = [(loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps]
    actual, _ = GRUNetwork(SMALL_SHAPE, weights).gradient(units[:-1], units[1:], states)
    assert actual == pytest.approx(expected, abs=1e-7)


def test_truncated_head_vocabulary_preserves_mapping_and_covers_all_units():
    words = pa.array(["\n", *(f"word{i}" for i in range(99))])
    head = HeadVocabulary(words, np.arange(101, 1, -1), SMALL_SHAPE)
    assert list(head.shortened().units(words)) == list(head.units(words))
    assert set(head.units(words)) == set(range(SMALL_SHAPE.units))


@pytest.mark.usefixtures("no_broadcast")
def test_edge_case_scores_are_independent_of_head_vocabulary_size(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    join_scores, lookup_scores = (
        score_likelihood(
            docs, fit_language_model(docs, SMALL_SHAPE, (0.01,), head_words=size)
        )
        for size in (1, 10**5)
    )
    assert_rows(
        join_scores.drop("score"),
        counted(EDGE_CASE_ROWS, [text for _, text in EDGE_CASE_ROWS]),
    )
    assert_rows(join_scores, collect_sorted_rows(lookup_scores))
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_rows(join_scores, "score")
    )


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    model = fit_language_model(documents(spark, []))
    scored = score_likelihood(documents(spark, [(1, "two words")]), model)
    assert collect_sorted_rows(scored, "n_tokens", "n_known", "base_score") == [
        (3, 0, 0.0)
    ]
    assert score_likelihood(documents(spark, []), model).isEmpty()


def test_learns_word_order_beyond_bigrams(spark):
    # The sentences are synthetic test data.
    correct = ["cats do often purr", "dogs do often bark"]
    corrupted = ["cats do often bark", "purr often do cats"]
    model = fit_language_model(documents(spark, enumerate(correct * 900), partitions=1))
    scored = score_likelihood(
        documents(spark, enumerate([correct[0], *corrupted])), model
    )
    scores = [score for _, score in collect_sorted_rows(scored, "doc_id", "score")]
    assert 0.35 < 10 ** scores[0] < 0.65
    assert all(better > worse + 1 for better, worse in pairwise(scores))


def test_likelihood_query_beats_unigram_baseline_on_held_out_documents(spark, sample):
    texts = read_column_by_doc_id(sample, "documents", "text")
    train_texts = [
        text for doc_id, text in texts.items() if assign_fold(doc_id, 7) != 2
    ]
    table = queries.likelihood_scores(spark, sample).toArrow()
    counts = table.select(["doc_id", "n_tokens", "n_known", "base_score"])
    assert_rows(counts, counted(texts.items(), train_texts))
    scored = table.to_pandas()
    assert list(scored.held_out) == [
        assign_fold(doc_id, 7) == 2 for doc_id in scored.doc_id
    ]
    assert set(scored.train_tokens) == {scored.n_tokens[~scored.held_out].sum()}
    held_out = scored[scored.held_out].sum()
    assert held_out.score - held_out.base_score > 0.25 * held_out.n_tokens


@pytest.mark.parametrize("tokens", [1, 17, 5003])
@pytest.mark.parametrize(
    "schedule",
    [
        TrainingSchedule(),
        TrainingSchedule(truncation=3, updates_per_slice=2, max_lanes=7),
    ],
)
def test_training_windows_pair_every_token_with_its_predecessor(schedule, tokens):
    windows = list(schedule.windows(np.arange(tokens)))
    assert all(len(window) <= schedule.truncation + 1 for window in windows)
    assert all(((window[:-1] + 1) % tokens == window[1:]).all() for window in windows)
    targets = np.concatenate([window[1:] for window in windows])
    assert targets.shape[1] <= schedule.max_lanes
    assert list(targets.T.flat[:tokens]) == list(range(tokens))
