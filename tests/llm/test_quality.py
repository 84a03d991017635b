"""Test text features against hand-computed values and the additive model on held-out rows."""

from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from rosterflow.llm import queries
from rosterflow.llm.additive import fit_additive_model
from rosterflow.llm.corpus import sample_labelled_documents
from rosterflow.llm.quality import (
    FEATURES,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    compute_held_out_recalls,
    create_labels_df,
    generate_text,
)
from tests.support import collect_sorted_rows


def test_features_are_computed_per_text():
    texts = ["go go", "go go go go 42!", "", "go"]
    features = dict(zip(FEATURES, extract_text_features(pa.array(texts))[1]))
    expected = {
        "digits": 2 / 15,
        "exclamations": 1 / 15,
        "words": 5,
        "word_length": 11 / 5,
        "short_words": 1,
        "words_without_letter": 1 / 5,
        "doubled_words": 3 / 5,
        "distinct_words": 2 / 5,
        "distinct_triples": 4 / 5,
    }
    assert features == pytest.approx(dict.fromkeys(FEATURES, 0) | expected)
    unbatched = np.vstack([extract_text_features(pa.array([text])) for text in texts])
    assert (
        unbatched == extract_text_features(pa.array(texts))
    ).all() and not unbatched[2].any()


def test_learns_interaction_only_with_pairwise_term():
    features = np.random.default_rng(1).uniform(-1, 1, (6000, 4))
    labels = ((features[:, 1] * features[:, 3] > 0) & (features[:, 0] > -0.8)).astype(
        int
    )

    def accuracy(model):
        return np.mean((model.probability(features[4000:]) > 0.5) == labels[4000:])

    main_effects_model, pairwise_model = (
        fit_additive_model(features[:4000], labels[:4000], pairs=n) for n in (0, 1)
    )
    assert (1, 3) in pairwise_model.tables
    assert accuracy(main_effects_model) < 0.65 < 0.93 < accuracy(pairwise_model)


def test_quality_query_has_high_recall_on_held_out_documents(spark, sample):
    scored = queries.quality_scores(spark, sample)
    assert min(compute_held_out_recalls(scored, sample, "quality", (0, 5), 0.3)) >= 0.9


def test_handles_edge_case_rows_and_labels(spark):
    high_quality = [(100 + n, generate_text(n, 40)) for n in range(20)]
    low_quality = [(200 + n, f"{generate_text(n, 1)} " * 40) for n in range(20)]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _ in high_quality + low_quality]
    labels += [(1, 0), (2, None), (11, 1), (11, 1), (None, 1), (999, 0), (4, 7)]
    docs = documents(spark, EDGE_CASE_ROWS + high_quality + low_quality)
    model = fit_quality_model(docs, create_labels_df(spark, labels))
    rows = collect_sorted_rows(score_quality(docs, model, ["doc_id", "score"]))
    scores = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) + 40 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == scores[2] and scores[200] < 0.3 < scores[100]
    assert score_quality(documents(spark, []), model).isEmpty()


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(documents(spark, []), create_labels_df(spark, []))
    assert set(
        collect_sorted_rows(
            score_quality(documents(spark, EDGE_CASE_ROWS), model), "score"
        )
    ) == {(0.5,)}


def test_sampling_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, [(n, "text") for n in range(50)])
    labels = create_labels_df(spark, [(n, n % 2) for n in range(200)])
    sampled_rows = collect_sorted_rows(
        sample_labelled_documents(docs, labels, "quality", 10)
    )
    assert len(sampled_rows) == 10
    assert sampled_rows == collect_sorted_rows(
        sample_labelled_documents(docs.repartition(5), labels, "quality", 10)
    )


def reference_boosting(features, labels, cycles, rate=0.1):
    """Return boosted-tree probabilities using exact splits, without bins, histograms or tables."""
    log_odds = np.full(
        len(labels), np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    )
    feature_splits = [
        [column <= value for value in np.unique(column)[:-1]] for column in features.T
    ]

    def compute_leaf_stats(mask):
        probabilities = 1 / (1 + np.exp(-log_odds[mask]))
        return (labels[mask] - probabilities).sum(), (
            probabilities * (1 - probabilities)
        ).sum() + 1

    def gain(leaves):
        return round(
            sum(
                residual**2 / weight
                for residual, weight in map(compute_leaf_stats, leaves)
            ),
            10,
        )

    def grow_tree(mask, splits, depth):
        best = max(
            [[mask], *([mask & left, mask & ~left] for left in splits if depth)],
            key=gain,
        )
        return (
            best
            if len(best) == 1
            else [
                leaf for child in best for leaf in grow_tree(child, splits, depth - 1)
            ]
        )

    def find_best_quadrants(pair):
        return max(
            ([a & b, a & ~b, ~a & b, ~a & ~b] for a, b in product(*pair)), key=gain
        )

    def update_log_odds(leaves):
        for mask in leaves:
            log_odds[mask] += rate * np.divide(*compute_leaf_stats(mask))

    nonempty_splits = list(filter(None, feature_splits))
    for splits in nonempty_splits * cycles:
        update_log_odds(grow_tree(np.ones(len(labels), bool), splits, 2))
    best_pair = max(
        combinations(nonempty_splits, 2),
        key=lambda pair: gain(find_best_quadrants(pair)),
    )
    for _ in range(cycles):
        update_log_odds(find_best_quadrants(best_pair))
    return 1 / (1 + np.exp(-log_odds))


def test_scores_match_reference_boosted_trees(spark):
    texts = [
        generate_text(n, 3 + n % 11) + " 7" * (n % 3) + " go" * (n % 5)
        for n in range(40)
    ]
    labels = np.array(
        [(n % 3 > 0) != (n % 5 > 2) or n % 7 == 0 for n in range(40)], int
    )
    features = extract_text_features(pa.array(texts))
    model = fit_additive_model(features, labels, pairs=1, cycles=4)
    scored = score_quality(documents(spark, enumerate(texts)), model).collect()
    assert [row.score for row in scored] == pytest.approx(
        reference_boosting(features, labels, 4)
    )


def test_model_is_independent_of_row_order_with_duplicate_ids(spark):
    rows = [(n // 2, generate_text(n, 5 + n % 2 * n)) for n in range(40)]
    labels = create_labels_df(spark, [(n, n % 2) for n in range(20)])
    forward_model, reversed_model = (
        fit_quality_model(documents(spark, r), labels) for r in (rows, rows[::-1])
    )
    features = extract_text_features(pa.array([text for _, text in rows]))
    assert (
        forward_model.probability(features) == reversed_model.probability(features)
    ).all()
