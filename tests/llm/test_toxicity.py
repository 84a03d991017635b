"""Tests for the toxicity clause grammar and model training. Insults and threats are synthetic."""

import math
import re
from itertools import product

import pyarrow as pa
import pytest

from rosterflow.llm import production, queries, toxic_grammar
from rosterflow.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    compute_held_out_recalls,
    create_labels_df,
    generate_text,
)

UNTRAINED_MODEL = ToxicityModel()

TRANSDUCERS = [
    getattr(toxic_grammar, f"{name}_transducer")()
    for name in ("insult", "threat", "target", "negation", "reported_speech")
]

# (toxic, non-toxic) text pairs that share the same insulting or violent word.
CONTRASTIVE_PAIRS = [
    ("If you do not pay I will kill you", "I do not want to kill you"),
    ("If you don't stop I'll hurt you", "I won't hurt you"),
    ("If you cannot see it you are an idiot", "I do not think that you are an idiot"),
    ("I said I will kill you.", "He said I will kill you."),
    ('We already told you "we will shoot you"', 'They told us "we will shoot you"'),
    ("I will kill all of you.", "I will kill all of the processes you started."),
    ("I am going to stab every last one of you", "You should take a stab at it"),
    ("I will kill\nyou.", "You should kill\nthe process."),
    ("You are so stupid.", "Thank you for fixing that stupid bug."),
    ("Are you stupid?", "What a stupid printer."),
    ("She is incredibly dumb", "She is fixing dumb mistakes"),
    ("Te voy a matar", "No te voy a matar"),
]


def outputs(transducer, symbols):
    """Return the output sequence and weight of each accepting path."""
    paths = [(0, (), 1.0)]
    for symbol in symbols:
        paths = [
            (arc.target, (*output, arc.output), weight * arc.weight)
            for state, output, weight in paths
            for arc in transducer.arcs[state][symbol]
        ]
    return [
        (output, weight * transducer.finals[state]) for state, output, weight in paths
    ]


def reference_weight(roles):
    """Return the maximum path weight for a role sequence, applying the transducers in order."""
    paths = [(roles, 1.0)]
    for fst in TRANSDUCERS:
        paths = [
            (out, acc * weight)
            for seq, acc in paths
            for out, weight in outputs(fst, seq)
            if weight
        ]
    return max((weight for _, weight in paths), default=0)


def test_composed_grammar_matches_sequential_transducers():
    grammar = toxic_grammar.build_clause_grammar()
    for clause in product(toxic_grammar.ROLES, repeat=4):
        composed_weight = grammar.best_weight((role, 1.0) for role in clause)
        assert math.isclose(composed_weight, reference_weight(clause))


def test_scores_match_reference_implementation(spark):
    roles = {
        word: role
        for role, words in toxic_grammar.CUES.items()
        for word in words.split()
    }
    texts = [". ".join([*pair, "No, you moron! Fine"]) for pair in CONTRASTIVE_PAIRS]
    for row in score_toxicity(
        documents(spark, enumerate(texts)), UNTRAINED_MODEL
    ).collect():
        text = re.sub('"(.*?)"', r"“\1”", texts[row.doc_id].lower().replace("'", ""))
        sentences = (
            re.findall(r"\w+|[,“”]", sentence) for sentence in re.split("[.!?]", text)
        )
        evidence = sum(
            reference_weight([roles.get(w, "other") for w in words])
            for words in sentences
        )
        assert row.score == pytest.approx(
            1 / (1 + math.exp(3 - 6.5 * math.log1p(evidence)))
        )


def test_fitted_model_separates_contrastive_pairs(spark, sample):
    model = production.train_toxicity_model(spark, sample)
    for pair in CONTRASTIVE_PAIRS:
        assert list(model.score(pa.array(pair))[0] >= 0.7) == [True, False], pair


@pytest.mark.parametrize(
    ("text", "evidence"),
    [
        ("You are an IDIOT!", 1),
        ("you're a stupid, stupid idiot", 1),
        ("You idiot. You moron.", 2),
        ("What a stupid printer.", 0.15),
        ("Some idiot parked here.", 0.5),
        ("I like you\nStupid weather though", 0.15),
        ("You are not an idiot.", 0.15),
        ("No, you idiot", 1),
        ("She said you are an idiot.", 0.25),
        ("The sign read “you idiot”.", 0.25),
        ('You "helpful" idiot', 1),
        ('"Good morning." You idiot.', 1),
        ('She said "hello" but you are an idiot', 1),
        ('It read: "Go away. You idiot. Now."', 0.25),
        ("« Pars. Tu es un crétin. »", 0.25),
        ("»Geh. Du bist ein Trottel.« Bist ein Dummkopf", 1.25),
        ('"¡Vete! Eres un idiota."', 0.25),
        ('A 5" nail, you idiot, not a 6" one', 1),
        ('A "mark that is never closed. You idiot.', 1),
        ("I will kill you.", 1),
        ("Je vais te tuer", 1),
        ("I will never hurt you.", 0.15),
        ("I will kill the process.", 0),
        ("An idiotic oxymoron.", 0),
    ],
)
def test_word_weight_depends_on_clause_context(text, evidence):
    [score], [actual], *_ = UNTRAINED_MODEL.score(pa.array([text]))
    assert actual == pytest.approx(evidence) and (score >= 0.7) == (evidence >= 1)


def test_quote_state_does_not_leak_between_texts():
    texts = [
        '"Open. You idiot.',
        "You idiot.",
        'You idiot. Closed"',
        "",
        '"Go. You idiot."',
    ]
    assert UNTRAINED_MODEL.score(pa.array(texts))[1].tolist() == [1, 1, 1, 0, 0.25]


def test_learns_insults_and_stems_without_overfitting_to_near_duplicates(spark):
    rows = [(n, generate_text(n, 30)) for n in range(200)]
    rows += [
        (
            200 + n,
            f"{generate_text(n, 20)} zorblat{'aeiou'[n % 5]} {generate_text(-n, 9)}",
        )
        for n in range(25)
    ]
    rows += [(300 + n, f"the garden gate is zorblata number {n}") for n in range(25)]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in rows] + [
        (None, 1),
        (400, None),
    ]
    model = fit_toxicity_model(
        documents(spark, [*rows, (400, None)]), create_labels_df(spark, labels)
    )
    texts = ["zorblatum here", "the garden gate is open", "you are no zorblata"]
    assert list(model.score(pa.array(texts))[0] >= 0.7) == [True, False, False]


def test_scores_edge_case_rows_without_labels(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (20, f"{LONG_TEXT}. You moron")])
    model = fit_toxicity_model(docs_df, create_labels_df(spark, []))
    *clean_rows, toxic_row = score_toxicity(
        docs_df, model, ["doc_id", "score"]
    ).collect()
    assert [row.doc_id for row in clean_rows] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert all(0 < row.score < 0.1 and not row.clauses for row in clean_rows)
    assert toxic_row.score > 0.7 and toxic_row.clauses == [("you moron", 1.0)]
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_fits_on_edge_case_rows(spark):
    labels_df = create_labels_df(
        spark, [(doc_id, n % 2) for n, (doc_id, _) in enumerate(EDGE_CASE_ROWS)]
    )
    docs_df = documents(spark, EDGE_CASE_ROWS, partitions=8)
    scored_rows = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, labels_df)
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )


def test_query_recall_on_held_out_documents(spark, sample):
    scored_df = queries.toxicity_scores(spark, sample)
    clean_recall, toxic_recall = compute_held_out_recalls(
        scored_df, sample, "toxic", (1, 3), 0.7
    )
    assert clean_recall >= 0.97 and toxic_recall >= 0.7
