"""Test license template automata against regexes. Notices and copyright holders are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rosterflow.llm import queries
from rosterflow.llm.license_templates import FULL_TEXTS, LICENSE_KEYWORDS, NOTICES
from rosterflow.llm.licenses import Automaton, scan_licenses
from rosterflow.llm.words import TokenizedTexts, find_word_indices
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    read_column_by_doc_id,
)
from tests.support import assert_rows


def detect_license_labels(spark, texts):
    rows = scan_licenses(documents(spark, enumerate(texts))).collect()
    return [{match.label for match in row.matches} for row in rows]


def fill_template(template):
    return re.sub(r"<<.*?>>", "Example", re.sub(r"\[\[|\]\]", " ", template))


def reference_findings(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = [
        (start, label)
        for label, phrase in (
            (label, name.lower().split()) for label, name in LICENSE_KEYWORDS
        )
        for start, word in enumerate(words)
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, ",".join(labels)


def test_matches_equal_maximal_regex_spans(spark):
    patterns = {
        "a b": "ab",
        "a a": "aa",
        "[[c]] a <<x:2>> b": "c?a.{1,2}b",
        "a [[b [[c]] a]] [[<<x:1>>]] c [[b b]]": "a(bc?a)?.?c(bb)?",
        "[[b <<x:3>>]] c c": "(b.{1,3})?cc",
    }
    rng = random.Random(8)
    texts = ["".join(rng.choices("abc", k=rng.randrange(14))) for _ in range(200)]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    for row in scan_licenses(
        docs, [(template, template) for template in patterns]
    ).collect():
        text = texts[row.doc_id]
        all_spans = [
            (a, b) for a in range(len(text)) for b in range(a + 1, len(text) + 1)
        ]
        for template, pattern in patterns.items():
            spans = [(a, b) for a, b in all_spans if re.fullmatch(pattern, text[a:b])]
            maximal_spans = [
                (a, b - a)
                for a, b in spans
                if sum(c <= a and b <= d for c, d in spans) == 1
            ]
            assert [
                (m.first_word, m.words) for m in row.matches if m.label == template
            ] == maximal_spans


def test_notices_match_unless_a_mandatory_word_is_changed(spark):
    original_texts = [fill_template(template) for _, template in NOTICES]
    modified_texts = [
        re.sub(rf"(?i)\b{Automaton(template).mandatory[1]}\b", "different", text)
        for text, (_, template) in zip(original_texts, NOTICES)
    ]
    results = zip(
        NOTICES,
        detect_license_labels(spark, original_texts),
        detect_license_labels(spark, modified_texts),
    )
    assert all(
        label in original_labels - modified_labels
        for (label, _), original_labels, modified_labels in results
    )


def test_license_with_inserted_restriction_or_truncated_text_does_not_match(spark):
    long_templates = [
        (label, text) for label, text in NOTICES + FULL_TEXTS if len(text.split()) > 100
    ]
    assert {"mit-text", "isc", "bsd-3-clause", "lgpl-3.0-text"} < {
        label for label, _ in long_templates
    }
    restriction = "The Software shall not be used commercially."
    texts = []
    for _, template in long_templates:
        words = re.sub(r"\[\[.*?\]\]", " ", template, flags=re.DOTALL).split()
        positions = (len(words) // 4, len(words) - 25, len(words) - 1)
        restricted = [
            [*words[:position], restriction, *words[position:]]
            for position in positions
        ]
        texts += [
            fill_template(" ".join(variant))
            for variant in (words, words[:-1], *restricted)
        ]
    detected_labels = iter(detect_license_labels(spark, texts))
    for label, _ in long_templates:
        assert [label in next(detected_labels) for _ in range(5)] == [
            True,
            *[False] * 4,
        ], label


@pytest.mark.parametrize(
    ("text", "starts"),
    [
        ("it “as is” the “work”", [1]),
        ("as is the work", [0]),
        ("“as was” the “work”", []),
    ],
)
def test_automaton_accepts_curly_quotes(text, starts):
    automaton = Automaton('"AS IS" (the "Work")')
    words = TokenizedTexts.split(pa.array([text]))
    template_words = sorted(automaton.wording)
    codes = dict(
        zip(
            template_words,
            find_word_indices(pa.array(template_words), words.vocabulary),
        )
    )
    assert automaton.search(words, codes)[0].tolist() == starts


def test_curly_and_straight_quotes_produce_same_labels(spark):
    straight_quoted = [
        fill_template(template) for _, template in NOTICES if '"' in template
    ]
    curly_quoted = [re.sub('"(.*?)"', r"“\1”", text) for text in straight_quoted]
    assert curly_quoted != straight_quoted and detect_license_labels(
        spark, curly_quoted
    ) == detect_license_labels(spark, straight_quoted)


def test_detects_notice_regardless_of_comment_markers_case_and_text_length(spark):
    notice = "\n * LICENSED under the Apache\n * License, Version 2.0"
    texts = [
        f"{LONG_TEXT}{notice}",
        "under the Apache License, Version 1.1",
        "apache",
        "license",
    ]
    assert detect_license_labels(spark, texts) == [
        {"apache", "apache-2.0"},
        {"apache"},
        set(),
        set(),
    ]


@pytest.mark.parametrize(
    "template", ["a [[b", "a ]]", "[[a]]", "<<x:2>> a", "[[b]] <<x:2>> a", ""]
)
def test_rejects_invalid_template_markup(template):
    with pytest.raises(ValueError):
        Automaton(template)


def test_license_query_matches_reference_on_sample_and_edge_cases(
    spark, sample, tmp_path
):
    texts = [
        "CC-BY cc_by MIT\nlicense",
        "écc by, mit licenses",
        "Apache License; apache license",
    ]
    rows = [
        *read_column_by_doc_id(sample, "documents", "text").items(),
        *EDGE_CASE_ROWS,
        *enumerate(texts, 10**6),
    ]
    pq.write_table(
        pa.table(list(zip(*rows)), ["doc_id", "text"]), tmp_path / "documents.parquet"
    )
    findings = queries.license_findings(spark, str(tmp_path)).toArrow()
    assert_rows(
        findings.drop(["labels", "score"]), [reference_findings(*row) for row in rows]
    )
    for row in findings.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert (0 < row["score"] < 1) if row["labels"] else row["score"] == 0
    assert scan_licenses(documents(spark, [])).isEmpty()
