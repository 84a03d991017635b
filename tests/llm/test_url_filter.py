"""Test the URL rules and model against reference implementations. All URLs are synthetic."""

import random
import re
import string

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterflow.llm import queries
from rosterflow.llm.production import URL_RULES
from rosterflow.llm.url_filter import filter_urls
from rosterflow.llm.url_labels import generate_seed_labels
from rosterflow.llm.url_model import Ngrams, UrlModel, fit_url_model
from rosterflow.llm.url_rules import ALLOW, BLOCK
from tests.llm.corpora import lower_ascii
from tests.support import assert_rows, collect_sorted_rows

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "://",
        "example.org/es/",
        "http://",
        "http:///es/",
        "http://org",
        "http://org/",
    ),
    *(
        "http://example.org?/es/",
        "http://example.org#/es/",
        "HTTP://WWW.Example.ORG/es/?q#f",
    ),
    *("http://example.org/ES/", "http://example.org/es", "http://notexample.org/es/x"),
    *(
        "http://example.org/en/19",
        "http://example.org/en/2",
        "http://example.org:80/es/",
    ),
    *(
        "http://me@example.com/de/",
        "http://a.com./de/",
        "http://xcom/de/",
        "a://b://c.com/fr/",
    ),
    *(
        "/go?to=http://a.com/fr/x",
        "http://É.İ.com/fr/é\n\U0001f600#x",
        "http://a.com/de/#",
    ),
    f"http://example.net/{'é/abc' * 40_000}",
]

UNTRAINED_MODEL = UrlModel(Ngrams(buckets=4), np.zeros(5))


def pages(spark, urls):
    """Build a pages DataFrame with a null ID, a duplicate row and conflicting column names."""
    rows = [*enumerate(urls), *[(None, url) for url in urls[:1]] * 2]
    extra_cols = dict.fromkeys(
        ["host", "path", "rule", "verdict", "score", "label"], F.lit("clash")
    )
    return (
        spark.createDataFrame(rows, "page_id long, url string")
        .coalesce(2)
        .withColumns(extra_cols)
    )


def create_rules_df(spark, rules):
    return spark.createDataFrame(list(rules), "rule string, verdict string").coalesce(2)


def reference_url_parts(url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    return lower_ascii(host), slash + path


def reference_rule_match(url, rules=URL_RULES):
    host, path = reference_url_parts(url)
    labels = host.split(".")
    candidates = [".".join(labels[start:]) + path for start in range(len(labels))]
    matching_rules = [
        rule for rule in rules if any(c.startswith(rule) for c in candidates)
    ]
    rule = max(
        matching_rules, key=lambda rule: (len(rule), rule.index("/")), default=None
    )
    return host, path, rule, rules.get(rule)


def reference_feature_matrix(spark, urls, ngrams):
    """Build a dense n-gram feature matrix, using Spark only for hashing."""
    ngram_rows = []
    for row, url in enumerate(urls):
        for part, text in zip(("host", "path"), reference_url_parts(url)):
            chars = [
                " " if c in string.punctuation else c for c in f" {lower_ascii(text)} "
            ]
            for size in ngrams.sizes:
                ngram_rows += [
                    (row, part, chars[n : n + size])
                    for n in range(len(chars) - size + 1)
                ]
    ngrams_df = spark.createDataFrame(
        ngram_rows, "row int, part string, gram array<string>"
    )
    indicators = np.zeros((2, len(urls), ngrams.buckets))
    for row, part, hash_value in ngrams_df.select(
        "row", "part", F.hash("part", "gram")
    ).collect():
        indicators[int(part == "path"), row, hash_value % ngrams.buckets] = 1
    normalized = indicators / np.sqrt(np.maximum(indicators.sum(2, keepdims=True), 1))
    return np.column_stack([normalized.sum(0), np.ones(len(urls))])


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(generate_seed_labels(spark))


@pytest.mark.parametrize("as_table", [False, True])
def test_edge_case_urls_match_reference(spark, as_table):
    pages_df = pages(spark, EDGE_CASE_URLS)
    rules = create_rules_df(spark, URL_RULES.items()) if as_table else URL_RULES
    matches = [
        (row.page_id, *reference_rule_match(row.url)) for row in pages_df.collect()
    ]
    expected = [(*fields, verdict or ALLOW, 0.5) for *fields, verdict in matches]
    assert_rows(filter_urls(pages_df, UNTRAINED_MODEL, rules), expected)


@pytest.mark.usefixtures("no_broadcast")
def test_blocklist_with_skewed_host_matches_reference(spark):
    rng = random.Random(12)

    def generate_address(length_range):
        labels = rng.choices(["a", "ab", "b", "é", "c", "d"], k=rng.randint(1, 4))
        host = "busy" if rng.random() < 1 / 3 else ".".join(labels)
        return (
            f"{host}.test/{''.join(rng.choices('xyé/', k=rng.randint(*length_range)))}"
        )

    rules = {generate_address((2, 6)): rng.choice([ALLOW, BLOCK]) for _ in range(900)}
    pages_df = pages(spark, [f"http://{generate_address((0, 8))}" for _ in range(900)])
    matches = [
        (row.page_id, *reference_rule_match(row.url, rules))
        for row in pages_df.collect()
    ]
    assert 200 < sum(rule is not None for *_, rule, _ in matches) < 700
    expected = [(*fields, verdict or ALLOW, 0.5) for *fields, verdict in matches]
    assert_rows(
        filter_urls(pages_df, UNTRAINED_MODEL, create_rules_df(spark, rules.items())),
        expected,
    )


def test_handles_empty_invalid_and_conflicting_rule_tables(spark):
    invalid_rules = [
        (None, BLOCK),
        ("", BLOCK),
        ("/a", BLOCK),
        ("b.test/", None),
        ("b.test", "maybe"),
    ]
    rules_df = create_rules_df(
        spark, [*invalid_rules, ("A.test", ALLOW), ("a.test", BLOCK), ("a.test", BLOCK)]
    )
    pages_df = pages(spark, [f"http://{'x.' * 20_000}a.test", "http://b.test/a", None])
    result_df = filter_urls(
        pages_df.dropna(subset="page_id"), UNTRAINED_MODEL, rules_df
    )
    expected = [(0, "a.test", BLOCK), (1, None, ALLOW), (2, None, ALLOW)]
    assert collect_sorted_rows(result_df, "page_id", "rule", "verdict") == expected
    assert (
        collect_sorted_rows(
            filter_urls(pages_df, UNTRAINED_MODEL, rules_df.limit(0)), "rule"
        )
        == [(None,)] * 5
    )


def test_longer_host_breaks_ties_between_equal_length_rules(spark):
    rules = {"org/ab": ALLOW, "X.org/": BLOCK, "y.org": BLOCK}
    pages_df = pages(
        spark, ["http://x.org/ab", "http://y.org/ab", "http://y.org"]
    ).dropna()
    result_df = filter_urls(pages_df, UNTRAINED_MODEL, rules, keep=["page_id", "rule"])
    assert collect_sorted_rows(result_df, "page_id", "rule") == [
        (0, "X.org/"),
        (1, "org/ab"),
        (2, "y.org"),
    ]
    with pytest.raises(ValueError, match="needs a host"):
        filter_urls(pages_df, UNTRAINED_MODEL, {"org/": "maybe"})


def test_weights_and_scores_match_reference_newton_solver(spark):
    labels_df = generate_seed_labels(spark, rounds=1)
    ngrams = Ngrams(buckets=128)
    examples = dict(labels_df.collect())
    held_out_urls = EDGE_CASE_URLS[:-1]
    matrix = reference_feature_matrix(spark, [*examples, *held_out_urls], ngrams)
    features = matrix[: len(examples)]
    labels = np.array(list(examples.values()))
    weights = np.zeros(129)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probs * (1 - probs)) @ features + np.eye(129)
        weights -= np.linalg.solve(hessian, features.T @ (probs - labels) + weights)

    ignored_rows = [(None, 1), ("http://a.test/", None), ("http://b.test/", 2)]
    ignored_rows += [(url, 0) for url in examples]
    noisy_df = labels_df.union(spark.createDataFrame(ignored_rows, labels_df.schema))
    fitted_model = fit_url_model(noisy_df, ngrams, penalty=1.0)
    assert fitted_model.weights == pytest.approx(weights, abs=1e-4)
    scored_df = filter_urls(
        pages(spark, held_out_urls).dropna(subset="page_id"), fitted_model
    ).orderBy("page_id")
    expected = 1 / (1 + np.exp(-matrix[len(examples) :] @ fitted_model.weights))
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        expected, abs=1e-6
    )


def test_classifies_held_out_urls(spark, model):
    held_out_df = generate_seed_labels(spark, rounds=80).join(
        generate_seed_labels(spark), "url", "left_anti"
    )
    by_label = filter_urls(held_out_df, model, keep=["label"]).groupBy("label")
    block_rates = dict(
        by_label.agg(F.avg((F.col("verdict") == BLOCK).cast("int"))).collect()
    )
    assert block_rates[1] > 0.9 and block_rates[0] < 0.01


def test_falls_back_to_model_only_when_no_rule_matches(spark, model):
    verdicts = {
        "https://grand-poker-room.test/": BLOCK,
        "https://files.example.net/movies/torrent-keygen": BLOCK,
        "https://roads-and-rails.test/timetable": ALLOW,
        "https://zyxqu.example.net/77": ALLOW,
        "https://casino.example.org/": ALLOW,
        "https://library.example.com/de/": BLOCK,
        None: ALLOW,
    }
    result_df = filter_urls(
        pages(spark, list(verdicts)), model, URL_RULES, keep=["url"]
    )
    assert dict(result_df.select("url", "verdict").collect()) == verdicts


def test_empty_input_yields_zero_weights_and_no_rows(spark):
    model = fit_url_model(generate_seed_labels(spark).limit(0))
    assert not model.weights.any() and filter_urls(pages(spark, []), model).isEmpty()


def test_query_matches_reference_without_udfs_shuffles_or_reading_html(
    spark, sample, capsys
):
    page_columns = pq.read_table(
        f"{sample}/pages.parquet", columns=["page_id", "url"]
    ).to_pydict()
    result_df = queries.url_verdicts(spark, sample)
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict"))
    expected = [
        (page_id, *reference_rule_match(url))
        for page_id, url in zip(*page_columns.values())
    ]
    assert_rows(
        result_df.select("page_id", "host", "path", "rule", rule_verdict), expected
    )
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange|html", capsys.readouterr().out)
