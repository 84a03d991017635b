"""Test that each stage filters the expected rows and the pipeline packs the retained documents."""

import os

import pytest

import corpus_pipeline
from rosterflow.llm import stages
from rosterflow.llm.corpus import DOCUMENT_COLUMNS, read_documents
from rosterflow.sources.scratch import CHECKPOINT_SETTING
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    lower_ascii,
    read_column_by_doc_id,
)
from tests.support import collect_sorted_rows

EDGE_CASE_IDS = [doc_id for doc_id, _ in EDGE_CASE_ROWS]


def get_retained_ids(spark, sample, stage, rows):
    docs = documents(spark, rows)
    retained_df = stage(spark, docs, sample)
    assert retained_df.dtypes == docs.select(*DOCUMENT_COLUMNS).dtypes
    retained_rows = collect_sorted_rows(retained_df, "doc_id", "text")
    assert set(retained_rows) <= set(rows)
    return sorted((doc_id for doc_id, _ in retained_rows), key=str)


def test_language_filter_drops_texts_without_letters(spark, sample):
    rows = [*EDGE_CASE_ROWS, (20, "und der die das")]
    retained_ids = get_retained_ids(spark, sample, stages.keep_known_languages, rows)
    assert 20 in retained_ids and not {1, 2, 3, 7} & set(retained_ids)


def test_quality_filter_drops_low_quality_and_keeps_high_quality_texts(spark, sample):
    texts = read_column_by_doc_id(sample, "documents", "text")
    labels = read_column_by_doc_id(sample, "labels", "quality")
    low_quality, high_quality = (
        texts[min(doc for doc in labels if labels[doc] == label)] for label in (0, 1)
    )
    rows = [*EDGE_CASE_ROWS, (20, low_quality), (21, high_quality), (21, high_quality)]
    retained_ids = get_retained_ids(spark, sample, stages.keep_good_quality, rows)
    assert (
        20 not in retained_ids
        and retained_ids.count(21) == 2
        and (1 in retained_ids) == (2 in retained_ids)
    )


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [(stages.drop_exact_copies, {1, 4}), (stages.drop_near_copies, {5, 9})],
)
def test_dedup_keeps_one_row_per_group(spark, sample, stage, dropped):
    expected = sorted([*set(EDGE_CASE_IDS) - dropped, 11], key=str)
    assert (
        get_retained_ids(
            spark, sample, stage, [*EDGE_CASE_ROWS, (11, "the same id again")]
        )
        == expected
    )


@pytest.mark.parametrize(
    ("stage", "winner"), [(stages.drop_exact_copies, 2), (stages.drop_near_copies, 1)]
)
def test_dedup_keeps_all_case_variants_sharing_the_retained_id(
    spark, sample, stage, winner
):
    rows = [(doc_id, text) for doc_id in (1, 2) for text in ("One", "oNE")]
    assert get_retained_ids(spark, sample, stage, rows) == [winner, winner]


def test_exact_dedup_avoids_shuffling_texts_for_small_duplicate_list(spark, sample):
    deduplicated_df = stages.drop_exact_copies(
        spark, read_documents(spark, sample), sample
    )
    assert (
        "hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.usefixtures("no_broadcast")
def test_exact_dedup_shuffles_texts_once_without_broadcast(spark, sample):
    docs = documents(spark, [(n, f"text {n % 10}") for n in range(30)]).repartition(3)
    deduplicated_df = stages.drop_exact_copies(spark, docs, sample)
    # One shuffle for the texts and one for the duplicate list.
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("hashpartitioning")
        == 2
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (n,) for n in range(20, 30)
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_exact_dedup_keeps_at_most_one_row_per_skewed_key(spark, sample):
    rows = [(n, f"text {n}") for n in range(300)] + [
        (None, "no id"),
        (-1, "TEXT 7"),
    ] * 300
    expected = sorted([*range(300), None], key=str)
    assert get_retained_ids(spark, sample, stages.drop_exact_copies, rows) == expected


def test_packs_all_edge_case_rows(spark, sample):
    pieces = stages.pack_sequences(spark, documents(spark, EDGE_CASE_ROWS), sample)
    packed_doc_ids = [
        doc_id for (doc_id,) in collect_sorted_rows(pieces.where("start = 0"), "doc_id")
    ]
    assert packed_doc_ids == sorted(EDGE_CASE_IDS, key=str)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, sample, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, []), sample
    ).isEmpty()


def test_pipeline_end_to_end_on_sample(spark, sample):
    texts = read_column_by_doc_id(sample, "documents", "text")
    labels = read_column_by_doc_id(sample, "labels", "quality")
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    existing_entries = set(os.listdir(checkpoint_dir))
    pieces = corpus_pipeline.run(spark, sample).toPandas()
    assert [
        name.partition("-")[0]
        for name in set(os.listdir(checkpoint_dir)) - existing_entries
    ] == ["packing"]
    packed = pieces.groupby("doc_id").agg({"length": "sum", "doc_tokens": "max"})
    assert (packed.length == packed.doc_tokens).all()
    normalized_texts = {lower_ascii(texts[doc_id]) for doc_id in packed.index}
    assert len(normalized_texts) == len(packed)
    for label, min_rate, max_rate in ((0, 0, 0.05), (1, 0.95, 1)):
        is_retained = [
            lower_ascii(texts[doc]) in normalized_texts
            for doc in labels
            if labels[doc] == label
        ]
        assert min_rate <= sum(is_retained) / len(is_retained) <= max_rate
