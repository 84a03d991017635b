"""Corpus table readers, held-out folds and training samples for classifiers."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.joins import lookup_join
from rosterflow.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Composite key that identifies a row even when doc_id is null or not unique.
_ROW_KEY = ["id_hash", "text_hash"]


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table `documents.parquet`, with `DOCUMENT_COLUMNS`."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read `labels.parquet`: 0/1 `quality` and `toxic` labels for a subset of `doc_id` values."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read `pages.parquet`, which contains `page_id`, `url` and `html`."""
    return spark.read.parquet(f"{folder}/pages.parquet")


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(folder, filename)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check if the CRC-32 of the `doc_id` string modulo `num_folds` is `fold`; false for nulls."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `max_rows` labelled ids, sampled by id hash.

    Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. Capping the sample
    allows the labels to be broadcast, so no text is shuffled.
    """
    label = F.col(label_col).cast("int")
    sampled_labels = (
        labels.filter(label.isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the minimum row per `doc_id`, so the result does not depend on input order."""
    return (
        df.groupBy("doc_id")
        .agg(F.min(F.struct(*df.columns)).alias("row"))
        .select("row.*")
    )


def filter_kept_documents(
    docs: DataFrame, dedup_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Return `DOCUMENT_COLUMNS` for the rows that `dedup_fn` flags as `kept`.

    Rows are keyed by id and text, so ids may be null or non-unique. Rows with the same key are
    deduplicated to the first when ordered by `source`, `lang` and `n_chars`.

    The lookup table holds only dropped and duplicate keys. Texts are shuffled once to join it, or
    not at all if it is small enough to broadcast. Duplicates are reduced by partial aggregation,
    so the copies of a row are never collected in a single task.
    """
    keyed_docs = docs.select(*DOCUMENT_COLUMNS).withColumns(
        {"id_hash": F.xxhash64("doc_id"), "text_hash": F.xxhash64("text")}
    )
    flagged_keys = materialize(
        dedup_fn(keyed_docs, keep=_ROW_KEY)
        .groupBy(*_ROW_KEY)
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("repeats"))
        .filter(~F.col("kept") | (F.col("repeats") > 1)),
        "verdicts",
    )
    unique_docs = lookup_join(
        keyed_docs, flagged_keys, _ROW_KEY, "left_anti", ["source"]
    ).select(*DOCUMENT_COLUMNS)
    duplicate_keys = flagged_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    first_row = F.min(F.struct("source", "lang", "n_chars", "doc_id", "text")).alias(
        "first"
    )
    duplicate_docs = lookup_join(
        keyed_docs, duplicate_keys, _ROW_KEY, "left_semi", ["source"]
    )
    return unique_docs.unionByName(
        duplicate_docs.groupBy(*_ROW_KEY).agg(first_row).select("first.*")
    )
