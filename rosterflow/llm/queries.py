"""Queries that run the corpus operators with production settings on a folder of corpus tables.

Each model excludes one fold of the ids from training. Rows in that fold are flagged as `held_out`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import byte_bpe, production
from rosterflow.llm.corpus import (
    in_fold,
    read_documents,
    read_pages,
    get_tokenizer_path,
)
from rosterflow.llm.divergence import audit_sources
from rosterflow.llm.exact_copies import exact_copy_groups, lower_ascii
from rosterflow.llm.language_id import identify_languages
from rosterflow.llm.language_model import fit_language_model, score_likelihood
from rosterflow.llm.license_templates import LICENSE_KEYWORDS
from rosterflow.llm.licenses import scan_licenses
from rosterflow.llm.near_copies import near_copy_groups
from rosterflow.llm.quality import score_quality
from rosterflow.llm.toxicity import score_toxicity
from rosterflow.llm.url_filter import filter_urls
from rosterflow.llm.url_labels import generate_seed_labels
from rosterflow.llm.url_model import fit_url_model


def _classify_by_threshold(
    scored: DataFrame, fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", in_fold(*fold).alias("held_out"), "score", predicted)


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity based on its insulting and threatening clauses."""
    scored = score_toxicity(
        read_documents(spark, folder), production.train_toxicity_model(spark, folder)
    )
    return _classify_by_threshold(
        scored, production.TOXICITY_FOLD, production.TOXICITY_THRESHOLD
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position and checksum of each document piece in the training sequences."""
    return production.pack_with_checksums(read_documents(spark, folder)).drop("ids")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 75 percent Jaccard similarity of five-word shingles."""
    return near_copy_groups(read_documents(spark, folder))


def likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a recurrent model and a unigram baseline."""
    docs = read_documents(spark, folder)
    held_out = in_fold(*production.LIKELIHOOD_FOLD)
    model = fit_language_model(docs.filter(~held_out))
    return score_likelihood(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main language, its word fraction, and the language switch count."""
    tagger = production.train_language_tagger(spark, folder)
    return identify_languages(read_documents(spark, folder), tagger).select(
        "doc_id",
        in_fold(*production.LANGUAGE_FOLD).alias("held_out"),
        "lang_pred",
        "score",
        F.greatest(F.size("spans") - 1, F.lit(0)).alias("switches"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, identify the document to keep, and add a text digest for auditing."""
    digest = F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256)
    docs = read_documents(spark, folder).withColumn("text_sha256", digest)
    return exact_copy_groups(docs, keep=["text_sha256"])


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect licenses in each document by keyword (the base findings) or by license text."""
    keyword_matches = F.filter(
        "matches", lambda match: match["label"].isin(*dict(LICENSE_KEYWORDS))
    )
    return scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(keyword_matches).cast("long").alias("n_base"),
        F.array_min(keyword_matches["first_word"]).alias("first_word"),
        F.array_max(keyword_matches["first_word"]).alias("last_word"),
        _join_distinct_labels(keyword_matches["label"]).alias("base_labels"),
        _join_distinct_labels(F.col("matches.label")).alias("labels"),
        "score",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the probability that each document is well-formed prose."""
    scored = score_quality(
        read_documents(spark, folder), production.train_quality_model(spark, folder)
    )
    return _classify_by_threshold(
        scored, production.QUALITY_FOLD, production.QUALITY_THRESHOLD
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    ranks = byte_bpe.read_ranks(get_tokenizer_path(production.BYTE_RANKS_FILE))
    return byte_bpe.encode_texts(
        read_documents(spark, folder), ranks, round_trip=True
    ).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's divergence from others in its language, and its distinctive terms."""
    return audit_sources(read_documents(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rules, falling back to the URL model."""
    model = fit_url_model(generate_seed_labels(spark))
    return filter_urls(read_pages(spark, folder), model, production.URL_RULES)
