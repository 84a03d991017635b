"""Pipeline stages that turn raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output, and the folder of training tables for
the models. All but the last filter rows and return `DOCUMENT_COLUMNS` unchanged. Any other columns
are dropped regardless of name, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import production
from rosterflow.llm.corpus import DOCUMENT_COLUMNS, filter_kept_documents
from rosterflow.llm.exact_copies import exact_copy_groups
from rosterflow.llm.language_id import UNDETERMINED, identify_languages
from rosterflow.llm.near_copies import near_copy_groups
from rosterflow.llm.quality import score_quality


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep documents with at least half their text in one known language, ignoring `lang`.

    Texts that are null or have no letters are dropped. Duplicate rows and null ids get no special
    handling.
    """
    tagged = identify_languages(
        docs, production.train_language_tagger(spark, folder), DOCUMENT_COLUMNS
    )
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= production.MONOLINGUAL_THRESHOLD
    )
    return tagged.filter(is_known).select(*DOCUMENT_COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose quality score meets the threshold.

    A null text is scored as an empty string. Duplicate rows and null ids get no special handling.
    """
    scored = score_quality(
        docs, production.train_quality_model(spark, folder), DOCUMENT_COLUMNS
    )
    return scored.filter(F.col("score") >= production.QUALITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id.

    A null text is treated as empty. Identical rows are reduced to one, and non-null ids take
    precedence over null ids. Case variants that tie on the largest id are all kept.
    """
    return filter_kept_documents(docs, exact_copy_groups)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each group.

    Null and blank texts belong to no group and are kept. Identical rows are reduced to one, and
    non-null ids take precedence over null ids. Different texts that tie on the smallest id are all
    kept.
    """
    return filter_kept_documents(docs, near_copy_groups)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack the documents, returning one row per sequence piece with its token ids.

    A null or empty text encodes to just the end-of-document token. Duplicate rows and null ids get
    no special handling.
    """
    return production.pack_with_checksums(docs)
