"""Settings and models shared by the named queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.additive import AdditiveModel
from rosterflow.llm.corpus import (
    in_fold,
    read_documents,
    read_labels,
    get_tokenizer_path,
)
from rosterflow.llm.language_id import LanguageTagger, fit_language_tagger
from rosterflow.llm.packing import pack_documents
from rosterflow.llm.quality import fit_quality_model
from rosterflow.llm.toxicity import ToxicityModel, fit_toxicity_model
from rosterflow.llm.url_rules import ALLOW, BLOCK

# (held-out fold, number of folds) for each model.
TOXICITY_FOLD = (1, 3)
LANGUAGE_FOLD = (1, 3)
QUALITY_FOLD = (0, 5)
LIKELIHOOD_FOLD = (2, 7)

# Minimum scores to classify a text as toxic, high quality, or written in one known language.
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
MONOLINGUAL_THRESHOLD = 0.5

# Host and path rules that take precedence over the URL model.
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents in `folder`, excluding its held-out fold."""
    labels = read_labels(spark, folder).filter(~in_fold(*TOXICITY_FOLD))
    return fit_toxicity_model(read_documents(spark, folder), labels)


def train_quality_model(spark: SparkSession, folder: str) -> AdditiveModel:
    """Train the quality model on the labelled documents in `folder`, excluding its held-out fold."""
    labels = read_labels(spark, folder).filter(~in_fold(*QUALITY_FOLD))
    return fit_quality_model(read_documents(spark, folder), labels)


def train_language_tagger(spark: SparkSession, folder: str) -> LanguageTagger:
    """Train the language tagger on the documents in `folder`, excluding its held-out fold."""
    return fit_language_tagger(
        read_documents(spark, folder).filter(~in_fold(*LANGUAGE_FOLD))
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences and add a CRC-32 of each piece's token ids."""
    pieces = pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER_FILE), END_ID, SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
