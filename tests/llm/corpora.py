"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
import string
import zlib
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "label",
        "count",
        "kept",
        "keep_id",
        "group",
        "rest",
        "digit",
        "row",
        "node",
        "key",
    ),
    *(
        "ids",
        "decoded",
        "word",
        "matches",
        "fingerprint",
        "next",
        "range",
        "lot",
        "signature",
    ),
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random words with two to four syllables each."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ra to ve pi da".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


LONG_TEXT = generate_text(1, 30_000)

# Null, blank and very long texts, unusual characters, null and extreme IDs, and a duplicate row.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "One"),
    (5, "oNE"),
    (6, "É İ ΣΑΣ \U0001f600 é ́ a\xa0b c\x85d\x1ce \x00 中文 it's 12345"),
    (7, "12 + 34 = 46 ^ 1"),
    (8, LONG_TEXT),
    (9, f"{LONG_TEXT} end"),
    (10, "x" * 20_000),
    (11, "a repeated row of six words"),
    (11, "a repeated row of six words"),
    (None, "a row without any id at all"),
    (-(2**63), "  leading and trailing space  "),
    (2**63 - 1, "the name <|endoftext|> is plain text"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang]) rows, adding `CONFLICTING_COLUMNS`."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    metadata_cols = {
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    extra_cols = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash"))
    return (
        spark.createDataFrame(table)
        .coalesce(partitions)
        .withColumns(metadata_cols | extra_cols)
    )


def create_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a labels DataFrame from (doc_id, label) rows."""
    df = spark.createDataFrame(list(rows), "doc_id long, quality int").coalesce(1)
    return df.withColumn("toxic", F.col("quality"))


def read_column_by_doc_id(folder: str, table: str, column: str) -> dict:
    """Read one column of a table into a dict keyed by `doc_id`."""
    columns = pq.read_table(f"{folder}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def compute_held_out_recalls(
    predictions: DataFrame,
    folder: str,
    label_col: str,
    fold: tuple[int, int],
    threshold: float,
) -> list[float]:
    """Return a classifier's recall for classes 0 and 1 on the held-out documents."""
    labels = read_column_by_doc_id(folder, "labels", label_col)
    rows = predictions.collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_doc_id(folder, "documents", "lang")
    )
    for row in rows:
        assert row.held_out == (assign_fold(row.doc_id, fold[1]) == fold[0])
        assert row.predicted == (row.score >= threshold)
    outcomes = [(labels.get(row.doc_id), row.predicted) for row in rows if row.held_out]
    return [
        outcomes.count((n, n)) / (outcomes.count((n, 0)) + outcomes.count((n, 1)))
        for n in (0, 1)
    ]


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the folder's `documents` table."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table()
