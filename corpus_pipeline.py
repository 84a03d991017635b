"""Filter, deduplicate and pack raw documents into training sequences.

spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterflow.llm import stages
from rosterflow.llm.corpus import read_documents
from rosterflow.session import build_session, short_lived_shuffles
from rosterflow.sources.scratch import materialize_steps

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("quality", stages.keep_good_quality),
    ("exact_dedup", stages.drop_exact_copies),
    ("near_dedup", stages.drop_near_copies),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed sequence segments.

    Each stage's output is materialized as Parquet in the shared scratch directory, so losing an
    executor recomputes at most part of one stage. It is deleted once the next stage is written.
    """
    steps = [(name, partial(stage, spark, folder=input_dir)) for name, stage in STAGES]
    with short_lived_shuffles(spark):
        return materialize_steps(read_documents(spark, input_dir), steps)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the pieces of the sequences")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
