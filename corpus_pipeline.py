"""Clean raw documents and pack them into training sequences.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import stages
from starmart.session import build_session
from starmart.sources.scratch import released_afterwards

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("pii", stages.mask_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages using the ``documents`` and ``benchmark`` tables in ``sf_dir`` and return the packed chunks."""
    return stages.run_stages(spark, sf_dir, STAGES)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    with released_afterwards(spark):
        run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
