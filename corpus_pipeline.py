"""Prepare a training corpus by filtering, deduplicating and tokenizing raw documents."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paymart.llm import stages
from paymart.session import build_session

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("near_dedup", stages.drop_near_duplicates),
    ("substring_dedup", stages.cut_repeated_passages),
    ("decontamination", stages.drop_contaminated),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on `documents` in `sf_dir` and return the encoded documents."""
    return stages.run_stages(spark, sf_dir, STAGES)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages as a Spark application, logging how many documents each one keeps."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(message)s")
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
