"""CLI for the corpus operators: ``python -m barcast.llm JOB --source FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from barcast.llm import queries
from barcast.llm.model_store import save_model

TRAINING_JOBS = (queries.quality_model, queries.toxicity_model)
SCORING_JOBS = (queries.quality_scores, queries.toxicity_scores)
JOBS = (
    queries.quality_rules,
    *TRAINING_JOBS,
    *SCORING_JOBS,
    queries.license_scan,
    queries.near_duplicates,
    queries.embedding_duplicates,
    queries.source_mixture,
    queries.token_counts,
    queries.chat_records,
    queries.sequence_packing,
    queries.training_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result: a Parquet table, or a fitted model."""
    parser = argparse.ArgumentParser(
        prog="barcast.llm", description="Jobs from documents to training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--source", required=True, help="folder of NAME.parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder to create for the result"
        )
        if job in SCORING_JOBS:
            subparser.add_argument(
                "--model", dest="model_folder", help="folder of a saved model"
            )
        subparser.set_defaults(job=job)
    options = vars(parser.parse_args(argv))
    job, source, output = (options.pop(name) for name in ("job", "source", "output"))
    spark = SparkSession.builder.appName(f"barcast {job.__name__}").getOrCreate()
    result = job(spark, source, **options)
    if job in TRAINING_JOBS:
        save_model(spark, result, output)
    else:
        result.write.parquet(output)


if __name__ == "__main__":
    main()
