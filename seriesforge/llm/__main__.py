"""Run one corpus job on the landed tables and publish its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from seriesforge.llm import jobs
from seriesforge.session import get_session
from seriesforge.storage.outputs import publish

_JOBS = (
    jobs.toxicity_scores,
    jobs.license_findings,
    jobs.line_deduplicated_texts,
    jobs.near_duplicates,
    jobs.source_mix,
    jobs.token_round_trip,
    jobs.archive_round_trip,
    jobs.hamming_neighbours,
    jobs.cosine_neighbours,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command line, run the job and print its output path."""
    parser = argparse.ArgumentParser(prog="seriesforge.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.add_argument("--data", required=True, help="landed tables")
        subparser.add_argument(
            "--save", required=True, help="folder in which to publish the result"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = spark or get_session(f"seriesforge {options.job.__name__}")
    print(publish(options.job(spark, options.data), options.save).path)


if __name__ == "__main__":
    main()
