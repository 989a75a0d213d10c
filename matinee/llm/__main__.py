"""Runs one corpus job and writes its result as a Parquet table."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matinee.llm import queries, warc
from matinee.runtime import scratch_space
from matinee.session import session_builder

TABLE_JOBS = [
    queries.find_personal_data,
    queries.scan_for_secrets,
    queries.find_benchmark_leaks,
    queries.identify_languages,
    queries.pack_documents,
    queries.count_tokens_through_masking,
    queries.group_near_duplicates,
    queries.filter_urls,
    queries.filter_by_quality,
]


def normalise_archives(spark: SparkSession, pattern: str, folder: str) -> DataFrame:
    """Rewrite archives with one gzip member per record and an index; report each one's status."""
    return warc.normalise_archives(warc.list_archives(spark, pattern), folder)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="matinee.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    job_params = dict.fromkeys(TABLE_JOBS, ["data_dir"]) | {
        normalise_archives: ["pattern", "folder"]
    }
    for job, names in job_params.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.set_defaults(job=job)
        for name in [*names, "output"]:
            subparser.add_argument(name)
    args = vars(parser.parse_args(argv))
    job, output = args.pop("job"), args.pop("output")
    spark = session_builder().getOrCreate()
    with scratch_space(spark):
        job(spark, **args).write.parquet(output)


if __name__ == "__main__":
    main()
