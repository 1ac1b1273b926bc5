"""Command-line entry point for the corpus jobs: ``python -m wakeline.llm JOB TABLES OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wakeline.llm.queries import JOBS
from wakeline.session import build_session
from wakeline.sources.filesystem import Storage
from wakeline.sources.sinks import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="wakeline.llm",
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job", help="one of those below")
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder to write")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    Storage(spark).refuse_overlap(args.tables, args.output)
    write_parquet(jobs[args.job](spark, args.tables), args.output)


if __name__ == "__main__":
    main()
