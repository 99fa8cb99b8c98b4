"""Run a corpus job on a folder of Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from playmart.llm import jobs
from playmart.session import build_session

_JOBS = (
    jobs.repetition_coverage,
    jobs.group_near_duplicates,
    jobs.deduplicate_lines,
    jobs.benchmark_overlap,
    jobs.judge_page_urls,
    jobs.thread_messages,
    jobs.mix_documents,
    jobs.shard_documents,
    jobs.tokenize_documents,
    jobs.archive_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, writing its result to `OUTPUT/result` and any other files to `OUTPUT/files`."""
    parser = argparse.ArgumentParser(prog="python -m playmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument("--data", required=True, help="the folder of tables")
        subparser.add_argument("--output", required=True, help="a new folder")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    writes_files = "output" in inspect.signature(args.job).parameters
    job_kwargs = {"output": f"{args.output}/files"} if writes_files else {}
    args.job(spark, args.data, **job_kwargs).write.parquet(f"{args.output}/result")


if __name__ == "__main__":
    main()
