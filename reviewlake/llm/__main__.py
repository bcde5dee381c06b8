"""Command-line entry point for the corpus jobs: ``python -m reviewlake.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from reviewlake.llm.jobs import JOBS
from reviewlake.session import build_session
from reviewlake.sources.folders import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="reviewlake.llm",
        description="Prepare a text corpus for training on Spark.",
    )
    parser.add_argument("--master", help="Spark master URL; by default spark-submit's")
    subparsers = parser.add_subparsers(required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir")
        subparser.add_argument(
            "output", help="folder to write the result to, as Parquet"
        )
    args = parser.parse_args(argv)
    write_parquet(args.job(build_session(args.master), args.data_dir), args.output)


if __name__ == "__main__":
    main()
