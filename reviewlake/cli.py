"""Command-line interface. See ``python -m reviewlake --help``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import replace

from reviewlake.changes.delivery import CdcLakehouse
from reviewlake.inputs import open_inputs
from reviewlake.plans.run import (
    STAGES,
    load_finished_lakehouse,
    reopen_lakehouse,
    run_lakehouse,
)
from reviewlake.registry import JOBS, STREAMS
from reviewlake.schemas import RAW_BOOKS, REVIEW_CHANGES
from reviewlake.session import build_session
from reviewlake.sources.folders import read_parquet, write_gold


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reviewlake", description="Curate and analyze book reviews on Spark."
    )
    parser.add_argument("--master", help="Spark master URL; by default spark-submit's")
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="list the jobs and what each does").set_defaults(
        command=_list_jobs
    )

    lakehouse_parser = subparsers.add_parser(
        "lakehouse", help="run, or finish, the flow from ROOT/bronze to the gold tables"
    )
    lakehouse_parser.set_defaults(command=_run_lakehouse)
    lakehouse_parser.add_argument("root")
    lakehouse_parser.add_argument(
        "--format", default="parquet", help="format of the gold layer"
    )
    lakehouse_parser.add_argument(
        "--database", help="catalog database for the published table"
    )
    lakehouse_parser.add_argument(
        "--link",
        choices=RAW_BOOKS,
        default="list",
        help="how the books name their authors",
    )
    lakehouse_parser.add_argument(
        "--stop-after", choices=STAGES, help="end the run after this stage"
    )
    lakehouse_parser.add_argument(
        "--start-over", action="store_true", help="abandon an unfinished run"
    )

    update_parser = subparsers.add_parser(
        "update",
        help="carry a delivery of review changes through the lakehouse under ROOT",
    )
    update_parser.set_defaults(command=_run_update)
    update_parser.add_argument("root")
    update_parser.add_argument(
        "changes", help="Parquet file or folder with rows of the change feed"
    )
    update_parser.add_argument(
        "--database", help="catalog database of the published table"
    )

    sql_parser = subparsers.add_parser(
        "sql", help="query curated_reviews and features_v1 of the lakehouse under ROOT"
    )
    sql_parser.set_defaults(command=_run_query)
    sql_parser.add_argument("root")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    run_parser = subparsers.add_parser(
        "run", help="run one job over the tables of DATA_DIR"
    )
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--root",
        help="folder for the tables that the job stores; by default a new shared folder",
    )
    run_parser.add_argument(
        "--output",
        help="folder to write the result to, instead of showing its first rows",
    )
    run_parser.add_argument("--format", default="parquet", help="format of --output")

    follow_parser = subparsers.add_parser(
        "follow",
        help="bring a stream's tables under ROOT up to date with the files in INBOX",
    )
    follow_parser.set_defaults(command=_run_stream)
    follow_parser.add_argument("stream", choices=STREAMS)
    follow_parser.add_argument(
        "data_dir",
        help="the catalog and the reviews to start from, for the streams that need them",
    )
    follow_parser.add_argument("inbox")
    follow_parser.add_argument("root")
    follow_parser.add_argument(
        "--every",
        help="keep running, and look for new files at this interval, such as '1 minute'",
    )
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run_lakehouse(options: argparse.Namespace) -> None:
    lakehouse = run_lakehouse(
        build_session(options.master),
        options.root,
        options.format,
        database=options.database,
        link=options.link,
        stop_after=options.stop_after,
        start_over=options.start_over,
    )
    if options.stop_after is None:
        lakehouse.summary().show(vertical=True)


def _run_update(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    if not (lakehouse := load_finished_lakehouse(spark, options.root)):
        raise SystemExit(f"No lakehouse has been run under {options.root}")
    target = CdcLakehouse(
        replace(lakehouse, database=options.database), open_inputs(spark, options.root)
    )
    target.deliver(read_parquet(spark, options.changes, REVIEW_CHANGES))


def _run_query(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    with ExitStack() as stack:
        for dataset, table_name in reopen_lakehouse(spark, options.root).items():
            spark.table(table_name).createTempView(dataset)
            stack.callback(spark.catalog.dropTempView, dataset)
        spark.sql(options.statement).show(options.rows, truncate=60)


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_kwargs = {"root": options.root} if options.root else {}
    if job_kwargs and "root" not in inspect.signature(job).parameters:
        raise SystemExit(f"{options.job} stores no tables, so it takes no --root")
    result = job(build_session(options.master), options.data_dir, **job_kwargs)
    if options.output:
        write_gold(result, options.output, options.format)
    else:
        result.show(truncate=60)


def _run_stream(options: argparse.Namespace) -> None:
    stream = STREAMS[options.stream](
        open_inputs(build_session(options.master), options.data_dir), options.root
    )
    if options.every:
        stream.start(options.inbox, processingTime=options.every).awaitTermination()
    else:
        stream.catch_up(options.inbox)
        stream.result().show(truncate=60)
