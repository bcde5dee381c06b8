"""One call from bronze files to the published table and the features, which picks up where it last stopped."""

import logging

from pyspark.sql import SparkSession

from reviewlake.plans.lakehouse import GOLD_TABLES, Audit, Lakehouse
from reviewlake.sources.filesystem import FileSystem, join

log = logging.getLogger(__name__)

STAGES = {
    "ingest": Lakehouse.ingest,
    "profile": Lakehouse.profile,
    "clean": Lakehouse.clean,
    "curate": Lakehouse.curate,
    "publish": Lakehouse.publish,
    "features": Lakehouse.derive_features,
    "verify": Lakehouse.verify,
}

_RUNS_DIR = "_runs"


def run_lakehouse(
    spark: SparkSession,
    root: str,
    fmt: str = "parquet",
    *,
    database: str | None = None,
    link: str = "list",
    stop_after: str | None = None,
    start_over: bool = False,
    audit: Audit | None = None,
) -> Lakehouse:
    """Build every layer under ``root`` from the exports in ``root/bronze/{reviews,books,authors}``.

    A stage is complete only once its marker file exists in ``root/_runs``; an existing output directory is not enough.
    If the last run failed or was stopped early with ``stop_after``, this call resumes it, unless ``start_over`` is
    set or ``fmt`` has changed. See ``Lakehouse`` for the other options.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(
            f"Unknown stage {stop_after!r}; the stages are {', '.join(STAGES)}"
        )
    lake = Lakehouse(spark, root, fmt, database, link, audit)
    fs = FileSystem(spark, root)
    run_number, last_fmt, finished = _last_run(fs, root)
    if finished or start_over or last_fmt != fmt:
        run_number += 1
    run_dir = join(root, _RUNS_DIR, f"{run_number:06d}-{fmt}")
    for stage, run_stage in STAGES.items():
        if fs.exists(join(run_dir, stage)) and not _is_stage_output_missing(
            lake, stage
        ):
            log.info("Stage %s is already done", stage)
        else:
            log.info("Running stage %s", stage)
            run_stage(lake)
            fs.touch(join(run_dir, stage))
        if stage == stop_after:
            break
    return lake


def load_finished_lakehouse(spark: SparkSession, root: str) -> Lakehouse | None:
    """Return the lakehouse at ``root``, or None if it has no recorded runs.

    Raises ``RuntimeError`` if the last run is unfinished, because its layers may be inconsistent.
    """
    run_number, fmt, finished = _last_run(FileSystem(spark, root), root)
    if not finished:
        raise RuntimeError(
            f"The last run under {root} is unfinished; finish it before reading its layers"
        )
    return Lakehouse(spark, root, fmt) if run_number else None


def reopen_lakehouse(spark: SparkSession, root: str) -> dict[str, str]:
    """Register the finished gold tables under ``root`` in the session catalog and return their qualified names.

    The file format is detected from ``root``. No data is rebuilt or modified.
    """
    lake = load_finished_lakehouse(spark, root) or Lakehouse.at(spark, root)
    fs = FileSystem(spark, root)
    if missing := [
        dataset for dataset in GOLD_TABLES if not fs.exists(lake.gold(dataset))
    ]:
        raise FileNotFoundError(
            f"{root} has no finished gold table {' or '.join(missing)}"
        )
    return lake.register_gold()


def _last_run(fs: FileSystem, root: str) -> tuple[int, str, bool]:
    """Return the last run's number (0 if there is none), its gold format and whether all its stages completed."""
    run_name = max(fs.names_in(join(root, _RUNS_DIR)), default=None)
    if run_name is None:
        return 0, "", True
    run_number, _, fmt = run_name.partition("-")
    return (
        int(run_number),
        fmt,
        set(STAGES) <= set(fs.names_in(join(root, _RUNS_DIR, run_name))),
    )


def _is_stage_output_missing(lake: Lakehouse, stage: str) -> bool:
    """Return whether ``stage`` is the publish stage and its table is missing from the catalog.

    Files persist across sessions, but tables in an in-memory catalog do not.
    """
    return stage == "publish" and not lake.spark.catalog.tableExists(
        lake.table("curated_reviews")
    )
