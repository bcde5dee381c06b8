"""Test every job against its SQL definition on sample, deliberately messy and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from reviewlake.operators.skew import ROWS_PER_SPLIT_SETTING
from reviewlake.plans import steps
from reviewlake.registry import JOBS
from reviewlake.session import settings
from reviewlake.sql_files import has_sql
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    data_dir,
    get_physical_plan,
)

SPARK_CONF_BY_DATASET = {
    "sample": {},
    "messy": LARGE_DATA_SETTINGS | {"spark.sql.ansi.enabled": False},
    "empty": {},
}
CASES = [
    *(
        (dataset, name)
        for dataset in ("sample", "messy")
        for name in JOBS
        if has_sql(name)
    ),
    *(
        ("empty", name)
        for name, job in JOBS.items()
        if job.__module__ != steps.__name__
    ),
]

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable(df):
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan


def check_job(spark, name, folder, overrides):
    session = spark.newSession()
    folder = folder or data_dir("sf0.01")
    with settings(session, overrides):
        result = JOBS[name](session, folder)
        if has_sql(name):
            assert_matches_sql(result, name, folder)
        else:
            assert result.collect() == []
            assert "void" not in dict(result.dtypes).values()
        assert_scalable(result)


def with_plan_check(write_fn):
    """Wrap ``write_fn`` to first assert that the plan is scalable when the large-data settings are active."""

    def check_plan_and_write(df):
        if df.sparkSession.conf.get(ROWS_PER_SPLIT_SETTING, None):
            assert_scalable(df)
        return write_fn(df)

    return check_plan_and_write


@pytest.fixture(scope="module")
def checks(request, spark, messy_dir, empty_dir):
    """Yield a future per selected case. Cases run concurrently because one small job leaves most cores idle."""
    folders = {"sample": None, "messy": messy_dir, "empty": empty_dir}
    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
        )
        patch.setattr(DataFrame, "checkpoint", with_plan_check(DataFrame.checkpoint))
        yield {
            (dataset, job): pool.submit(
                check_job, spark, job, folders[dataset], SPARK_CONF_BY_DATASET[dataset]
            )
            for dataset, job in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job(checks, case):
    checks[case].result()
