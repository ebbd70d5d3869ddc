"""Compare each job's output with its reference SQL on sample, edge-case and empty exports."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from metaferry.session import configured
from tests.odd_estate import EdgeCaseEstateGenerator
from tests.support import (
    CLUSTER_LIKE_CONF,
    JOB_SQL,
    JOBS,
    assert_matches_sql,
    get_explain_output,
    write_exports,
)


class JobResult(NamedTuple):
    query: DataFrame
    rows: pa.Table


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark, tmp_path_factory) -> Iterator[str]:
    if request.param == "sample":
        yield str(request.getfixturevalue("sample_data") / "sf0.01")
    elif request.param == "awkward":
        with configured(spark, CLUSTER_LIKE_CONF):
            yield write_exports(
                tmp_path_factory.mktemp("awkward"),
                EdgeCaseEstateGenerator(seed=1).exports(),
            )
    else:
        yield write_exports(tmp_path_factory.mktemp("empty"), {})


def assert_keyed_jvm_only_plan(df: DataFrame) -> None:
    forbidden_operators = "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
    assert not re.search(forbidden_operators, get_explain_output(df))


@pytest.fixture(scope="module", autouse=True)
def checked_writes(spark) -> Iterator[None]:
    """Also check the plans of written DataFrames, since most of a job's work may happen in writes."""
    dataframe_cls = type(spark.range(0))
    get_original_writer = dataframe_cls.write.fget

    def get_checked_writer(df: DataFrame):
        assert_keyed_jvm_only_plan(df)
        return get_original_writer(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "write", property(get_checked_writer))
        yield


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future[JobResult]]]:
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""
    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    job_names = dict.fromkeys(test.callspec.params["name"] for test in module_tests)

    def run_job(name: str) -> JobResult:
        result_df = JOBS[name](spark, data_dir)
        return JobResult(result_df, result_df.toArrow())

    pool = ThreadPoolExecutor(8)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOB_SQL)
def test_job_matches_reference_sql(results, data_dir, name):
    assert_matches_sql(results[name].result().rows, JOB_SQL[name], data_dir)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOB_SQL])
def test_job_without_reference_sql_returns_rows_unless_exports_are_empty(
    request, results, name
):
    is_empty = request.node.callspec.params["data_dir"] == "empty"
    assert (results[name].result().rows.num_rows == 0) == is_empty


@pytest.mark.parametrize("name", JOBS)
def test_job_plan_uses_only_equi_joins_and_no_python_udfs(results, name):
    assert_keyed_jvm_only_plan(results[name].result().query)
