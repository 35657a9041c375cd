"""Test that each job with reference SQL matches its rows, column names and types, and uses a scalable query plan."""

import importlib
import pkgutil
import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tablemill import plans
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    get_data_folder,
    get_executed_plan,
    settings,
)

MODULES = [
    importlib.import_module(f"{plans.__name__}.{info.name}")
    for info in pkgutil.iter_modules(plans.__path__)
]
JOBS_WITH_SQL = {
    name: (job, getattr(module, f"{name.upper()}_SQL"))
    for module in MODULES
    for name, job in vars(module).items()
    if callable(job) and hasattr(module, f"{name.upper()}_SQL")
}
SLOW_OPERATORS = re.compile("CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython")


def run_comparisons_concurrently(
    request, test_func, spark, data_folder: str
) -> dict[str, Future]:
    """Run the SQL comparison for each selected case of a test and return the futures keyed by job name.

    The comparisons run concurrently because a single small job leaves most cores idle.
    """

    def check_job(job, sql):
        result_df = job(spark, data_folder)
        assert_matches_sql(result_df, sql, data_folder)
        assert not SLOW_OPERATORS.findall(get_executed_plan(result_df))

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(check_job, *JOBS_WITH_SQL[name]) for name in job_names
        }


@pytest.fixture(scope="module")
def typical_outcomes(request, spark):
    return run_comparisons_concurrently(
        request, test_on_typical_tables, spark, get_data_folder("sf0.001")
    )


@pytest.fixture(scope="module")
def awkward_outcomes(request, spark, awkward_folder):
    with settings(spark, LARGE_SCALE_CONF):
        return run_comparisons_concurrently(
            request, test_on_awkward_tables_as_if_large, spark, awkward_folder
        )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_on_typical_tables(typical_outcomes, name):
    typical_outcomes[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_on_awkward_tables_as_if_large(awkward_outcomes, name):
    awkward_outcomes[name].result()
