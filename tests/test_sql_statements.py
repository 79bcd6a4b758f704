"""Verify that each job with a companion SQL statement returns the same rows as that statement."""

from __future__ import annotations

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from dockcast import plans
from tests.support import assert_matches_sql


def discover_sql_jobs():
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.name.endswith("_sql"):
            statements = vars(importlib.import_module(module_info.name))
            job_module = importlib.import_module(module_info.name.removesuffix("_sql"))
            for name, job in vars(job_module).items():
                if (
                    getattr(job, "__module__", None) == job_module.__name__
                    and name.upper() in statements
                ):
                    yield name, (job, statements[name.upper()])


SQL_JOBS = dict(discover_sql_jobs())


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since small jobs spend most of their time idle."""

    def compare(job, sql):
        assert_matches_sql(job(spark, data_dir), data_dir, sql)

    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_jobs = dict.fromkeys(item.callspec.params["name"] for item in module_tests)
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                inheritable_thread_target(spark)(compare), *SQL_JOBS[name]
            )
            for name in selected_jobs
        }


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_output_matches_sql(comparisons, name):
    comparisons[name].result()
