"""Check that every built-in job with a reference SQL query returns the same result as that query."""

import importlib
import inspect
import pkgutil
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

import casemart.queries
from tests.support import assert_matches_sql


def get_declared_jobs() -> list:
    jobs = []
    for module in pkgutil.iter_modules(casemart.queries.__path__, "casemart.queries."):
        if importlib.util.find_spec(f"{module.name}_sql"):
            statements = vars(importlib.import_module(f"{module.name}_sql"))
            for name, job in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if name.upper() in statements:
                    jobs.append(pytest.param(job, statements[name.upper()], id=name))
    return jobs


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple, Future]]:
    """Run the selected jobs in a thread pool, since a single job on small tables leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    runs = [(params["job"], folders[params["folder"]]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {(job, folder): pool.submit(job, spark, folder) for job, folder in runs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "sql"), get_declared_jobs())
def test_job_matches_reference_sql(results, folder, job, sql):
    assert_matches_sql(results[job, folder].result(), sql, folder)
