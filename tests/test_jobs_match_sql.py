"""Test that every job with a DuckDB reference query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from raresift.cli import JOBS
from tests.odd_study import make_edge_case_tables
from tests.support import assert_tables_equal, data_dir, run_sql, write_tables

STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


@pytest.fixture(scope="module")
def folders(odd_study, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), roster=make_edge_case_tables()["roster"]
    )
    return {"typical": data_dir("sf0.001"), "odd": odd_study, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected jobs concurrently, since query planning dominates on small tables."""

    def run_job(study, name):
        return JOBS[name](spark, folders[study]).toArrow()

    selected = [
        (item.callspec.params["study"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]
    # Run streaming jobs serially because PySpark's callback server startup is not thread-safe.
    batch_pool = ThreadPoolExecutor(max_workers=4)
    stream_pool = ThreadPoolExecutor(max_workers=1)
    yield {
        (study, name): (
            stream_pool if name.startswith("stream_") else batch_pool
        ).submit(run_job, study, name)
        for study, name in selected
    }
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("study", ["typical", "odd", "empty"])
def test_job_matches_reference_sql(results, folders, study, name):
    assert_tables_equal(
        results[study, name].result(), run_sql(folders[study], STATEMENTS[name])
    )
