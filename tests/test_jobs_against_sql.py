"""Tests that each job with a DuckDB reference query returns the same schema and rows as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from pricepanel.jobs import JOBS
from tests.comparing import assert_rows_equal, run_sql

# These jobs read the output of an upstream job rather than the input tables.
DOWNSTREAM_JOBS = {
    "train_from_feature_table",
    "forecast_from_feature_table",
    "forecast_with_pooled_models",
}
STANDALONE_JOBS = [name for name in JOBS if name not in DOWNSTREAM_JOBS]


def statement_of(name: str) -> str | None:
    module_name = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def results(spark, request):
    """Provide a future for each selected test case. Jobs run concurrently because a small job leaves most cores idle."""

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["market", "awkward_market"])
@pytest.mark.parametrize("name", list(filter(statement_of, JOBS)))
def test_job_matches_reference_sql(results, request, name, tables):
    expected = run_sql(request.getfixturevalue(tables), statement_of(name))
    actual = results[name, tables].result()
    assert expected.num_rows > 0
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("tables", ["empty_market"])
@pytest.mark.parametrize("name", STANDALONE_JOBS)
def test_job_runs_on_empty_tables(results, name, tables):
    expected_row_count = (
        1 if name in ("data_quality_report", "approx_active_stocks") else 0
    )
    assert results[name, tables].result().num_rows == expected_row_count
