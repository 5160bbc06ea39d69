"""End-to-end tests of every plan in the catalog, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from pitchfeed.plans.catalog import discover_plans
from pitchfeed.session import BATCH_BYTES_SETTING, BLOCK_ROWS_SETTING, session_settings
from tests.support import assert_same_rows, rows, run_sql

PLANS = discover_plans()
WITH_SQL = [name for name, plan in PLANS.items() if plan.sql]
# Reports that return one row per field, table, route or run, regardless of the input.
FIXED_ROW_COUNTS = {
    "field_quality_profile": 13,
    "reset_and_reload_job": 7,
    "batch_stream_cost_comparison": 2,
    "run_metrics": 1,
}


@contextmanager
def running(request, spark, data_dir):
    """Run the plans for a class's selected tests concurrently, since scheduling overhead dominates small plans."""
    plan_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda plan: plan.run(spark, data_dir).toArrow(), PLANS[name]
            )
            for name in plan_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def sample_results(request, spark, data_root):
    with running(request, spark, f"{data_root}/sf0.01") as futures:
        yield futures


@pytest.fixture(scope="class")
def awkward_results(request, spark, awkward_dir):
    """Run on edge-case tables with minimum batch and block sizes to check that boundaries do not affect results."""
    min_size_settings = {BATCH_BYTES_SETTING: "1", BLOCK_ROWS_SETTING: "1"}
    with session_settings(spark, min_size_settings), running(
        request, spark, awkward_dir
    ) as futures:
        yield futures


@pytest.fixture(scope="class")
def empty_results(request, spark, empty_dir):
    with running(request, spark, empty_dir) as futures:
        yield futures


def assert_matches_sql(name, result, data_dir):
    expected = run_sql(PLANS[name].sql, data_dir)
    assert result.column_names == expected.column_names
    assert_same_rows(rows(result), rows(expected))


class TestOnSampleTables:
    @pytest.mark.parametrize("name", WITH_SQL)
    def test_plan_matches_reference_sql(self, name, sample_results, data_root):
        result = sample_results[name].result()
        assert result.num_rows > 0
        assert_matches_sql(name, result, f"{data_root}/sf0.01")


class TestOnAwkwardTables:
    @pytest.mark.parametrize("name", PLANS)
    def test_plan_returns_rows_and_matches_reference_sql_if_defined(
        self, name, awkward_results, awkward_dir
    ):
        result = awkward_results[name].result()
        assert result.num_rows > 0
        if name in WITH_SQL:
            assert_matches_sql(name, result, awkward_dir)


class TestOnEmptyTables:
    @pytest.mark.parametrize("name", PLANS)
    def test_plan_handles_empty_input(self, name, empty_results):
        assert empty_results[name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)


def test_every_plan_states_its_purpose():
    assert all(plan.purpose for plan in PLANS.values())
