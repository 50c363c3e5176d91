"""Tests for invariants shared by all jobs."""

import pytest

from starmart.catalog import get_all_jobs
from starmart.crosscheck import statements
from tests.compare import assert_same_table, run_reference_query, get_query_plan
from tests.samples import write_tables

JOBS = get_all_jobs()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(spark, empty_dir, name):
    result = JOBS[name](spark, empty_dir)
    if name in statements():
        assert_same_table(result, run_reference_query(name, empty_dir))
    else:
        assert result.collect() == []


@pytest.mark.parametrize("name", [name for name in JOBS if name not in statements()])
def test_jobs_without_reference_query_handle_edge_cases(
    spark, cluster_plans, awkward_dir, name
):
    assert JOBS[name](spark, awkward_dir).toArrow().num_rows > 0


def test_date_filter_does_not_reparse_dates(spark, awkward_dir):
    filtered, unfiltered = (
        get_query_plan(JOBS[name](spark, awkward_dir))
        for name in ("month_activity", "buy_sell_average")
    )
    assert filtered.count("RLIKE") == unfiltered.count("RLIKE") > 0


@pytest.mark.parametrize(
    "name", ["transaction_codes", "heavy_accounts", "symbol_buy_sell_average"]
)
def test_scans_prune_unused_nested_fields(spark, awkward_dir, name):
    schemas = [
        line
        for line in get_query_plan(JOBS[name](spark, awkward_dir)).splitlines()
        if line.startswith("ReadSchema")
    ]
    assert schemas and not any(
        "date_json" in line or "price" in line for line in schemas
    )
