"""Compare each job that can be expressed in SQL with its reference query, checking both values and types."""

import re

import pytest

from starmart.catalog import get_all_jobs
from starmart.crosscheck import statements
from tests.compare import assert_same_table, run_reference_query, get_query_plan

JOBS = {name: job for name, job in get_all_jobs().items() if name in statements()}


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_on_sample_data(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    assert_same_table(JOBS[name](spark, data_dir), run_reference_query(name, data_dir))


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_on_dirty_data_with_salted_joins_and_split_groups(
    spark, cluster_plans, awkward_dir, name
):
    result_df = JOBS[name](spark, awkward_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        get_query_plan(result_df, "simple"),
    )
    assert_same_table(result_df, run_reference_query(name, awkward_dir))
