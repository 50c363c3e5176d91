"""Tests for the warehouse load rules, using datasets small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from starmart.catalog import get_all_jobs
from starmart.operators import constraints
from starmart.plans import jobs
from starmart.plans.warehouse import (
    LoadAborted,
    build_warehouse,
    read_star_tables,
    verify_constraints,
)
from starmart.reports.script import run_script, split_script
from starmart.schemas import STAR_TABLES
from starmart.sources.store import Store
from starmart.sources.tables import DataFolder
from tests.compare import assert_same_table, run_reference_query, collect_sorted_rows
from tests.samples import account, bucket, customer, entry, make_trade, write_tables


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> Store:
    tiers = [
        entry("Gold", ["lounge"]),
        entry("Silver", ["ferry"]),
        entry("Gold", ["lapsed"], active=False),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("raw"),
        customer_docs=[
            customer("a_b", "c", [1, 2], tiers, born="1970-02-03"),
            customer("a", "b_c", [3], born="1999-01-01"),
            customer("a_b", "d", [2, 4]),
            customer("a_b", "", [2, 5]),
        ],
        account_docs=[
            account(1, None, []),
            account(2, "null"),
            account(3, "10"),
            account(5),
            account(1, '"7"'),
        ],
        transaction_docs=[
            bucket(
                1, make_trade(), make_trade(), make_trade("sell", symbol="", total=None)
            ),
            bucket(
                2,
                make_trade(code=""),
                make_trade(amount="x"),
                make_trade(date_json='{"$date":5}'),
                make_trade(),
            ),
            bucket(4, make_trade()),
            bucket(5, make_trade(symbol="orphan", at="2001-01-01")),
        ],
    )
    store = Store(spark, tmp_path_factory.mktemp("warehouse"))
    build_warehouse(store, DataFolder(spark, data_dir))
    return store


def test_tables_match_declared_schemas(store):
    for table in STAR_TABLES:
        assert store.read(table.name).dtypes == list(table.columns.items())


def test_dim_customers_uses_first_document_and_last_active_tier(store):
    assert collect_sorted_rows(store.read("dim_customers")) == [
        (1, "c", "a_b", "a_b_c", date(1970, 2, 3), "Silver", ["ferry", "lounge"]),
        (2, "d", "a_b", "a_b_d", date(1980, 1, 1), None, None),
    ]


def test_dim_accounts_uses_last_valid_owner_and_defaults_missing_limit_to_zero(store):
    assert collect_sorted_rows(store.read("dim_accounts")) == [
        (1, 1, 1, 0.0, None),
        (2, 2, 2, None, ["Commodity"]),
        (3, 3, 1, 10.0, ["Commodity"]),
        (4, 1, 1, 7.0, ["Commodity"]),
    ]


def test_facts_preserve_duplicates_and_reference_last_account_document(store):
    facts_df = store.read("fact_transactions").drop(
        "amount", "price", "transaction_code", "transaction_date"
    )
    assert collect_sorted_rows(facts_df) == [
        (1, 20210601, 1, 4, 1, 1, 20.0),
        (2, 20210601, 1, 4, 1, 1, 20.0),
        (3, 20210601, 1, 4, 2, None, None),
        (4, 20210601, 2, 2, 1, 1, 20.0),
    ]


def test_rejected_transactions_populate_date_and_symbol_dimensions_and_are_audited(
    store,
):
    assert collect_sorted_rows(store.read("dim_symbol")) == [(1, "amzn"), (2, "orphan")]
    assert collect_sorted_rows(store.read("dim_dates").select("id_date")) == [
        (20010101,),
        (20210601,),
    ]
    outcomes_df = (
        store.read("load_audit")
        .filter("table_name = 'fact_transactions'")
        .drop("table_name")
    )
    reasons = ["bad_date", "bad_measure", "no_owner", "no_account", "no_code"]
    assert dict(collect_sorted_rows(outcomes_df)) == {"loaded": 4} | dict.fromkeys(
        reasons, 1
    )


def test_missing_or_empty_inputs_leave_warehouse_unchanged(spark, store, tmp_path):
    version = store.snapshot().version
    no_accounts_dir = write_tables(
        tmp_path, customer_docs=[customer("x", "y")], transaction_docs=[bucket(1)]
    )
    cases = {
        no_accounts_dir: "accounts",
        tmp_path / "nowhere": "customers, accounts, transactions",
    }
    for data_dir, missing_inputs in cases.items():
        with pytest.raises(LoadAborted, match=f"missing or empty: {missing_inputs}$"):
            build_warehouse(store, DataFolder(spark, data_dir))
    assert (
        store.snapshot().version == version
        and store.read("fact_transactions").count() == 4
    )


@pytest.mark.parametrize(
    ("table", "column", "value", "violation"),
    [
        ("fact_transactions", "symbol_id", 99, {"fact_symbol has no parent": 4}),
        (
            "fact_transactions",
            "id_transaction",
            1,
            {"fact_transactions.id_transaction repeats": 3},
        ),
        ("fact_transactions", "amount", None, {"fact_transactions.amount is null": 4}),
        ("dim_accounts", "customer_id", 0, {"account_customer has no parent": 4}),
        ("dim_customers", "username", "", {"dim_customers.username is empty": 2}),
        (
            "dim_customers",
            "customer_natural_key",
            "same",
            {"dim_customers.customer_natural_key repeats": 1},
        ),
    ],
)
def test_verify_constraints_reports_violated_constraint(
    store, table, column, value, violation
):
    tables = read_star_tables(store.snapshot())
    tables[table] = tables[table].withColumn(
        column, lit(value).cast(tables[table].schema[column].dataType)
    )
    with pytest.raises(constraints.IntegrityError) as exc_info:
        verify_constraints(tables)
    assert exc_info.value.violations == violation


def test_single_step_job_refuses_to_overwrite_warehouse_table(
    spark, store, awkward_dir
):
    with pytest.raises(LoadAborted, match="holds a warehouse"):
        jobs.dim_customers(spark, awkward_dir, store.root)


def test_warehouse_export_overwrites_previous_export(spark, store, tmp_path):
    for _ in range(2):
        jobs.wide_fact_export(spark, store.root, tmp_path)
    exported_df = Store(spark, tmp_path).read("wide_transactions")
    assert collect_sorted_rows(
        exported_df.select("id_transaction", "name_symbol", "limit_budget", "tier")
    ) == [
        (1, "amzn", 7.0, "Silver"),
        (2, "amzn", 7.0, "Silver"),
        (3, None, 7.0, "Silver"),
        (4, "amzn", None, None),
    ]


def test_constrained_load_is_idempotent(spark, awkward_dir, tmp_path):
    first_load_df = jobs.constrained_load(spark, awkward_dir, tmp_path)
    accepted_rows = collect_sorted_rows(
        first_load_df.filter("outcome = 'accepted'").select("src_ord")
    )
    assert (
        jobs.constrained_load(spark, awkward_dir, tmp_path)
        .filter("outcome = 'accepted'")
        .isEmpty()
    )
    assert (
        collect_sorted_rows(Store(spark, tmp_path).read("customers").select("src_ord"))
        == accepted_rows
    )


def test_split_script_ignores_semicolons_in_quotes_and_comments():
    first = "-- name: first\nSELECT ';', 'it\\'s' /* ; */"
    second = "SELECT `a;b`"
    assert split_script(f"-- only a comment; really\n;\n{first};\n{second}") == {
        "first": first,
        "statement_2": second,
    }


def test_run_script_reports_failed_statements_and_continues(store):
    result = run_script(
        store.snapshot(),
        """
        CREATE OR REPLACE TEMPORARY VIEW sales AS SELECT * FROM fact_transactions WHERE transaction_code = 'sell';
        SELEC 1;
        SELECT raise_error('at run time') IS NULL AS failed FROM dim_symbol;
        SELECT count(*) FROM sales;
        SELECT 'a' AS twice, 2 AS twice, NULL AS nothing
        """,
    )
    assert sorted(result.failures) == ["statement_2", "statement_3"]
    assert collect_sorted_rows(result.cells()) == [
        ("statement_4", 1, "count(1)", None, 1, None),
        ("statement_5", 1, "nothing", None, None, None),
        ("statement_5", 1, "twice", "a", None, None),
        ("statement_5", 1, "twice", None, 2, None),
    ]


def test_queries_reflect_only_preceding_commands_even_with_duplicate_names(
    spark, store, tmp_path
):
    spark.range(0).write.parquet(str(tmp_path / "notes"))
    insert_and_count_sql = (
        "INSERT INTO notes VALUES (1);\n-- name: counted\nSELECT count(*) FROM notes;"
    )
    create_view_sql = f"CREATE OR REPLACE TEMPORARY VIEW notes USING parquet OPTIONS (path '{tmp_path}/notes');"
    results = run_script(
        store.snapshot(), create_view_sql + insert_and_count_sql + insert_and_count_sql
    ).answers
    assert {name: collect_sorted_rows(df) for name, df in results.items()} == {
        "counted": [(1,)],
        "counted_5": [(2,)],
    }


def test_query_result_preserves_sort_order_across_files(
    store, session_conf, cluster_plans
):
    session_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result = run_script(
        store.snapshot(),
        "SELECT id, NULL AS place FROM range(20000) ORDER BY id % 7 DESC, id",
    )
    expected_ids = sorted(range(20000), key=lambda n: (-(n % 7), n))
    assert len(result.outcomes["statement_1"].stored.inputFiles()) > 1
    assert [row.id for row in result.answers["statement_1"].collect()] == expected_ids
    assert [row.line for row in sorted(result.log().collect())] == [
        "id | place",
        *(f"{n} | NULL" for n in expected_ids),
    ]


def test_skipped_document_counts_match_audit_from_single_step_jobs(
    spark, awkward_dir, tmp_path
):
    for job in (jobs.dim_customers, jobs.dim_accounts, jobs.dim_customers):
        job(spark, awkward_dir, tmp_path)
    audit_df = (
        Store(spark, tmp_path)
        .read("load_audit")
        .filter("outcome != 'loaded'")
        .drop("table_name")
    )
    skipped_df = (
        get_all_jobs()["rejected_documents"](spark, awkward_dir)
        .filter("skipped")
        .groupBy("reason")
        .count()
    )
    assert (
        collect_sorted_rows(skipped_df)
        == collect_sorted_rows(audit_df)
        == [("duplicate", 31), ("missing_identity", 4), ("no_owner", 2)]
    )


@pytest.fixture(scope="module")
def awkward_warehouse(spark, awkward_dir, tmp_path_factory) -> str:
    location = str(tmp_path_factory.mktemp("stored"))
    jobs.build_warehouse(spark, awkward_dir, location)
    return location


@pytest.mark.parametrize(
    "name",
    [
        *[
            "limit_stats",
            "multi_account_customers",
            "month_activity",
            "widest_range_account",
            "product_mix_accounts",
        ],
        *[
            "top_seller",
            "top_average_buyer",
            "buy_sell_average",
            "tier_benefits",
            "buyers_by_age_band",
        ],
        *[
            "customer_summary",
            "limit_breaches",
            "daily_symbol_prices",
            "average_cost_basis",
        ],
    ],
)
def test_stored_warehouse_results_match_raw_table_results(
    spark, awkward_dir, awkward_warehouse, name
):
    assert_same_table(
        get_all_jobs()[name](spark, awkward_warehouse),
        run_reference_query(name, awkward_dir),
    )
