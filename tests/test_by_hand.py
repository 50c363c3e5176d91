"""Check every analytics and data quality job against hand-computed results for a small synthetic brokerage."""

from datetime import date, datetime

import pytest

from starmart.catalog import get_package_jobs
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import (
    account,
    bucket,
    customer,
    entry,
    iso,
    make_message,
    make_trade,
    write_tables,
)

JOBS = get_package_jobs("analytics") | get_package_jobs("quality")

ANN = "a_b_c"
BO = "bo_Cy"
BORN = iso("1980-01-01")
MORNING = datetime(2023, 6, 1, 9)
AFTERNOON = datetime(2023, 6, 1, 15)
LATER = datetime(2023, 6, 11)
SOLD = datetime(2025, 1, 10)

OPTIONS = {
    "similar_portfolios": {"min_symbols": 1},
    "account_statements": {"as_of": date(2023, 7, 1)},
}

EXPECTED_ROWS = {
    "monthly_activity": [(1, 1, 1, 5.0, 0.2), (6, 4, 2, 15.0, 0.8)],
    "trading_rollup": [
        (0, None, None, None, 5, 2, 65.0, 13.0, 331.0),
        (1, "kiwi", None, None, 5, 2, 65.0, 13.0, 331.0),
        (2, "kiwi", "buy", None, 4, 2, 60.0, 15.0, 300.0),
        (2, "kiwi", "sell", None, 1, 1, 5.0, 5.0, 31.0),
        (3, "kiwi", "buy", 2023, 4, 2, 60.0, 15.0, 300.0),
        (3, "kiwi", "sell", 2025, 1, 1, 5.0, 5.0, 31.0),
    ],
    "top_traders_per_symbol": [
        ("kiwi", "buy", 1, ANN, 2, 20.0),
        ("kiwi", "buy", 2, BO, 2, 40.0),
        ("kiwi", "sell", 1, ANN, 1, 5.0),
    ],
    "daily_symbol_prices": [
        ("kiwi", MORNING.date(), 2.0, 4.0, 2.0, 4.0, 2, 20.0, 3.0, 3.0),
        ("kiwi", LATER.date(), 6.0, 6.0, 6.0, 6.0, 2, 40.0, 6.0, 5.0),
        ("kiwi", SOLD.date(), 6.0, 6.0, 6.0, 6.0, 1, 5.0, 6.0, 6.0),
    ],
    "approx_distinct_traders": [("kiwi", 2023, 4, 2, 2), ("kiwi", 2025, 1, 1, 2)],
    "approx_amount_quantiles": [
        ("kiwi", "buy", 4, 10.0, 20.0, 20.0),
        ("kiwi", "sell", 1, 5.0, 5.0, 5.0),
    ],
    "heavy_accounts": [(1, 3, 6), (2, 2, 6), (4, 1, 6)],
    "customer_summary": [
        (ANN, "Gold", 1, 50.0, 3, 2, 1, 60.0, 31.0, 1, MORNING, SOLD),
        (BO, None, 2, 2000.0, 2, 2, 0, 240.0, 0.0, 1, LATER, LATER),
    ],
    "tier_activity": [("Gold", 1, 0, 0.0, 1, 3, 25 / 3), (None, 1, 1, 1.0, 1, 2, 20.0)],
    "buyers_by_symbol_and_age": [("kiwi", "[40-49]", 2, 2, 1.0)],
    "cohort_retention": [(2023, 0, 2, 2, 1.0), (2023, 2, 1, 2, 0.5)],
    "similar_portfolios": [(ANN, BO, 1, 1.0), (BO, ANN, 1, 1.0)],
    "frequent_product_sets": [
        ('["Bond"]', 1, 2, 2 / 3, 1.0),
        ('["Fund"]', 1, 1, 1 / 3, 1.0),
        ('["bond"]', 1, 1, 1 / 3, 1.0),
        ('["Bond","Fund"]', 2, 1, 1 / 3, 1.5),
    ],
    "running_positions": [
        (10, 0, 1, "kiwi", MORNING, 10.0, 10.0),
        (10, 1, 1, "kiwi", AFTERNOON, 10.0, 20.0),
        (10, 2, 1, "kiwi", SOLD, -5.0, 15.0),
        (20, 0, 2, "kiwi", LATER, 20.0, 20.0),
        (30, 0, 2, "kiwi", LATER, 20.0, 40.0),
    ],
    "portfolio_value": [
        (ANN, "kiwi", 15.0, 6.0, SOLD, 90.0),
        (BO, "kiwi", 40.0, 6.0, SOLD, 240.0),
    ],
    "account_statements": [
        (1, date(2023, 4, 1), 2, 60.0, 0.0, 120.0, 0.0),
        (1, date(2023, 7, 1), 0, 0.0, 0.0, 120.0, 0.0),
        (2, date(2023, 4, 1), 2, 240.0, 0.0, 240.0, 0.0),
        (2, date(2023, 7, 1), 0, 0.0, 0.0, 240.0, 0.0),
    ],
    "fifo_realized_gains": [(10, 2, 1, "kiwi", 5.0, 5.0, 30.0, 10.0)],
    "average_cost_basis": [(1, "kiwi", 15.0, 3.0, 0.0), (2, "kiwi", 40.0, 6.0, 0.0)],
    "dormant_accounts": [(2, BO, LATER.date(), 705), (3, BO, None, None)],
    "limit_breaches": [(1, MORNING.date(), ANN, 2, 60.0, 50.0)],
    "fk_violations": [
        ("stored", "account_customer", 3, 0),
        *[
            ("stored", f"fact_{parent}", 5, 0)
            for parent in ("date", "customer", "account", "type", "symbol")
        ],
        *[("incoming", f"fact_{parent}", 2, 0) for parent in ("customer", "type")],
        *[
            ("incoming", f"fact_{parent}", 2, 1)
            for parent in ("date", "account", "symbol")
        ],
    ],
    "load_audit": [
        *[
            ("dim_customers", *outcome)
            for outcome in (("missing_identity", 1), ("duplicate", 1), ("loaded", 2))
        ],
        *[("dim_accounts", *outcome) for outcome in (("no_owner", 1), ("loaded", 3))],
        *[("dim_dates", *outcome) for outcome in (("bad_date", 0), ("loaded", 4))],
        *[
            ("fact_transactions", *outcome)
            for outcome in (("no_account", 1), ("loaded", 5))
        ],
        *[
            ("fact_transactions", reason, 0)
            for reason in ("bad_date", "bad_measure", "no_owner", "no_code")
        ],
    ],
    "rejected_transactions": [
        (40, 0, 4, "no_account", iso("2021-06-01"), "10", "2", "20", "buy", "KIWI")
    ],
    "rejected_documents": [
        ("customers", 20, "duplicate", True, "a", "b_c", BORN, None, 10),
        ("customers", 40, "missing_identity", True, "", "Nobody", BORN, None, None),
        ("accounts", 40, "no_owner", True, None, None, None, 5, None),
    ],
    "control_totals": [(1, 1, 3, 3, 3, 0), (2, 2, 4, 2, 2, 1), (4, 1, 1, 1, 0, 0)],
    "profile_vs_warehouse": [
        ("transactions", 8, 5, False),
        ("accounts", 4, 3, False),
        ("multi_account_customers", 2, 1, False),
        ("gold_benefits", 1, 1, True),
        ("codes", 2, 2, True),
        ("symbols", 2, 2, True),
    ],
    "account_link_faults": [(2, 2, 1, 2, BO), (4, 1, 0, 1, BO), (5, 0, 1, 0, None)],
    "natural_key_collisions": [
        ("a_b", "c", ANN, 1, 10, True),
        ("a", "b_c", ANN, 1, 20, False),
    ],
    "similar_customers": [(ANN, BO, date(1980, 1, 1), 1, False)],
    "linked_customer_groups": [(ANN, ANN, 2), (BO, ANN, 2)],
    "repeated_transactions": [(20, 0, 2, LATER, "buy", "kiwi", 20.0, 2)],
    "total_mismatches": [(10, 2, 1, 5.0, 6.0, 31.0, 30.0)],
    "repeated_buckets": [(20, 2, 2, 1)],
    "label_variants": [
        ("symbol", "KIWI", 1, "kiwi", 5),
        ("product", "bond", 1, "Bond", 2),
    ],
    "feed_timeliness": [(date(2025, 5, 20), 2, 1, 0, 1, 0)],
    "unusual_amounts": [],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    duplicate_trade = make_trade("buy", "20", "6", "120", "kiwi", LATER)
    late_message = make_message(
        1, 1, "2025-01-10", received="2025-05-20", symbol="kiwi"
    )
    return write_tables(
        tmp_path_factory.mktemp("small"),
        customer_docs=[
            customer("a_b", "c", [1, 2], [entry("Gold", ["lounge"])]),
            customer("a", "b_c"),
            customer("bo", "Cy", [2, 3, 4]),
            customer("", "Nobody", [5]),
        ],
        account_docs=[
            account(1, "50", ["Bond", "Fund"]),
            account(2, products=["Bond"]),
            account(3, products=["bond"]),
            account(5, products=[]),
        ],
        transaction_docs=[
            bucket(
                1,
                make_trade("buy", "10", "2", "20", "kiwi", MORNING),
                make_trade("buy", "10", "4", "40", "kiwi", AFTERNOON),
                make_trade("sell", "5", "6", "31", "kiwi", SOLD),
            ),
            bucket(2, duplicate_trade),
            bucket(2, duplicate_trade, transaction_count=3),
            bucket(4, make_trade(symbol="KIWI")),
        ],
        trade_feed=[
            late_message,
            late_message,
            make_message(2, 4, "2025-05-20", symbol="plum"),
        ],
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_hand_computed_result(spark, data_dir, name):
    assert_same_rows(
        collect_sorted_rows(JOBS[name](spark, data_dir, **OPTIONS.get(name, {}))),
        EXPECTED_ROWS[name],
    )


def test_flags_amounts_more_than_three_iqrs_above_upper_quartile(spark, tmp_path):
    trades = [make_trade(amount=str(amount)) for amount in [*range(1, 20), 46, 47]]
    owner = customer("kit", "Kit", [1])
    input_dir = write_tables(
        tmp_path,
        customer_docs=[owner],
        account_docs=[account(1)],
        transaction_docs=[bucket(1, *trades)],
    )
    assert collect_sorted_rows(JOBS["unusual_amounts"](spark, input_dir)) == [
        (10, 20, 1, 47.0, 6.0, 16.0)
    ]


def test_reports_invalid_birthdates_but_not_missing_ones(spark, tmp_path):
    missing = [None, "", "null", " false", "0.0", '""', "[ ]", "{}"]
    invalid = [" ", "1", "true", '{"$date": 5}']
    customers = [
        customer(f"u{n}", "Made Up", birthdate_json=text)
        for n, text in enumerate(missing + invalid)
    ]
    rejected_df = JOBS["rejected_documents"](
        spark, write_tables(tmp_path, customer_docs=customers)
    )
    assert collect_sorted_rows(rejected_df.select("birthdate_json", "skipped")) == [
        (text, False) for text in invalid
    ]
