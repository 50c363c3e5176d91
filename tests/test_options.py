"""Test that each job's options are equivalent to replacing the corresponding literals in its reference query."""

from datetime import date

import pytest

from starmart.catalog import get_all_jobs
from tests.compare import assert_same_table, run_reference_query

CASES = [
    ("multi_account_customers", {"more_than": 3}, {"held > 1": "held > 3"}),
    (
        "month_activity",
        {"month": 1},
        {"(transaction_date) = 6": "(transaction_date) = 1"},
    ),
    ("widest_range_account", {"top": 7}, {"LIMIT 1": "LIMIT 7"}),
    (
        "product_mix_accounts",
        {"products": 2, "including": "Öl"},
        {") = 3": ") = 2", "'Commodity'": "'Öl'"},
    ),
    (
        "top_seller",
        {"code": "dividend", "top": 6},
        {"= 'sell'": "= 'dividend'", "LIMIT 1": "LIMIT 6"},
    ),
    (
        "top_average_buyer",
        {"min_buys": 2, "max_buys": 5, "top": 3},
        {"10 AND 20": "2 AND 5", "LIMIT 1": "LIMIT 3"},
    ),
    ("tier_benefits", {"tier": "Jade"}, {"'Gold'": "'Jade'"}),
    (
        "buyers_by_age_band",
        {"symbol": "kiwi", "as_of": date(2025, 5, 15)},
        {"'amzn'": "'kiwi'", "'05-16'": "'05-15'"},
    ),
    ("raw_tier_benefits", {"tier": "Jade"}, {"'Gold'": "'Jade'"}),
    ("total_mismatches", {"tolerance": 30}, {"> 0.01": "> 30"}),
    (
        "similar_customers",
        {"max_distance": 3},
        {"name_distance <= 2": "name_distance <= 3"},
    ),
    ("top_traders_per_symbol", {"top": 2}, {"place <= 5": "place <= 2"}),
    (
        "heavy_accounts",
        {"min_share": 0.04},
        {"estimated_transactions * 1000": "estimated_transactions * 25"},
    ),
    (
        "frequent_product_sets",
        {"min_support": 0.05},
        {"count(*) * 100": "count(*) * 20"},
    ),
    ("portfolio_value", {"as_of": date(2021, 5, 16)}, {"2025-05-16": "2021-05-16"}),
    ("dormant_accounts", {"max_idle_days": 15}, {"idle_days > 365": "idle_days > 15"}),
    (
        "unusual_amounts",
        {"min_trades": 4, "fence": 0.5},
        {">= 20": ">= 4", "+ 3 *": "+ 0.5 *"},
    ),
    ("stream_hourly_volume", {"tolerance_hours": 1}, {"24 HOURS": "1 HOURS"}),
    ("stream_trading_sessions", {"gap_minutes": 70}, {"30 MINUTES": "70 MINUTES"}),
]


@pytest.mark.parametrize(
    ("name", "options", "edits"), CASES, ids=[case[0] for case in CASES]
)
def test_job_with_options_matches_reference_query(
    spark, awkward_dir, name, options, edits
):
    expected = run_reference_query(name, awkward_dir, edits)
    assert expected.num_rows > 0
    assert_same_table(get_all_jobs()[name](spark, awkward_dir, **options), expected)
