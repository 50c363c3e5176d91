"""Cost basis tests on synthetic trade histories short enough to verify by hand."""

import random
from fractions import Fraction
from itertools import accumulate

import pytest

from starmart import settings
from starmart.analytics import holdings, jobs
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import account, bucket, customer, make_trade, write_tables


def write_trade_history(directory, *trade_specs: tuple[str, float, float]) -> str:
    trades = [
        make_trade(code, str(amount), str(price)) for code, amount, price in trade_specs
    ]
    owner = customer("kit", "Kit", [1])
    return write_tables(
        directory,
        customer_docs=[owner],
        account_docs=[account(1)],
        transaction_docs=[bucket(1, *trades)],
    )


def test_fifo_matches_oldest_lots_even_if_bought_after_sale(spark, tmp_path):
    data_dir = write_trade_history(
        tmp_path,
        ("sell", 4, 9),
        ("buy", 10, 1),
        ("buy", 5, 2),
        ("sell", 12.5, 3),
        ("sell", 1, 3),
    )
    sales_df = jobs.fifo_realized_gains(spark, data_dir).select(
        "txn_pos", "matched_amount", "proceeds", "cost"
    )
    assert collect_sorted_rows(sales_df) == [
        (0, 4, 36, 4),
        (3, 11, 33, 16),
        (4, 0, 0, 0),
    ]


def test_closing_position_resets_average_cost(spark, tmp_path):
    data_dir = write_trade_history(
        tmp_path,
        ("buy", 5, 100),
        ("sell", 8, 1),
        ("buy", 10, 2),
        ("sell", 6, 1),
        ("buy", 4, 5),
    )
    assert_same_rows(
        collect_sorted_rows(jobs.average_cost_basis(spark, data_dir)),
        [(1, "amzn", 8.0, 3.5, 3.0)],
    )


def test_offsetting_fractional_trades_leave_zero_position(spark, tmp_path):
    data_dir = write_trade_history(
        tmp_path, ("buy", 0.1, 5), ("buy", 0.2, 5), ("sell", 0.3, 5)
    )
    assert collect_sorted_rows(jobs.average_cost_basis(spark, data_dir)) == [
        (1, "amzn", 0.0, None, 0.0)
    ]


def trade_by_trade(changes: list[float]) -> tuple[tuple, list[tuple]]:
    """Compute the final position and each sale's FIFO matches with exact fractions. A trade's price is its index + 1."""
    trades = [
        (Fraction(repr(change)), index + 1) for index, change in enumerate(changes)
    ]
    position = average_cost = uncovered = Fraction(0)
    for change, price in trades:
        if change > 0:
            average_cost = (position * average_cost + change * price) / (
                position + change
            )
        uncovered = uncovered + max(-change - position, 0)
        position = max(position + change, 0)

    def get_lot_intervals(sign: int) -> list[tuple]:
        lots = [(abs(change), price) for change, price in trades if sign * change > 0]
        return [
            (end - size, end, price)
            for (size, price), end in zip(lots, accumulate(size for size, _ in lots))
        ]

    sales = []
    for start, end, price in get_lot_intervals(-1):
        overlaps = [
            (max(min(end, buy_end) - max(start, buy_start), 0), buy_price)
            for buy_start, buy_end, buy_price in get_lot_intervals(1)
        ]
        sales.append(
            (
                price - 1,
                float(sum(size for size, _ in overlaps)),
                float(sum(size * buy_price for size, buy_price in overlaps)),
            )
        )
    return (
        float(position),
        float(average_cost) if position else None,
        float(uncovered),
    ), sales


@pytest.mark.parametrize("slice_rows", ["5", "50000"])
def test_mixed_magnitude_trades_match_exact_reference(spark, session_conf, slice_rows):
    session_conf(settings.MIN_SLICE_ROWS, slice_rows)
    rng = random.Random(3)
    sizes = [1e40, 1e18, 1e15, 5.0, 0.1, 0.2, 0.3, 1e-20]
    histories = [
        [1e15, -1e15, 5.0],
        [-1e12, 0.001],
        [1e18, -1e18, 10.0, -5.0, -5.0],
        [1e40, 1e-20, -1e40],
    ]
    histories.append([rng.choice([1, -1]) * rng.choice(sizes) for _ in range(120)])
    rows = [
        (
            account_id,
            "kiwi",
            0,
            account_id,
            index,
            "buy" if change > 0 else "sell",
            abs(change),
            index + 1.0,
        )
        for account_id, changes in enumerate(histories)
        for index, change in enumerate(changes)
    ]
    columns = [
        "account_id",
        "symbol",
        "transaction_date",
        "src_ord",
        "txn_pos",
        "transaction_code",
        "amount",
        "price",
    ]
    trades_df = spark.createDataFrame(rows, columns)
    expected = list(map(trade_by_trade, histories))

    def approx_row(row: tuple) -> tuple:
        return tuple(value and pytest.approx(value, rel=1e-12, abs=0) for value in row)

    positions = holdings.average_cost_basis(trades_df).drop("symbol").collect()
    assert sorted(map(tuple, positions)) == [
        approx_row((account_id, *position))
        for account_id, (position, _) in enumerate(expected)
    ]
    sale_rows = (
        holdings.fifo_realized_gains(trades_df)
        .select("account_id", "txn_pos", "matched_amount", "cost")
        .collect()
    )
    assert sorted(map(tuple, sale_rows)) == [
        approx_row((n, *sale))
        for n, (_, sales) in enumerate(expected)
        for sale in sales
    ]
