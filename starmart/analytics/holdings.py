"""Positions, market value and cost basis.

These calculations use running aggregates instead of sequential trade-by-trade simulation, so a pooled account's
history can be split into slices and processed in parallel. Share counts use exact arithmetic because a holding
is a difference of lifetime totals.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    least,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from starmart.functions.dates import REPORT_DATE
from starmart.functions.exact import ExactAmounts
from starmart.functions.trades import (
    BUY,
    SOURCE_ORDER,
    TIME_ORDER,
    has_code,
    is_priced_trade,
    is_buy_or_sell,
    signed_amount,
)
from starmart.operators.joins import lookup
from starmart.operators.ordered import (
    OrderedGroups,
    WindowFrame,
    prepare_ordered_groups,
    running_max,
    running_min,
    running_product,
    running_sum,
)
from starmart.plans.mart import Mart
from starmart.sources.scratch import materialize

HOLDING_KEY = ("account_id", "symbol")


def running_positions(trades: DataFrame) -> DataFrame:
    """Return the running position per account and symbol after each trade, accumulated in trade-time order."""
    deltas = trades.filter(is_buy_or_sell()).select(
        *SOURCE_ORDER,
        *HOLDING_KEY,
        "transaction_date",
        signed_amount().alias("signed_amount"),
    )
    return (
        prepare_ordered_groups(deltas, HOLDING_KEY, TIME_ORDER)
        .running(position_after=running_sum("signed_amount"))
        .rows
    )


def portfolio_value(mart: Mart, as_of: date = REPORT_DATE) -> DataFrame:
    """Return each customer's net holding per symbol at the end of ``as_of``, valued at the last traded price."""
    trades = mart.customer_trades.filter(
        is_buy_or_sell() & (to_date("transaction_date") <= as_of)
    )
    quote = when(F.col("price") > 0, struct(*TIME_ORDER, "price"))
    aggs = F.sum(signed_amount()).alias("net_amount"), F.max(quote).alias("quote")
    holdings = materialize(
        trades.groupBy("customer_id", "symbol").agg(*aggs), "holdings"
    )

    latest_quote = F.max("quote")
    prices = holdings.groupBy("symbol").agg(
        latest_quote["price"].alias("last_price"),
        latest_quote["transaction_date"].alias("priced_at"),
    )
    priced_holdings = lookup(
        holdings.drop("quote"), prices, ["symbol"], spread_by=["customer_id"]
    )
    return mart.named(
        priced_holdings.withColumn(
            "market_value", F.col("net_amount") * F.col("last_price")
        )
    )


def fifo_realized_gains(trades: DataFrame) -> DataFrame:
    """Compute the proceeds and FIFO cost of each sale, matching the nth share sold to the nth share bought.

    Each lot covers an interval of the holding's cumulative shares bought or sold. In a sweep ordered by interval
    start, a new lot can only overlap the most recently started lot on the opposite side. This finds every matching
    pair once, with one row per trade and without joining buys to sells.
    """
    is_buy = F.col("is_buy")
    size = F.col("size")
    start = F.col("start")
    lots, exact = _group_priced_trades(trades)
    lots = _add_running_totals(
        lots, exact, bought=when(is_buy, 1), sold=when(~is_buy, 1)
    )
    intervals = lots.with_columns(
        end=when(is_buy, F.col("bought")).otherwise(F.col("sold"))
    )
    intervals = intervals.with_columns(start=exact.minus(F.col("end"), size))

    lot = struct("start", "end", *SOURCE_ORDER, "amount", "price")
    sweep = intervals.reordered(["start", "is_buy"]).running(
        buy=running_max(when(is_buy, lot)), sale=running_max(when(~is_buy, lot))
    )

    def count_matched_shares(from_offset: Column) -> Column:
        overlap_end = least(coalesce("buy.end", exact.zero), "sale.end")
        return when(
            overlap_end > start, exact.to_double(exact.minus(overlap_end, from_offset))
        ).otherwise(0.0)

    matches = sweep.rows.filter(F.col("sale").isNotNull()).select(
        *HOLDING_KEY,
        "sale.*",
        count_matched_shares(F.col("sale.start")).alias("matched_so_far"),
        (count_matched_shares(start) * zeroifnull("buy.price")).alias("cost"),
    )
    return matches.groupBy(
        *SOURCE_ORDER, *HOLDING_KEY, F.col("amount").alias("sold_amount")
    ).agg(
        F.max("matched_so_far").alias("matched_amount"),
        (F.max("matched_so_far") * F.max("price")).alias("proceeds"),
        F.sum("cost").alias("cost"),
    )


def average_cost_basis(trades: DataFrame) -> DataFrame:
    """Compute each holding's final share count and moving-average cost, flooring the position at zero on each sale.

    The position is the running net total minus its running minimum (capped at zero), whose magnitude is the
    uncovered amount sold. Each buy contributes a fraction of the resulting position and scales the weights of earlier
    buys by the remainder, so the final average weights each price by its own fraction times all later dilution factors.
    """
    is_buy, held = F.col("is_buy"), F.col("held")
    history, exact = _group_priced_trades(trades)
    history = _add_running_totals(history, exact, net=when(is_buy, 1).otherwise(-1))
    history = history.running(dip=running_min(least("net", exact.zero)))
    history = history.with_columns(shares=exact.minus(F.col("net"), F.col("dip")))
    history = history.with_columns(held=exact.to_double(F.col("shares")))

    prior_weight = when(
        is_buy, exact.to_double(exact.minus(F.col("shares"), F.col("size"))) / held
    ).otherwise(1.0)
    history = history.running(dilution=running_product(prior_weight, WindowFrame.AFTER))

    final_position = F.max(when(F.col("dilution").isNull(), held))
    average_cost = F.sum(
        when(
            is_buy,
            F.col("amount") / held * coalesce("dilution", lit(1.0)) * F.col("price"),
        )
    )
    return history.rows.groupBy(*HOLDING_KEY).agg(
        final_position.alias("held_amount"),
        when(final_position > 0, average_cost).alias("average_cost"),
        exact.to_double(exact.minus(exact.zero, F.min("dip"))).alias(
            "uncovered_amount"
        ),
    )


def _group_priced_trades(trades: DataFrame) -> tuple[OrderedGroups, ExactAmounts]:
    """Group priced trades by holding in time order, adding the amount as a fixed-point ``size`` column.

    Return the groups and the fixed-point format.
    """
    lots = trades.filter(is_priced_trade()).select(
        *HOLDING_KEY, *TIME_ORDER, "amount", "price", has_code(BUY).alias("is_buy")
    )
    lots = materialize(lots, "lots")
    exact = ExactAmounts.fitting(lots, "amount")
    return (
        prepare_ordered_groups(lots, HOLDING_KEY, TIME_ORDER, stored=True).with_columns(
            size=exact.of(F.col("amount"))
        ),
        exact,
    )


def _add_running_totals(
    lots: OrderedGroups, exact: ExactAmounts, **signs: Column
) -> OrderedGroups:
    """Add a column per keyword with the exact running total of ``size * sign``, skipping rows whose sign is null."""
    limb_cols = {
        name: [f"{name}_{limb}" for limb in range(exact.limbs)] for name in signs
    }
    limb_sums = {
        col: running_sum(F.col("size")[limb] * signs[name])
        for name in signs
        for limb, col in enumerate(limb_cols[name])
    }
    totals = {
        name: exact.carried([zeroifnull(col) for col in limb_cols[name]])
        for name in signs
    }
    return lots.running(**limb_sums).with_columns(**totals)
