"""Risk checks for dormant accounts, limit breaches and outlier trades."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    datediff,
    floor,
    lit,
    to_date,
    when,
    zeroifnull,
)

from starmart.functions.dates import REPORT_DATE
from starmart.functions.totals import max_of
from starmart.functions.trades import SOURCE_ORDER, counts_toward_limit
from starmart.operators.joins import lookup, estimate_row_bytes
from starmart.operators.ordered import WindowFrame, prepare_ordered_groups, running_sum
from starmart.plans.customers import CUSTOMER_KEY
from starmart.plans.mart import Mart
from starmart.sources.scratch import materialize


def dormant_accounts(
    mart: Mart, as_of: date = REPORT_DATE, max_idle_days: int = 365
) -> DataFrame:
    """Return customer-owned accounts that, on ``as_of``, had been idle for over ``max_idle_days`` or never traded."""
    trade_day = to_date("transaction_date")
    last_trades = mart.totals(
        "account_id", where=trade_day <= as_of, last_trade_day=max_of(trade_day)
    )
    idle_days = datediff(lit(as_of), "last_trade_day").alias("idle_days")
    accounts = mart.named_accounts.join(last_trades, "account_id", "left")
    dormant = accounts.filter(idle_days.isNull() | (idle_days > max_idle_days))
    return dormant.select("account_id", CUSTOMER_KEY, "last_trade_day", idle_days)


def limit_breaches(mart: Mart) -> DataFrame:
    """Return the days on which an account's purchases exceeded its limit. Sales do not offset purchases."""
    grouped = mart.trades.filter(counts_toward_limit()).groupBy(
        "account_id", to_date("transaction_date").alias("trade_day")
    )
    daily_spend = grouped.agg(
        count("*").alias("buy_count"), F.sum("total").alias("buy_total")
    )
    breaches = daily_spend.join(mart.named_accounts, "account_id").filter(
        col("buy_total") > col("limit_budget")
    )
    return breaches.select(
        "account_id",
        "trade_day",
        CUSTOMER_KEY,
        "buy_count",
        "buy_total",
        "limit_budget",
    )


def unusual_amounts(
    trades: DataFrame, min_trades: int = 20, fence: float = 3.0
) -> DataFrame:
    """Return outlier trades whose amount exceeds ``Q3 + fence * IQR`` for their account.

    The quartiles are exact. They are computed from ranks because ``percentile`` holds a group's values in memory.
    """
    amounts = materialize(
        trades.select(*SOURCE_ORDER, "account_id", "amount"), "amounts"
    )
    ranked = prepare_ordered_groups(
        amounts, ["account_id"], ["amount", *SOURCE_ORDER], stored=True
    ).running(
        below=running_sum(lit(1), WindowFrame.BEFORE),
        above=running_sum(lit(1), WindowFrame.AFTER),
    )
    rank = zeroifnull("below")
    max_rank = rank + zeroifnull("above")

    def interpolate_quantile(fraction: float) -> Column:
        target_rank = fraction * max_rank
        low, high = (
            F.max(when(rank == round_fn(target_rank), col("amount")))
            for round_fn in (floor, ceil)
        )
        return low + F.max(target_rank - floor(target_rank)) * (high - low)

    by_account = ranked.rows.filter(max_rank + 1 >= min_trades).groupBy("account_id")
    quartiles = by_account.agg(
        interpolate_quantile(0.25).alias("lower_quartile"),
        interpolate_quantile(0.75).alias("upper_quartile"),
    )
    max_table_bytes = amounts.count() // max(min_trades, 1) * estimate_row_bytes(3)
    with_quartiles = lookup(
        amounts,
        quartiles,
        ["account_id"],
        spread_by=SOURCE_ORDER,
        table_bytes=max_table_bytes,
    )

    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    return with_quartiles.filter(col("amount") > q3 + fence * (q3 - q1)).select(
        *amounts.columns, q1, q3
    )
