"""Quarterly account statements: purchases, sales and the closing value of holdings."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lead,
    lit,
    make_date,
    sequence,
    struct,
    to_date,
    when,
    year,
)

from starmart import settings
from starmart.functions.dates import REPORT_DATE
from starmart.functions.scalars import sum_or_zero
from starmart.functions.trades import (
    BUY,
    SELL,
    TIME_ORDER,
    has_code,
    is_priced_trade,
    signed_amount,
)
from starmart.operators.joins import lookup, measure_bytes
from starmart.sources.scratch import materialize

_ACTIVITY_COLUMNS = ("trade_count", "bought_value", "sold_value")


def account_statements(trades: DataFrame, as_of: date = REPORT_DATE) -> DataFrame:
    """Return one row per account and quarter, from the account's first priced trade through ``as_of``.

    Holdings are valued at the symbol's last traded price across all accounts. Trades are pre-aggregated to one row per
    holding and quarter, so window partitions stay small regardless of account or symbol skew. Forward-filling across
    quarters multiplies these rows, so the task count is based on the estimated output size.
    """
    trade_value = col("amount") * col("price")
    priced_trades = trades.filter(
        is_priced_trade() & (to_date("transaction_date") <= as_of)
    )
    quarterly = priced_trades.groupBy(
        "account_id",
        "symbol",
        _quarter_index(col("transaction_date")).alias("traded_in"),
    ).agg(
        count("*").alias("trade_count"),
        F.sum(when(has_code(BUY), trade_value)).alias("bought_value"),
        F.sum(when(has_code(SELL), trade_value)).alias("sold_value"),
        F.sum(signed_amount()).alias("change"),
        F.max(struct(*TIME_ORDER, "price")).alias("quote"),
    )
    quarterly = materialize(quarterly, "quarters")
    end_quarter = _quarter_index(lit(as_of)) + 1

    def get_fill_quarters(window: WindowSpec) -> Column:
        next_trade_quarter = coalesce(lead("traded_in").over(window), end_quarter)
        return sequence("traded_in", next_trade_quarter - 1)

    closing_prices = quarterly.groupBy("symbol", "traded_in").agg(
        F.max("quote")["price"].alias("price")
    )
    quotes = closing_prices.withColumn(
        "quarters", get_fill_quarters(Window.partitionBy("symbol").orderBy("traded_in"))
    )
    prices = materialize(
        quotes.select("symbol", explode("quarters").alias("quarter"), "price"), "prices"
    )

    row_estimates = quarterly.groupBy("account_id").agg(
        (count("*") + end_quarter - F.min("traded_in")).alias("rows")
    )
    num_tasks = settings.estimate_task_count(
        trades.sparkSession, row_estimates.agg(sum_or_zero("rows")).first()[0]
    )
    # An account has at most one position row per price row, so if the price table fits in a task, so does any account.
    price_bytes = measure_bytes(prices)
    partition_by_account = price_bytes <= settings.broadcast_bytes(trades.sparkSession)
    partitioned = quarterly.repartition(
        num_tasks,
        *(["account_id"] if partition_by_account else ["account_id", "symbol"]),
    )

    holding_window = Window.partitionBy("account_id", "symbol").orderBy("traded_in")
    positions = partitioned.withColumns(
        {
            "shares": F.sum("change").over(holding_window),
            "quarters": get_fill_quarters(holding_window),
        }
    )
    positions = positions.select(
        "account_id",
        "symbol",
        "traded_in",
        *_ACTIVITY_COLUMNS,
        "shares",
        explode("quarters").alias("quarter"),
    )
    valuations = lookup(
        positions,
        prices,
        ["symbol", "quarter"],
        spread_by=["account_id"],
        table_bytes=price_bytes,
    )
    quarter = col("quarter")
    market_value = col("worth")
    activity_cols = [
        when(quarter == col("traded_in"), col(name)).alias(name)
        for name in _ACTIVITY_COLUMNS
    ]
    valuations = valuations.select(
        "account_id",
        "quarter",
        *activity_cols,
        (col("shares") * col("price")).alias("worth"),
    )
    if not partition_by_account:
        valuations = valuations.repartition(num_tasks, "account_id", "quarter")

    quarter_start = make_date(floor(quarter / 4), quarter % 4 * 3 + 1, lit(1)).alias(
        "quarter_start"
    )
    totals = valuations.groupBy("account_id", "quarter").agg(
        *(sum_or_zero(name).alias(name) for name in _ACTIVITY_COLUMNS),
        sum_or_zero(when(market_value > 0, market_value)).alias("long_value"),
        sum_or_zero(when(market_value < 0, -market_value)).alias("short_value"),
    )
    return totals.select(
        "account_id", quarter_start, *_ACTIVITY_COLUMNS, "long_value", "short_value"
    )


def _quarter_index(timestamp: Column) -> Column:
    return year(timestamp) * 4 + F.quarter(timestamp) - 1
