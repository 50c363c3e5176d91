"""Trading activity metrics by symbol and time period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count_if,
    desc,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    struct,
    to_date,
    try_divide,
    unix_date,
    xxhash64,
    year,
)

from starmart.functions.totals import count_of, sum_of
from starmart.functions.trades import TIME_ORDER, is_priced_trade, is_buy_or_sell
from starmart.plans.customers import CUSTOMER_KEY
from starmart.plans.mart import Mart
from starmart.plans.transactions import bucket_size


def monthly_activity(mart: Mart) -> DataFrame:
    """Return trade count, customer count, mean amount and share of all trades per calendar month, across years."""
    per_customer = mart.totals(
        "month", "customer_id", facts=count_of(), amount=sum_of("amount")
    )
    monthly = per_customer.groupBy("month").agg(
        F.sum("facts").alias("fact_count"),
        F.count("*").alias("customer_count"),
        (F.sum("amount") / F.sum("facts")).alias("mean_amount"),
    )
    overall = monthly.agg(
        collect_list(struct("*")).alias("twelve_months"),
        F.sum("fact_count").alias("all_facts"),
    )
    with_total = overall.select(inline("twelve_months"), "all_facts")
    return with_total.select(
        *monthly.columns, (col("fact_count") / col("all_facts")).alias("fact_share")
    )


def trading_rollup(trades: DataFrame) -> DataFrame:
    """Roll up volume and value by symbol, code and year. ``depth`` is the number of grouping columns a row uses.

    A distinct count inside a rollup would shuffle every row once per level. Instead, each customer is counted at
    their first row within a subtotal, so the exact distinct count reduces to a sum.
    """
    levels = ["symbol", "transaction_code", "year"]
    sum_exprs = [F.sum(name).alias(name) for name in ("facts", "amount", "total")]
    with_year = trades.withColumns({"year": year("transaction_date"), "facts": lit(1)})
    per_customer = with_year.groupBy(*levels, "customer_id").agg(*sum_exprs)

    previous_key = lag(struct(*levels)).over(
        Window.partitionBy("customer_id").orderBy(*levels)
    )
    is_first = [col("previous").isNull()]
    for level in levels:
        is_first.append(is_first[-1] | ~col(f"previous.{level}").eqNullSafe(col(level)))
    first_counts = {
        f"first_at_depth_{depth}": count_if(condition)
        for depth, condition in enumerate(is_first)
    }
    leaf_groups = per_customer.withColumn("previous", previous_key).groupBy(*levels)
    leaf_totals = leaf_groups.agg(
        *sum_exprs, *[count.alias(name) for name, count in first_counts.items()]
    )

    depth = len(levels) - bit_count(grouping_id())
    aggs = {
        "fact_count": F.sum("facts"),
        "customer_count": array(*map(F.sum, first_counts))[depth],
        "amount_sum": F.sum("amount"),
        "mean_amount": F.sum("amount") / F.sum("facts"),
        "total_sum": F.sum("total"),
    }
    rolled_up = leaf_totals.rollup(*levels).agg(
        depth.alias("depth"), *[expr.alias(name) for name, expr in aggs.items()]
    )
    return rolled_up.select("depth", *levels, *aggs)


def top_traders_per_symbol(mart: Mart, top: int = 5) -> DataFrame:
    """Return the top buyers and top sellers of each symbol, ranked by trade count."""
    partition_cols = ["symbol", "transaction_code"]
    by_trader = mart.customer_trades.filter(is_buy_or_sell()).groupBy(
        *partition_cols, "customer_id"
    )
    trader_totals = by_trader.agg(
        F.count("*").alias("fact_count"), F.sum("amount").alias("amount_sum")
    )
    # Spark also applies the row_number limit before the shuffle, so even a hot symbol shuffles few rows.
    rank = row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc("fact_count"), "customer_id")
    )
    top_traders = trader_totals.withColumn("place", rank).filter(col("place") <= top)
    return mart.named(top_traders).select(
        *partition_cols, "place", CUSTOMER_KEY, "fact_count", "amount_sum"
    )


def daily_symbol_prices(trades: DataFrame) -> DataFrame:
    """Return daily OHLCV bars per symbol, with the daily and rolling 30-day volume-weighted average price (VWAP)."""
    daily_bars = (
        trades.filter(is_priced_trade())
        .groupBy("symbol", to_date("transaction_date").alias("trade_day"))
        .agg(
            min_by("price", struct(*TIME_ORDER)).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", struct(*TIME_ORDER)).alias("close_price"),
            F.count("*").alias("trade_count"),
            F.sum("amount").alias("volume"),
            F.sum(col("amount") * col("price")).alias("turnover"),
        )
    )
    window_30d = (
        Window.partitionBy("symbol")
        .orderBy(unix_date("trade_day"))
        .rangeBetween(-29, 0)
    )
    vwap_cols = {
        "weighted_price": col("turnover") / col("volume"),
        "weighted_price_30d": F.sum("turnover").over(window_30d)
        / F.sum("volume").over(window_30d),
    }
    return daily_bars.withColumns(vwap_cols).drop("turnover")


def approx_distinct_traders(trades: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate the yearly and cumulative number of distinct customers per symbol.

    Shuffles HyperLogLog sketches of ``2 ** precision`` registers (about 1% error at 13) instead of customer IDs.
    Merging the sketches gives the cumulative count without a second pass.
    """
    yearly_sketches = (
        trades.filter(col("symbol").isNotNull())
        .groupBy("symbol", year("transaction_date").alias("year"))
        .agg(
            F.count("*").alias("fact_count"),
            hll_sketch_agg(xxhash64("customer_id"), precision).alias("sketch"),
        )
    )
    running_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("symbol").orderBy("year")
    )
    estimates = {
        "traders": hll_sketch_estimate("sketch"),
        "traders_to_date": hll_sketch_estimate(running_sketch),
    }
    return yearly_sketches.withColumns(estimates).drop("sketch")


def approx_amount_quantiles(trades: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per symbol and side, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    by_symbol_side = trades.filter(is_buy_or_sell()).groupBy(
        "symbol", "transaction_code"
    )
    estimates = by_symbol_side.agg(
        F.count("*").alias("fact_count"),
        percentile_approx("amount", list(quantiles.values()), accuracy).alias("at"),
    )
    return estimates.withColumns(
        {name: col("at")[index] for index, name in enumerate(quantiles)}
    ).drop("at")


def heavy_accounts(buckets: DataFrame, min_share: float = 0.001) -> DataFrame:
    """The accounts that hold at least ``min_share`` of all raw transactions.

    List lengths give exact counts without opening a single transaction, which is cheaper than any sketch of them.
    """
    by_account = buckets.filter(col("account_id").isNotNull()).groupBy("account_id")
    counts = by_account.agg(F.sum(bucket_size()).alias("estimated_transactions"))
    with_total = counts.withColumn(
        "all_transactions", counts.agg(F.sum("estimated_transactions")).scalar()
    )
    return with_total.filter(
        try_divide("estimated_transactions", "all_transactions") >= min_share
    )
