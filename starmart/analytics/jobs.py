"""Analytics job entry points. ``options`` are forwarded to the transformation of the same name.

Except for ``heavy_accounts``, ``data_dir`` may be a stored warehouse instead of a directory of raw tables.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import activity, customers, holdings, risk, statements
from starmart.plans.mart import open_mart
from starmart.sources.store import Store
from starmart.sources.tables import DataFolder


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trade count, customer count and mean amount per calendar month."""
    return activity.monthly_activity(open_mart(spark, data_dir))


def trading_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trades by symbol, code and year, with subtotals and a grand total."""
    return activity.trading_rollup(open_mart(spark, data_dir).customer_trades)


def top_traders_per_symbol(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Rank the five most active buyers and sellers of every symbol."""
    return activity.top_traders_per_symbol(open_mart(spark, data_dir), **options)


def daily_symbol_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into daily OHLCV bars per symbol."""
    return activity.daily_symbol_prices(open_mart(spark, data_dir).customer_trades)


def approx_distinct_traders(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate the yearly and cumulative number of distinct traders per symbol."""
    return activity.approx_distinct_traders(
        open_mart(spark, data_dir).customer_trades, **options
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate p50, p90 and p99 trade sizes per symbol and side."""
    return activity.approx_amount_quantiles(
        open_mart(spark, data_dir).customer_trades, **options
    )


def heavy_accounts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the accounts that dominate the raw transactions."""
    return activity.heavy_accounts(DataFolder(spark, data_dir).transactions, **options)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one summary row per customer."""
    return customers.customer_summary(open_mart(spark, data_dir))


def tier_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer, account and trading metrics per tier."""
    return customers.tier_activity(open_mart(spark, data_dir))


def buyers_by_symbol_and_age(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Compute the share of customers in each age band who bought each symbol."""
    return customers.buyers_by_symbol_and_age(open_mart(spark, data_dir), **options)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly customer retention by first-trade cohort."""
    return customers.cohort_retention(open_mart(spark, data_dir))


def similar_portfolios(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find each customer's approximate nearest neighbour by symbols purchased."""
    return customers.similar_portfolios(open_mart(spark, data_dir), **options)


def frequent_product_sets(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find frequent product itemsets across accounts, for cross-selling."""
    return customers.frequent_product_sets(
        open_mart(spark, data_dir).accounts, **options
    )


def running_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running position per account and symbol after each trade."""
    return holdings.running_positions(open_mart(spark, data_dir).trades)


def portfolio_value(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Value every customer's holdings at the last traded prices."""
    return holdings.portfolio_value(open_mart(spark, data_dir), **options)


def account_statements(
    spark: SparkSession, data_dir: str, location: str | None = None, **options
) -> DataFrame:
    """Write each account's quarterly purchases, sales and closing value, including quarters without trades."""
    statements_df = statements.account_statements(
        open_mart(spark, data_dir).trades, **options
    )
    return Store(spark, location).replace("account_statements", statements_df)


def fifo_realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proceeds and FIFO cost of each sale."""
    return holdings.fifo_realized_gains(open_mart(spark, data_dir).trades)


def average_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the remaining shares and moving-average cost of each holding."""
    return holdings.average_cost_basis(open_mart(spark, data_dir).trades)


def dormant_accounts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List accounts that have been inactive for over a year or have never traded."""
    return risk.dormant_accounts(open_mart(spark, data_dir), **options)


def limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which an account spent more than its limit."""
    return risk.limit_breaches(open_mart(spark, data_dir))


def unusual_amounts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Flag trades whose amount is a high outlier for their account."""
    return risk.unusual_amounts(open_mart(spark, data_dir).trades, **options)
