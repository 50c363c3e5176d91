"""Jobs for the business reports and raw data checks. ``options`` are forwarded to the function of the same name.

For business reports, ``data_dir`` may be a stored warehouse instead of a directory of raw tables.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.reshape import CELL_SCHEMA
from starmart.plans.mart import open_mart
from starmart.plans.warehouse import (
    build_warehouse,
    ensure_warehouse,
    return_empty_on_abort,
)
from starmart.reports import business, profile, script
from starmart.sources.store import Store
from starmart.sources.tables import DataFolder


def limit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum, maximum and standard deviation of account limits."""
    return business.limit_stats(open_mart(spark, data_dir))


def multi_account_customers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the customers who hold more than one account."""
    return business.multi_account_customers(open_mart(spark, data_dir), **options)


def month_activity(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compute the average amount and count of June transactions across all years."""
    return business.month_activity(open_mart(spark, data_dir), **options)


def widest_range_account(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the account with the largest range between its minimum and maximum amounts."""
    return business.widest_range_account(open_mart(spark, data_dir), **options)


def product_mix_accounts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the accounts with exactly three products, including Commodity."""
    return business.product_mix_accounts(open_mart(spark, data_dir), **options)


def top_seller(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the customer with the most sell transactions."""
    return business.top_seller(open_mart(spark, data_dir), **options)


def top_average_buyer(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find the customer with the highest average investment per buy among those with 10 to 20 buys."""
    return business.top_average_buyer(open_mart(spark, data_dir), **options)


def buy_sell_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average buy amount and the average sell amount."""
    return business.buy_sell_average(open_mart(spark, data_dir))


def tier_benefits(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List the benefits that Gold customers hold."""
    return business.tier_benefits(open_mart(spark, data_dir), **options)


def buyers_by_age_band(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the buyers of amzn by age band."""
    return business.buyers_by_age_band(open_mart(spark, data_dir), **options)


@return_empty_on_abort(f"report string, {CELL_SCHEMA}")
def warehouse_sql(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    sql: str | None = None,
) -> DataFrame:
    """Build the warehouse, run a SQL script (the business questions by default) and return one row per cell."""
    warehouse = build_warehouse(Store(spark, location), DataFolder(spark, data_dir))
    return script.run_script(warehouse, sql or script.business_questions()).cells()


@return_empty_on_abort(script.LOG_SCHEMA)
def sql_script_log(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    sql: str | None = None,
) -> DataFrame:
    """Run a SQL script against the warehouse and write each statement's outcome and result rows to a log table."""
    store = Store(spark, location)
    warehouse = ensure_warehouse(store, DataFolder(spark, data_dir))
    result = script.run_script(
        warehouse, script.largest_trades() if sql is None else sql
    )
    return store.replace("script_log", result.log()).drop("error")


def raw_tier_benefits(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count the distinct benefits of Gold tier entries in the raw customers."""
    return profile.raw_tier_benefits(DataFolder(spark, data_dir).customers, **options)


def raw_multi_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw customer documents that list multiple accounts."""
    return profile.raw_multi_account(DataFolder(spark, data_dir).customers)


def duplicate_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate usernames in the raw customer documents."""
    return profile.duplicate_usernames(DataFolder(spark, data_dir).customers)


def distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct account ids in the raw accounts."""
    return profile.distinct_accounts(DataFolder(spark, data_dir).accounts)


def transaction_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transaction codes in the raw data."""
    return profile.transaction_codes(DataFolder(spark, data_dir).transactions)


def declared_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the transaction counts declared by the buckets."""
    return profile.declared_transactions(DataFolder(spark, data_dir).transactions)


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate account ids in the raw account documents."""
    return profile.duplicate_accounts(DataFolder(spark, data_dir).accounts)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products in the raw accounts."""
    return profile.product_catalog(DataFolder(spark, data_dir).accounts)


def symbol_buy_sell_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean shares per buy and per sell of each symbol, in the raw transactions."""
    return profile.symbol_buy_sell_average(DataFolder(spark, data_dir).transactions)


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all nine raw data checks and return one row per result cell. No warehouse is required or modified."""
    return profile.build_raw_profile(DataFolder(spark, data_dir))
