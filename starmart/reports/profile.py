"""Nine profiling checks on the raw collections. They cover all documents, including invalid and duplicate ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    when,
)

from starmart.functions.scalars import non_empty, sum_or_zero, to_number
from starmart.functions.trades import BUY, SELL, has_code
from starmart.operators.reshape import unpivot_tables, with_row_count
from starmart.plans.transactions import flatten_buckets
from starmart.sources.tables import RawData


def raw_tier_benefits(customers: DataFrame, tier: str = "Gold") -> DataFrame:
    """Count the distinct benefits across a tier's entries, including inactive ones."""
    entries = customers.select(inline("tier_and_details")).filter(col("tier") == tier)
    benefits = entries.select(explode("benefits").alias("benefit"))
    return benefits.agg(count_distinct("benefit").alias("benefit_count"))


def raw_multi_account(customers: DataFrame) -> DataFrame:
    """Count the documents whose ``accounts`` array has more than one element."""
    return customers.agg(count_if(array_size("accounts") > 1).alias("document_count"))


def duplicate_usernames(customers: DataFrame) -> DataFrame:
    """Find duplicate non-empty usernames. These are why ``username`` cannot be the customer key."""
    return _find_duplicates(customers.filter(col("username") != ""), "username")


def distinct_accounts(accounts: DataFrame) -> DataFrame:
    """Count the distinct account ids."""
    return accounts.agg(count_distinct("account_id").alias("account_count"))


def transaction_codes(buckets: DataFrame) -> DataFrame:
    """List the distinct non-empty transaction codes, with the distinct count on every row."""
    codes = buckets.select(
        explode("transactions.transaction_code").alias("transaction_code")
    )
    return with_row_count(
        codes.filter(col("transaction_code") != "").distinct(), "distinct_codes"
    )


def declared_transactions(buckets: DataFrame) -> DataFrame:
    """Sum the transaction counts declared by the source."""
    return buckets.agg(sum_or_zero("transaction_count").alias("declared_total"))


def duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Find duplicate account ids, excluding the placeholder id 0."""
    return _find_duplicates(accounts.filter(col("account_id") != 0), "account_id")


def product_catalog(accounts: DataFrame) -> DataFrame:
    """List the distinct product names, with the distinct count on every row."""
    products = accounts.select(explode("products").alias("product"))
    return with_row_count(products.dropna().distinct(), "distinct_products")


def symbol_buy_sell_average(buckets: DataFrame) -> DataFrame:
    """Compute the average shares per buy and per sell for each symbol, using 0 for a side with no trades."""
    transactions = flatten_buckets(
        buckets, ["symbol", "transaction_code", "amount", "quantity"]
    )
    trades = with_shares(
        transactions.filter(
            (col("symbol") != "") & col("transaction_code").isin(BUY, SELL)
        )
    )
    means = trades.groupBy("symbol").agg(
        *[
            F.round(avg(when(has_code(code), col("shares"))), 2).alias(f"{code}_mean")
            for code in (BUY, SELL)
        ]
    )
    return means.dropna(how="all", subset=["buy_mean", "sell_mean"]).fillna(0.0)


def with_shares(transactions: DataFrame) -> DataFrame:
    """Add ``shares`` to raw transactions. The older field ``quantity`` stands in for a missing or zero amount."""
    is_unset = non_empty(col("amount")).isNull() | (col("shares") == 0)
    return transactions.withColumn("shares", to_number(col("amount"))).withColumn(
        "shares", when(is_unset, to_number(col("quantity"))).otherwise(col("shares"))
    )


def run_all_checks(raw: RawData) -> dict[str, DataFrame]:
    """Return the results of all nine checks, keyed by check name."""
    return {
        "raw_tier_benefits": raw_tier_benefits(raw.customers),
        "raw_multi_account": raw_multi_account(raw.customers),
        "duplicate_usernames": duplicate_usernames(raw.customers),
        "distinct_accounts": distinct_accounts(raw.accounts),
        "transaction_codes": transaction_codes(raw.transactions),
        "declared_transactions": declared_transactions(raw.transactions),
        "duplicate_accounts": duplicate_accounts(raw.accounts),
        "product_catalog": product_catalog(raw.accounts),
        "symbol_buy_sell_average": symbol_buy_sell_average(raw.transactions),
    }


def build_raw_profile(raw: RawData) -> DataFrame:
    """Unpivot all nine check results to one row per cell. The checks share one query plan, so they run in parallel."""
    return unpivot_tables(run_all_checks(raw), "check_name")


def _find_duplicates(documents: DataFrame, column: str) -> DataFrame:
    return (
        documents.groupBy(column)
        .agg(count("*").alias("document_count"))
        .filter("document_count > 1")
    )
