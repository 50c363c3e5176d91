"""Business rules expressed over typed transaction columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

BUY = "buy"
SELL = "sell"

# Transaction sort keys: position in the source, and chronological order with that position as the tiebreaker.
SOURCE_ORDER = ("src_ord", "txn_pos")
TIME_ORDER = ("transaction_date", *SOURCE_ORDER)


def has_code(code: str) -> Column:
    return col("transaction_code") == code


def is_buy_or_sell() -> Column:
    """Match buys and sells with a non-null symbol, excluding dividends, transfers and misspelt codes."""
    return col("symbol").isNotNull() & col("transaction_code").isin(BUY, SELL)


def is_share_purchase() -> Column:
    return col("symbol").isNotNull() & has_code(BUY)


def is_priced_trade() -> Column:
    """Match buys and sells with a positive amount and price, the only transactions usable for pricing shares."""
    return is_buy_or_sell() & (col("amount") > 0) & (col("price") > 0)


def counts_toward_limit() -> Column:
    """Match buys with a positive total, which count against the account's limit."""
    return has_code(BUY) & (col("total") > 0)


def signed_amount() -> Column:
    """Return the change in position: the amount for a buy, the negated amount for a sell."""
    return when(has_code(BUY), col("amount")).otherwise(lit(0.0) - col("amount"))
