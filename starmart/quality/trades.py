"""Checks for suspicious transactions that are loaded as is."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from starmart.functions.trades import SOURCE_ORDER
from starmart.plans.transactions import TRADE_VALUE_COLUMNS


def repeated_transactions(trades: DataFrame) -> DataFrame:
    """Find groups of duplicate trades (same account and parsed values), each identified by its first occurrence."""
    trade_counts = trades.groupBy("account_id", *TRADE_VALUE_COLUMNS).agg(
        F.min(struct(*SOURCE_ORDER)).alias("first"), count("*").alias("copies")
    )
    return trade_counts.filter("copies > 1").select(
        "first.*",
        "account_id",
        "transaction_date",
        "transaction_code",
        "symbol",
        "amount",
        "copies",
    )


def total_mismatches(trades: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Find trades whose stated total differs from ``amount * price`` by more than ``tolerance``."""
    expected_total = (col("amount") * col("price")).alias("expected_total")
    mismatched = trades.filter(F.abs(col("total") - expected_total) > tolerance)
    return mismatched.select(
        *SOURCE_ORDER, "account_id", "amount", "price", "total", expected_total
    )
