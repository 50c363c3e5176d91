"""Checks for source system issues that the load does not correct: spelling variants, duplicate buckets and feed lag."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    sha2,
    to_date,
    to_json,
    trim,
)

from starmart.operators.cleaning import normalize_dates
from starmart.operators.dedup import keep_first
from starmart.operators.joins import lookup
from starmart.operators.reshape import union_all
from starmart.sources.scratch import materialize
from starmart.sources.tables import RawData


def label_variants(raw: RawData) -> DataFrame:
    """Find symbols, codes, products and tiers that differ from their most common spelling only in case or padding.

    Reports match text exactly, so each row counts occurrences that a query for the most common spelling would miss.
    """
    sources = {
        "symbol": (raw.transactions, "transactions.symbol"),
        "transaction_code": (raw.transactions, "transactions.transaction_code"),
        "product": (raw.accounts, "products"),
        "tier": (raw.customers, "tier_and_details.tier"),
    }
    raw_labels = union_all(
        documents.select(lit(field).alias("field"), explode(path).alias("spelling"))
        for field, (documents, path) in sources.items()
    )
    label_counts = raw_labels.groupBy("field", "spelling").count()
    normalized = label_counts.withColumns(
        {"folded": lower(trim("spelling")), "rarity": -col("count")}
    )
    spellings = materialize(normalized.filter(col("folded") != ""), "spellings")

    group_keys = ["field", "folded"]
    most_common = keep_first(spellings, group_keys, ["rarity", "spelling"]).select(
        *group_keys,
        col("spelling").alias("usual_spelling"),
        col("count").alias("usual_occurrences")
    )
    variants = lookup(
        spellings, most_common, group_keys, spread_by=["spelling"]
    ).filter("spelling != usual_spelling")
    return variants.selectExpr(
        "field",
        "spelling",
        "count AS occurrences",
        "usual_spelling",
        "usual_occurrences",
    )


def repeated_buckets(buckets: DataFrame) -> DataFrame:
    """Find duplicate buckets and count the ``surplus_transactions`` that the extra copies add to a load.

    Buckets are compared by hash to avoid shuffling their transactions.
    """
    size = array_size("transactions")
    grouped_by_hash = buckets.filter(size > 0).groupBy(
        "account_id", size.alias("size"), sha2(to_json("transactions"), 256)
    )
    delivery_counts = grouped_by_hash.agg(
        F.min("src_ord").alias("first_src_ord"), count("*").alias("copies")
    )
    surplus = ((col("copies") - 1) * col("size")).alias("surplus_transactions")
    return delivery_counts.filter("copies > 1").select(
        "first_src_ord", "account_id", "copies", surplus
    )


def feed_timeliness(feed: DataFrame, tolerance_hours: float = 24) -> DataFrame:
    """Count messages, redeliveries, and undated, late and early messages per arrival day.

    ``late`` and ``early`` count the messages that the live tables exclude under the same tolerance.
    """
    messages = feed.groupBy("message_id", "received_at", "date_json").count()
    delay = col("received_at") - col("traded_at")
    tolerance = lit(timedelta(hours=tolerance_hours))
    grouped_by_day = normalize_dates(messages, "date_json", "traded_at").groupBy(
        to_date("received_at").alias("arrival_day")
    )
    return grouped_by_day.agg(
        count("*").alias("messages"),
        F.sum(col("count") - 1).alias("redeliveries"),
        count_if(delay.isNull()).alias("undated"),
        count_if(delay > tolerance).alias("late"),
        count_if(-delay > tolerance).alias("early"),
    )
