"""Fully rebuild the warehouse from the original collections plus all later customer updates and trades."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, struct

from starmart.operators.reshape import union_all
from starmart.plans.warehouse import build_warehouse, validate_inputs
from starmart.schemas import TRANSACTION_FIELDS
from starmart.sources.store import Snapshot, Store
from starmart.sources.tables import Collections, RawData


def refresh_warehouse(
    store: Store, raw: RawData, updates: DataFrame, feed: DataFrame
) -> Snapshot:
    """Rebuild the warehouse from the extended collections. Readers see the old snapshot until the build completes."""
    # Validate first, since the incremental data would mask a missing source collection.
    validate_inputs(store.spark, raw)
    return build_warehouse(store, extend_collections(raw, updates, feed))


def extend_collections(
    raw: RawData, updates: DataFrame, feed: DataFrame
) -> Collections:
    """Extend ``raw`` with deduplicated updates as customers and deduplicated messages as single-transaction buckets."""
    customers = (
        updates.dropDuplicates(["update_id"])
        .withColumnRenamed("update_id", "src_ord")
        .drop("changed_at")
    )
    buckets = feed.dropDuplicates(["message_id"]).select(
        col("message_id").alias("src_ord"),
        "account_id",
        lit(1).alias("transaction_count"),
        array(struct(*TRANSACTION_FIELDS)).alias("transactions"),
    )
    return Collections(
        _union_in_source_order(raw.customers, customers),
        raw.accounts,
        _union_in_source_order(raw.transactions, buckets),
    )


def _union_in_source_order(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs``, rewriting ``src_ord`` to sort by argument position and then by the original source order."""
    return union_all(
        df.withColumn(
            "src_ord", struct(lit(index).alias("part"), col("src_ord").alias("place"))
        )
        for index, df in enumerate(dfs)
    )
