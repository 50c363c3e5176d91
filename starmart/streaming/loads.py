"""Streaming ingestion of transaction buckets and export files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, when

from starmart.functions.dates import date_key
from starmart.functions.trades import SOURCE_ORDER
from starmart.operators.joins import measure_bytes
from starmart.plans.accounts import AccountDirectory
from starmart.plans.transactions import (
    QUARANTINE_TABLE,
    is_fact,
    get_rejected_transactions,
    resolve_bucket_keys,
)
from starmart.plans.warehouse import write_parties
from starmart.sources.exports import count_documents, export_status
from starmart.sources.store import Draft, Store
from starmart.sources.tables import RawData
from starmart.streaming.sink import LiveTable, upsert

LIVE_FACTS_TABLE = "live_transactions"
ACCOUNT_DIRECTORY_TABLE = "account_directory"
EXPORT_STATUS_TABLE = "export_status"

EXPORTS_PER_PARTITION = 1_000_000
EXPORT_PARTITIONS = 256


def live_facts(buckets: DataFrame, raw: RawData, store: Store) -> LiveTable:
    """Load a stream of transaction buckets into a fact table and a quarantine table.

    Customers and accounts from ``raw`` are written on the first run, so their keys are stable across restarts.
    """
    if ACCOUNT_DIRECTORY_TABLE not in store.snapshot().tables:
        with store.update() as draft:
            draft.replace(ACCOUNT_DIRECTORY_TABLE, write_parties(draft, raw).rows)
    accounts = store.read(ACCOUNT_DIRECTORY_TABLE)
    account_directory = AccountDirectory(accounts, measure_bytes(accounts))

    def load_batch(draft: Draft, batch_df: DataFrame) -> None:
        parallelism = store.spark.sparkContext.defaultParallelism
        if batch_df.rdd.getNumPartitions() <= parallelism // 2:
            batch_df = batch_df.repartition(parallelism, "src_ord")
        # Parse once for both tables, and cache the raw text only for rejected rows.
        raw_if_rejected = when(~is_fact(), col("as_written"))
        resolved_df = (
            resolve_bucket_keys(batch_df, account_directory)
            .withColumn("as_written", raw_if_rejected)
            .persist()
        )
        facts = resolved_df.filter(is_fact()).select(
            *SOURCE_ORDER,
            date_key(col("transaction_date")).alias("date_id"),
            "customer_id",
            col("account_key").alias("account_id"),
            "symbol",
            "amount",
            "price",
            "total",
            "transaction_code",
            "transaction_date",
        )
        try:
            draft.append(LIVE_FACTS_TABLE, facts)
            draft.append(QUARANTINE_TABLE, get_rejected_transactions(resolved_df))
        finally:
            resolved_df.unpersist()

    return LiveTable(buckets, store, LIVE_FACTS_TABLE, load_batch)


def live_export_status(files: DataFrame, store: Store) -> LiveTable:
    """Maintain the status of each export as its files arrive.

    Files may arrive arbitrarily late, so there is no watermark. The state is only a few counters per export.
    """
    # Exports that arrive together have adjacent IDs, so each batch rewrites few partitions.
    partition_expr = pmod(
        floor(col("export_id") / EXPORTS_PER_PARTITION), lit(EXPORT_PARTITIONS)
    )

    def upsert_status(draft: Draft, updates: DataFrame) -> None:
        upsert(draft, EXPORT_STATUS_TABLE, updates, partition_expr, ["export_id"])

    return LiveTable(
        export_status(count_documents(files)), store, EXPORT_STATUS_TABLE, upsert_status
    )
