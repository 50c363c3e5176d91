"""Jobs for data arriving after the initial load. Jobs that need a warehouse build one if ``location`` has none."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_json

from starmart.maintenance import append, customers, diff, replay
from starmart.maintenance.refresh import refresh_warehouse
from starmart.operators.joins import lookup
from starmart.plans.customers import CUSTOMER_KEY, dim_customers, deduplicate_customers
from starmart.plans.mart import RawMart
from starmart.plans.transactions import is_loadable, parse_transactions
from starmart.plans.warehouse import (
    ensure_warehouse,
    return_empty_on_abort,
    summarize_tables,
)
from starmart.schemas import DIM_CUSTOMERS
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize
from starmart.sources.store import Snapshot, Store
from starmart.sources.tables import DataFolder


@return_empty_on_abort("table_name string, rows_before bigint, rows_after bigint")
def warehouse_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the warehouse with the customer updates and trade feed; report each table's row count before and after.

    The old tables are removed if the current run wrote them. Otherwise ``starmart obsolete`` lists them.
    """
    raw = DataFolder(spark, data_dir)
    store = Store(spark, location)
    before = ensure_warehouse(store, raw)
    after = refresh_warehouse(
        store, raw, raw.read("customer_updates"), raw.read("trade_feed")
    )
    row_counts = [
        summarize_tables(snapshot).select("table_name", col("row_count").alias(name))
        for name, snapshot in (("rows_before", before), ("rows_after", after))
    ]
    combined = materialize(
        row_counts[0].unionByName(row_counts[1], allowMissingColumns=True), "sizes"
    )
    store.reclaim()
    return combined.groupBy("table_name").agg(
        *[F.max(name).alias(name) for name in ("rows_before", "rows_after")]
    )


@return_empty_on_abort(
    "message_id bigint, id_transaction bigint, date_id int, customer_id bigint, account_id bigint, name_symbol string,"
    " name_type_transacion string, amount double, price double, total double, transaction_date timestamp_ntz"
)
def incremental_fact_append(
    spark: SparkSession, data_dir: str, location: str | None = None, batches: int = 3
) -> DataFrame:
    """Append the trade feed in batches and return the resulting fact rows as stored."""
    raw = DataFolder(spark, data_dir)
    store = Store(spark, location)
    ensure_warehouse(store, raw)
    for batch in append.split_into_batches(raw.read("trade_feed"), batches):
        append.append_messages(store, batch)
    return append.appended_facts(store.snapshot())


def customer_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the customer updates into the stored customer dimension, preserving its surrogate keys."""
    raw = DataFolder(spark, data_dir)
    store = Store(spark, location)
    if DIM_CUSTOMERS.name not in store.snapshot().tables:
        store.replace(
            DIM_CUSTOMERS.name, dim_customers(raw.customers, raw.customers.count())
        )
    merged = customers.upsert_customers(store, raw.read("customer_updates"))
    return merged.withColumn("benefits", to_json("benefits"))


def tier_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store each customer's tier history as validity intervals (SCD Type 2), handling late-arriving updates."""
    raw = DataFolder(spark, data_dir)
    history = customers.tier_history(
        deduplicate_customers(raw.customers), raw.read("customer_updates")
    )
    return Store(spark, location).replace("tier_history", history)


def tier_at_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the customer's tier as of the trade time for each loadable trade in the feed."""
    raw = DataFolder(spark, data_dir)
    mart = RawMart(raw)
    messages = parse_transactions(
        raw.read("trade_feed").dropDuplicates(["message_id"])
    ).filter(is_loadable())
    owners = materialize(
        mart.named_accounts.select("account_id", CUSTOMER_KEY), "owners"
    )
    trades = lookup(messages, owners, ["account_id"], spread_by=["message_id"])
    return customers.tier_at_trade(
        customers.tier_history(mart.customers, raw.read("customer_updates")), trades
    )


@return_empty_on_abort(
    "account_id bigint, old_owner_key string, new_owner_key string, account_rows bigint, fact_rows bigint"
)
def ownership_restatement(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Reassign accounts and their transactions to the customers whose updates list them; report the changes."""
    raw = DataFolder(spark, data_dir)
    store = Store(spark, location)
    ensure_warehouse(store, raw)
    return customers.restate_ownership(store, raw.read("customer_updates"))


@return_empty_on_abort(
    "src_ord bigint, txn_pos int, account_id bigint, owner_key string, outcome string, id_transaction bigint,"
    " amount double, transaction_date timestamp_ntz"
)
def quarantine_replay(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the accounts and quarantined transactions whose owner has arrived as an update; report each outcome."""
    raw = DataFolder(spark, data_dir)
    store = Store(spark, location)
    ensure_warehouse(store, raw)
    replay.replay_quarantine(store, raw, raw.read("customer_updates"))
    return replay.replay_outcomes(store.snapshot())


@return_empty_on_abort(
    "table_name string, business_key string, change string, removed_rows bigint, added_rows bigint, kept_rows bigint"
)
def warehouse_diff(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    before: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Report the differences between two warehouses, by default an initial build and its refresh.

    ``before`` and ``after`` may point to stored warehouses, which are not modified. The changed rows are written to
    ``location``.
    """
    raw = DataFolder(spark, data_dir)

    def load_before() -> Snapshot:
        return (
            Store(spark, before).snapshot()
            if before
            else ensure_warehouse(Store(spark), raw)
        )

    def load_after() -> Snapshot:
        if after:
            return Store(spark, after).snapshot()
        return refresh_warehouse(
            Store(spark), raw, raw.read("customer_updates"), raw.read("trade_feed")
        )

    return diff.compare_warehouses(
        *run_concurrently(spark, [load_before, load_after]), Store(spark, location)
    )
