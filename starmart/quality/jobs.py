"""Data quality jobs over a directory of raw tables. ``options`` are forwarded to the function of the same name."""

import logging

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.reshape import no_rows
from starmart.plans.customers import explode_accounts
from starmart.plans.mart import RawMart, open_mart
from starmart.plans.transactions import QUARANTINE_TABLE, get_rejected_transactions
from starmart.plans.warehouse import LoadAborted, ensure_warehouse, read_star_tables
from starmart.quality import deliveries, documents, identity, reconciliation, trades
from starmart.schemas import STAR_TABLES
from starmart.sources.store import Store
from starmart.sources.tables import DataFolder

log = logging.getLogger(__name__)


def fk_violations(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Count orphan rows in the stored star schema, and those that the trade feed would add.

    An existing warehouse at ``location`` is not modified. If none exists, one is built there first.
    """
    raw = DataFolder(spark, data_dir)
    store = Store(spark, location)
    owned_account_ids = explode_accounts(raw.customers).select("account_id")
    try:
        star_tables = read_star_tables(ensure_warehouse(store, raw))
    except LoadAborted as error:
        log.error(
            "Checking against empty tables, because the load was aborted: %s", error
        )
        star_tables, owned_account_ids = {
            table.name: no_rows(spark, table.ddl) for table in STAR_TABLES
        }, owned_account_ids.limit(0)
    return reconciliation.build_foreign_key_report(
        star_tables, owned_account_ids, raw.read("trade_feed")
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all input rows by load outcome: kept, or skipped for each reason."""
    return reconciliation.load_audit(DataFolder(spark, data_dir))


def rejected_transactions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all rejected transactions to a quarantine table with their raw values and rejection reason."""
    rejected = get_rejected_transactions(
        RawMart(DataFolder(spark, data_dir)).resolved_transactions
    )
    return Store(spark, location).replace(QUARANTINE_TABLE, rejected)


def rejected_documents(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store all rejected customer and account documents, and all unparseable birthdates, with the reason."""
    rejected = documents.rejected_documents(DataFolder(spark, data_dir))
    return Store(spark, location).replace("rejected_documents", rejected)


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's declared, delivered and loaded transaction counts."""
    return reconciliation.control_totals(DataFolder(spark, data_dir))


def profile_vs_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw data profile metrics with the same metrics after a load."""
    return reconciliation.profile_vs_warehouse(DataFolder(spark, data_dir))


def account_link_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that are not listed by exactly one customer or do not have exactly one document."""
    return reconciliation.account_link_faults(DataFolder(spark, data_dir))


def natural_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct customers that share the same natural key."""
    return identity.natural_key_collisions(DataFolder(spark, data_dir).customers)


def similar_customers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find pairs of customers that are likely duplicates."""
    return identity.similar_customers(open_mart(spark, data_dir).customers, **options)


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers that are connected, directly or transitively, by shared accounts."""
    return identity.linked_customer_groups(DataFolder(spark, data_dir).customers)


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical transactions, which may be duplicate deliveries."""
    return trades.repeated_transactions(open_mart(spark, data_dir).trades)


def total_mismatches(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find transactions whose total does not match ``amount * price``."""
    return trades.total_mismatches(open_mart(spark, data_dir).trades, **options)


def repeated_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find whole buckets that were delivered more than once."""
    return deliveries.repeated_buckets(DataFolder(spark, data_dir).transactions)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of symbols, codes, products and tiers that reports fail to match."""
    return deliveries.label_variants(DataFolder(spark, data_dir))


def feed_timeliness(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count each day's redelivered, undated, late and early feed messages."""
    return deliveries.feed_timeliness(
        DataFolder(spark, data_dir).read("trade_feed"), **options
    )
