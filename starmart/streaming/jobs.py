"""Streaming jobs. Each processes the data that arrived since its last run at ``location`` and returns its table.

Pass ``every="1 minute"`` to run a job continuously instead. Each stream needs its own location.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.mart import RawMart
from starmart.sources.store import Store
from starmart.sources.tables import DataFolder
from starmart.streaming import feed, loads


def stream_fact_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load arriving transaction buckets into a fact table, and quarantine the bad transactions."""
    raw = DataFolder(spark, data_dir)
    return loads.live_facts(
        raw.stream("transaction_docs"), raw, Store(spark, location)
    ).run(every)


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track which exports are ready to load as their files arrive."""
    raw = DataFolder(spark, data_dir)
    return loads.live_export_status(
        raw.stream("export_files"), Store(spark, location)
    ).run(every)


def stream_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
    **options
) -> DataFrame:
    """Maintain hourly buy and sell volume per symbol."""
    raw = DataFolder(spark, data_dir)
    return feed.live_hourly_volume(
        raw.stream("trade_feed"), Store(spark, location), **options
    ).run(every)


def stream_positions(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain current positions by adding live trades to the warehouse positions."""
    raw = DataFolder(spark, data_dir)
    store = Store(spark, location)
    position_changes = feed.live_positions(
        raw.stream("trade_feed"), RawMart(raw), store
    ).run(every)
    return feed.get_current_positions(position_changes, store.snapshot())


def stream_trading_sessions(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
    **options
) -> DataFrame:
    """Group each account's live trades into sessions."""
    raw = DataFolder(spark, data_dir)
    return feed.live_trading_sessions(
        raw.stream("trade_feed"), Store(spark, location), **options
    ).run(every)


def stream_limit_alerts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert for the purchase that takes an account over its daily limit."""
    raw = DataFolder(spark, data_dir)
    alerts = feed.live_limit_alerts(
        raw.stream("trade_feed"), RawMart(raw), Store(spark, location)
    )
    return alerts.run(every).drop("revision")
