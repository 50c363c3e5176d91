"""Live tables over the trade feed.

Trades can arrive days late and duplicates at any time, and results must stay correct. A watermark would either drop
late trades or expire deduplication state, so these streams keep their state in the stored tables. Each batch is
deduplicated against the message log, aggregated, and appended as change records. No batch rewrites an earlier row.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from starmart.functions.dates import floor_timestamp
from starmart.functions.scalars import sum_or_zero
from starmart.functions.trades import (
    BUY,
    SELL,
    has_code,
    is_buy_or_sell,
    signed_amount,
    counts_toward_limit,
)
from starmart.operators.dedup import keep_first, keep_last
from starmart.operators.joins import lookup, measure_bytes
from starmart.operators.ordered import prepare_ordered_groups, running_sum
from starmart.plans.mart import Mart
from starmart.plans.transactions import (
    TRADE_VALUE_COLUMNS,
    is_well_formed,
    parse_transactions,
)
from starmart.session import run_concurrently
from starmart.sources.feed import append_to_message_log, filter_new_messages
from starmart.sources.store import Draft, Snapshot, Store
from starmart.streaming.sink import LiveTable, get_affected_partitions

HOURLY_VOLUME_TABLE = "hourly_volume_changes"
MISTIMED_MESSAGES_TABLE = "mistimed_messages"
POSITIONS_TABLE = "position_changes"
OWNED_ACCOUNTS_TABLE = "owned_accounts"
OPENING_POSITIONS_TABLE = "opening_positions"
SESSIONS_TABLE = "trading_session_changes"
ALERTS_TABLE = "limit_alert_changes"
LIMITS_TABLE = "account_limits"
PURCHASES_TABLE = "live_purchases"

# Purchases are partitioned by day modulo this value, so outlier dates cannot create unbounded partitions.
DAYS_IN_CYCLE = 366

_HOLDING_KEY = ["account_id", "symbol"]


def live_hourly_volume(
    feed: DataFrame, store: Store, tolerance_hours: float = 24
) -> LiveTable:
    """Maintain buy and sell volume per symbol and event-time hour.

    Messages whose trade time and arrival time differ by more than ``tolerance_hours`` go to a side table instead.
    """
    metric_cols = ["trade_count", "buy_amount", "sell_amount"]

    def aggregate_changes(changes: DataFrame) -> DataFrame:
        return changes.groupBy("symbol", "hour_start").agg(
            *[F.sum(name).alias(name) for name in metric_cols]
        )

    def compute_volume_changes(draft: Draft, messages: DataFrame) -> DataFrame:
        trades = messages.filter(is_well_formed() & is_buy_or_sell())
        draft.append(
            MISTIMED_MESSAGES_TABLE,
            trades.filter(~_is_within_tolerance(tolerance_hours)),
        )
        on_time_trades = trades.filter(_is_within_tolerance(tolerance_hours))
        return on_time_trades.groupBy(
            "symbol", floor_timestamp(col("transaction_date"), 3600).alias("hour_start")
        ).agg(
            count("*").alias("trade_count"),
            *[
                sum_or_zero(when(has_code(code), col("amount"))).alias(f"{code}_amount")
                for code in (BUY, SELL)
            ],
        )

    return _build_deduplicated_live_table(
        feed, store, HOURLY_VOLUME_TABLE, compute_volume_changes, aggregate_changes
    )


def live_positions(feed: DataFrame, mart: Mart, store: Store) -> LiveTable:
    """Maintain the net change per holding. :func:`get_current_positions` adds the opening positions from ``mart``."""
    opening_position = F.sum(signed_amount()).alias("opening_position")
    _write_if_absent(
        store,
        {
            OWNED_ACCOUNTS_TABLE: lambda: mart.accounts.select("account_id").distinct(),
            OPENING_POSITIONS_TABLE: lambda: mart.trades.filter(is_buy_or_sell())
            .groupBy(_HOLDING_KEY)
            .agg(opening_position),
        },
    )

    def aggregate_changes(changes: DataFrame) -> DataFrame:
        return changes.groupBy(_HOLDING_KEY).agg(
            F.sum("feed_trades").alias("feed_trades"),
            F.max("last_trade").alias("last_trade"),
            F.sum("feed_amount").alias("feed_amount"),
        )

    def compute_position_changes(_: Draft, messages: DataFrame) -> DataFrame:
        change_cols = {
            "feed_trades": lit(1),
            "last_trade": col("transaction_date"),
            "feed_amount": signed_amount(),
        }
        return aggregate_changes(
            messages.filter(is_well_formed() & is_buy_or_sell()).withColumns(
                change_cols
            )
        )

    return _build_deduplicated_live_table(
        feed, store, POSITIONS_TABLE, compute_position_changes, aggregate_changes
    )


def get_current_positions(position_changes: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return opening and current positions for known accounts' holdings in the output of :func:`live_positions`."""
    matched_changes = lookup(
        position_changes,
        snapshot.read(OWNED_ACCOUNTS_TABLE),
        ["account_id"],
        spread_by=["symbol"],
    )
    opening_position = zeroifnull("opening_position")
    return matched_changes.join(
        snapshot.read(OPENING_POSITIONS_TABLE), _HOLDING_KEY, "left"
    ).select(
        *_HOLDING_KEY,
        opening_position.alias("opening_position"),
        "feed_trades",
        "last_trade",
        (opening_position + col("feed_amount")).alias("current_position"),
    )


def live_trading_sessions(
    feed: DataFrame, store: Store, gap_minutes: int = 30, tolerance_hours: float = 24
) -> LiveTable:
    """Sessionize each account's messages, starting a new session after more than ``gap_minutes`` of inactivity.

    Each batch stores its own sessions. Sessions within the gap of each other are merged on read and during compaction.
    """

    def merge_sessions(spans: DataFrame) -> DataFrame:
        # Spans that start in the same gap-sized time bucket always share a session, so pre-aggregate them.
        # The window then processes at most one row per bucket, however active the account is.
        spans = _merge_spans(
            spans, floor_timestamp(col("session_start"), gap_minutes * 60)
        )
        window = Window.partitionBy("account_id").orderBy("session_start")
        max_previous_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = col("session_start") - max_previous_end > lit(
            timedelta(minutes=gap_minutes)
        )
        return _merge_spans(
            spans.withColumn("follows_pause", is_new_session),
            count_if("follows_pause").over(window),
        )

    def compute_session_changes(_: Draft, messages: DataFrame) -> DataFrame:
        on_time_messages = messages.filter(
            col("account_id").isNotNull() & _is_within_tolerance(tolerance_hours)
        )
        event_time = col("transaction_date")
        return merge_sessions(
            on_time_messages.withColumns(
                {
                    "session_start": event_time,
                    "session_end": event_time,
                    "trade_count": lit(1),
                }
            )
        )

    return _build_deduplicated_live_table(
        feed, store, SESSIONS_TABLE, compute_session_changes, merge_sessions
    )


def live_limit_alerts(feed: DataFrame, mart: Mart, store: Store) -> LiveTable:
    """Maintain one alert per account and day, for the first purchase that takes daily spending over the limit.

    Running totals are recomputed in trade order for each account and day in the batch, so a late purchase corrects the
    alert through a change record with a higher ``revision``. Spending only increases, so alerts are never retracted.
    """
    keys = ["account_id", "trade_day"]
    order_cols = ["crossed_at", "message_id"]
    partition_expr = pmod(unix_date("trade_day"), lit(DAYS_IN_CYCLE))
    _write_if_absent(
        store, {LIMITS_TABLE: lambda: mart.current_accounts.drop("customer_id")}
    )
    limits_bytes = measure_bytes(store.read(LIMITS_TABLE))

    def compute_alert_changes(draft: Draft, messages: DataFrame) -> DataFrame:
        purchases = messages.filter(
            is_well_formed() & counts_toward_limit()
        ).withColumns(
            {
                "trade_day": to_date("transaction_date"),
                "crossed_at": col("transaction_date"),
            }
        )
        enriched_purchases = lookup(
            purchases,
            draft.read(LIMITS_TABLE),
            ["account_id"],
            spread_by=["message_id"],
            table_bytes=limits_bytes,
        )
        draft.append_partitions(
            PURCHASES_TABLE,
            enriched_purchases.select(*keys, *order_cols, "total", "limit_budget"),
            partition_expr,
        )

        stored_purchases = draft.read(
            PURCHASES_TABLE, get_affected_partitions(purchases, partition_expr)
        )
        affected_purchases = lookup(
            stored_purchases,
            purchases.select(*keys).distinct(),
            keys,
            "semi",
            spread_by=["message_id"],
        )
        running_totals = (
            prepare_ordered_groups(affected_purchases, keys, order_cols, stored=True)
            .running(spent=running_sum("total"))
            .rows
        )
        first_breaches = keep_first(
            running_totals.filter(col("spent") > col("limit_budget")), keys, order_cols
        )
        revision = lit(draft.version).cast("bigint").alias("revision")
        return first_breaches.select(
            *keys, "message_id", "crossed_at", "spent", "limit_budget", revision
        )

    return _build_deduplicated_live_table(
        feed,
        store,
        ALERTS_TABLE,
        compute_alert_changes,
        lambda changes: keep_last(changes, keys, ["revision"]),
    )


def _build_deduplicated_live_table(
    feed: DataFrame,
    store: Store,
    name: str,
    compute_changes: Callable[[Draft, DataFrame], DataFrame],
    reducer: Callable[[DataFrame], DataFrame],
) -> LiveTable:
    """Build a live table that deduplicates, parses and logs messages, then appends the ``compute_changes`` output."""
    log_table = f"{name.removesuffix('_changes')}_messages"

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        parsed_messages = parse_transactions(
            filter_new_messages(draft, log_table, batch_df)
        )
        log_entries = parsed_messages.select(
            "message_id", "received_at", "account_id", *TRADE_VALUE_COLUMNS, "defect"
        )
        draft.append(
            name,
            compute_changes(
                draft, append_to_message_log(draft, log_table, log_entries)
            ),
        )

    return LiveTable(feed, store, name, apply_batch, reducer)


def _write_if_absent(
    store: Store, table_builders: dict[str, Callable[[], DataFrame]]
) -> None:
    """Write only the tables that do not exist yet, so their contents stay fixed across stream restarts."""
    if missing := [
        name for name in table_builders if name not in store.snapshot().tables
    ]:
        with store.update() as draft:
            run_concurrently(
                store.spark,
                [
                    partial(draft.replace, name, table_builders[name]())
                    for name in missing
                ],
            )


def _is_within_tolerance(tolerance_hours: float) -> Column:
    return F.abs(col("transaction_date") - col("received_at")) <= lit(
        timedelta(hours=tolerance_hours)
    )


def _merge_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    """Merge spans into one per account and ``group_key``, summing their trade counts."""
    groups = spans.withColumn("label", group_key).groupBy("account_id", "label")
    return groups.agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("trade_count").alias("trade_count"),
    ).drop("label")
