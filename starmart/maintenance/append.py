"""Append batches of feed messages to a stored warehouse without modifying existing rows."""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starmart.operators.joins import star_join
from starmart.operators.ordered import add_surrogate_key
from starmart.plans import transactions
from starmart.plans.accounts import AccountDirectory
from starmart.plans.warehouse import verify_new_facts
from starmart.schemas import (
    DIM_ACCOUNTS,
    DIM_DATES,
    DIM_SYMBOL,
    DIM_TYPES,
    FACT_TRANSACTIONS,
)
from starmart.session import run_concurrently
from starmart.sources.feed import append_to_message_log, filter_new_messages
from starmart.sources.scratch import materialize, released_afterwards
from starmart.sources.store import Draft, Snapshot, Store

log = logging.getLogger(__name__)

# One row per message received, with either the resulting fact id or the rejection reason.
MESSAGE_LOG = "appended_messages"

_LAST_FACT_ID_KEY = "last_id_transaction"


def append_messages(store: Store, messages: DataFrame) -> dict[str, int]:
    """Append unprocessed messages and return their counts by outcome: ``loaded`` or the rejection reason.

    New dates, symbols and codes are added to their dimensions. Facts, dimensions and the message log are committed
    atomically, so a batch that is replayed, or retried after an interruption, is applied exactly once.
    """
    with released_afterwards(store.spark), store.update() as draft:
        directory = AccountDirectory.of_dimension(draft.read(DIM_ACCOUNTS.name))
        parsed = transactions.parse_transactions(
            filter_new_messages(draft, MESSAGE_LOG, messages)
        )
        columns = (
            "message_id",
            "customer_id",
            "account_key",
            *transactions.TRADE_VALUE_COLUMNS,
        )
        resolved = directory.resolve(parsed, ["message_id"]).select(
            *columns, transactions.rejection_reason()
        )
        classified = materialize(resolved, "messages")

        outcome_counts = dict(
            classified.groupBy(coalesce("reason", lit("loaded"))).count().collect()
        )
        if outcome_counts or MESSAGE_LOG not in draft.tables:
            _append_classified_messages(draft, classified, outcome_counts)
            draft.merge_small_folders()
    log.info("Appended a batch: %s", outcome_counts)
    return outcome_counts


def appended_facts(snapshot: Snapshot) -> DataFrame:
    """Return the facts loaded from the feed, with their ``message_id``, symbol name and transaction type name."""
    log_entries = snapshot.read(MESSAGE_LOG)
    # Appended ids are greater than all original ids, so Parquet predicate pushdown skips the original facts.
    first_id = log_entries.agg(F.min(FACT_TRANSACTIONS.key)).first()[0]
    facts = (
        snapshot.read(FACT_TRANSACTIONS.name)
        .filter(col(FACT_TRANSACTIONS.key) >= lit(first_id))
        .join(log_entries, FACT_TRANSACTIONS.key)
    )
    dimensions = {
        key: snapshot.read(table.name).withColumnRenamed(table.key, key)
        for key, table in (
            ("symbol_id", DIM_SYMBOL),
            ("type_transaction_id", DIM_TYPES),
        )
    }
    keys = "message_id", "id_transaction", "date_id", "customer_id", "account_id"
    enriched = star_join(facts, dimensions, spread_by=[FACT_TRANSACTIONS.key])
    return enriched.select(
        *keys,
        "name_symbol",
        "name_type_transacion",
        "amount",
        "price",
        "total",
        "transaction_date"
    )


def split_into_batches(feed: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split a backlog into consecutive ``message_id`` ranges, so that a long load can checkpoint after each batch."""
    min_id, max_id = feed.agg(F.min("message_id"), F.max("message_id")).first()
    if min_id is None:
        yield feed
        return
    range_size = (max_id - min_id) // num_batches + 1
    for start in range(min_id, max_id + 1, range_size):
        yield feed.filter(
            col("message_id").between(start, min(start + range_size - 1, max_id))
        )


def reserve_fact_ids(draft: Draft, count: int) -> int:
    """Reserve the next ``count`` fact ids and return the last id before the reserved range."""
    last_id = draft.marks.get(_LAST_FACT_ID_KEY) or transactions.get_max_primary_key(
        draft.read(FACT_TRANSACTIONS.name), FACT_TRANSACTIONS
    )
    draft.marks[_LAST_FACT_ID_KEY] = last_id + count
    return last_id


def _append_classified_messages(
    draft: Draft, classified: DataFrame, outcome_counts: dict[str, int]
) -> None:
    batch_size = sum(outcome_counts.values())

    def extend_label_dimension(column: str) -> DataFrame:
        table = transactions.LABEL_DIMENSIONS[column].name
        draft.append(
            table,
            transactions.build_label_dimension(
                classified, column, known=draft.read(table), at_most=batch_size
            ),
        )
        return draft.read(table)

    def extend_date_dimension() -> None:
        dates = transactions.dim_dates(transactions.count_by_day(classified))
        draft.append(
            DIM_DATES.name,
            dates.join(draft.read(DIM_DATES.name), DIM_DATES.key, "left_anti"),
        )

    last_id, symbols, types, _ = run_concurrently(
        draft.spark,
        [
            lambda: reserve_fact_ids(draft, outcome_counts.get("loaded", 0)),
            lambda: extend_label_dimension("symbol"),
            lambda: extend_label_dimension("transaction_code"),
            extend_date_dimension,
        ],
    )

    accepted = classified.filter("reason IS NULL")
    rejected = classified.filter("reason IS NOT NULL")
    with_ids = add_surrogate_key(
        accepted,
        ["message_id"],
        FACT_TRANSACTIONS.key,
        after=last_id,
        stored=True,
        at_most=batch_size,
    )
    log_entries = with_ids.unionByName(rejected, allowMissingColumns=True)
    new_facts, _ = run_concurrently(
        draft.spark,
        [
            lambda: draft.append(
                FACT_TRANSACTIONS.name, transactions.fact_rows(with_ids, symbols, types)
            ),
            lambda: append_to_message_log(
                draft,
                MESSAGE_LOG,
                log_entries.select("message_id", FACT_TRANSACTIONS.key, "reason"),
            ),
        ],
    )
    verify_new_facts(draft, new_facts)
