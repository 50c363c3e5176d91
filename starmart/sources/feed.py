"""Deduplicate the at-least-once trade feed against a message log, so each message is processed exactly once.

Unlike watermarked state, the log detects duplicates however late they arrive. It is partitioned by id range.
Ids increase in arrival order, so a batch reads the latest partition, plus one for each very old redelivery.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from starmart.operators.joins import lookup
from starmart.sources.store import Draft, Snapshot

IDS_PER_PARTITION = 1_000_000
# Partition numbers wrap around, so sparse ids cannot each create their own directory.
LOG_PARTITIONS = 256


def filter_new_messages(
    snapshot: Snapshot, message_log: str, messages: DataFrame
) -> DataFrame:
    """Deduplicate messages by ``message_id`` and drop those already in the ``message_log`` table."""
    deduplicated = messages.dropDuplicates(["message_id"])
    if message_log not in snapshot.tables:
        return deduplicated
    return lookup(
        deduplicated,
        read_logged_ids_in_range(snapshot, message_log, messages),
        ["message_id"],
        "anti",
        spread_by=["message_id"],
    )


def read_logged_ids_in_range(
    snapshot: Snapshot, message_log: str, messages: DataFrame
) -> DataFrame:
    """Read the logged ids between the minimum and maximum id of ``messages`` in each log partition."""
    id_ranges = (
        messages.groupBy(_log_partition())
        .agg(F.min("message_id"), F.max("message_id"))
        .collect()
    )
    in_range = reduce(
        or_,
        (col("message_id").between(min_id, max_id) for _, min_id, max_id in id_ranges),
        lit(False),
    )
    return (
        snapshot.read(message_log, [partition for partition, _, _ in id_ranges])
        .filter(in_range)
        .select("message_id")
    )


def append_to_message_log(
    draft: Draft, message_log: str, entries: DataFrame
) -> DataFrame:
    """Append entries with a ``message_id`` column to the log and return the stored rows."""
    return draft.append_partitions(message_log, entries, _log_partition())


def _log_partition() -> Column:
    return pmod(expr(f"message_id DIV {IDS_PER_PARTITION}"), lit(LOG_PARTITIONS))
