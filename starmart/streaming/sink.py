"""An idempotent streaming sink that writes to a store.

All tables changed by a micro-batch are committed in one version, together with the batch ID. If Spark
replays the batch after a restart, the stored ID identifies it as already committed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.reshape import no_rows
from starmart.sources import scratch
from starmart.sources.store import Draft, Store

# Superseded data is retained for this many batches, for readers that still use an older snapshot.
VERSIONS_KEPT = 100


@dataclass(frozen=True)
class LiveTable:
    """The table ``name`` in ``store``, updated by ``apply_batch`` for each micro-batch of ``stream``.

    If ``fold`` is given, the table stores change records and ``fold`` reduces them to one row per key. Batches are then
    append-only, so their cost depends on batch size rather than table size. Changes are merged on read, and
    permanently during compaction.
    """

    stream: DataFrame
    store: Store
    name: str
    apply_batch: Callable[[Draft, DataFrame], None]
    fold: Callable[[DataFrame], DataFrame] = lambda df: df

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch. The stream does not need to be running."""
        return self.fold(self.store.read(self.name))

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint in the store.

        ``every`` is the trigger interval, e.g. ``"1 minute"``. If omitted, process all available data and stop.
        """
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self._publish
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{self.store.root}/_streams/{self.name}"
        ).start()

    def run(self, every: str | None = None) -> DataFrame:
        """Call :meth:`start`, wait for the stream to terminate and return the table."""
        query = self.start(every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if self.name not in self.store.snapshot().tables:
            # No files have arrived yet, so apply an empty batch to create the tables.
            with self.store.update() as draft:
                self.apply_batch(
                    draft, no_rows(self.store.spark, self.stream.schema.toDDL())
                )
        return self.read()

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.store.snapshot().marks.get(self.name, -1) >= batch_id:
            # The batch is already committed, but Spark only saves its state if it is fully evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch.released_afterwards(
            self.store.spark
        ), self.store.update() as draft:
            self.apply_batch(draft, batch_df)
            draft.merge_small_folders({self.name: self.fold})
            draft.marks[self.name] = batch_id
        self.store.reclaim(
            draft.version - VERSIONS_KEPT - 1, before=draft.version - VERSIONS_KEPT
        )


def upsert(
    draft: Draft,
    table: str,
    updates: DataFrame,
    partition_expr: Column,
    keys: list[str],
) -> None:
    """Upsert ``updates`` into ``table`` on ``keys``, rewriting only the affected partitions."""
    if table not in draft.tables:
        draft.append_partitions(table, updates, partition_expr)
        return
    updates.persist()
    try:
        affected_partitions = get_affected_partitions(updates, partition_expr)
        unchanged_df = draft.read(table, affected_partitions).join(
            updates, keys, "left_anti"
        )
        draft.replace_partitions(
            table,
            updates.unionByName(unchanged_df),
            partition_expr,
            affected_partitions,
        )
    finally:
        updates.unpersist()


def get_affected_partitions(df: DataFrame, partition_expr: Column) -> list[int]:
    """Collect the distinct partition values in ``df``. Every partitioning scheme here has a fixed partition count."""
    return [row[0] for row in df.select(partition_expr).distinct().collect()]
