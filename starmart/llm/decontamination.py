"""Detect benchmark passages in training documents with a positional inverted index.

The index is partitioned by document. Each segment covers a few megabytes of text, has its own posting lists and is
stored as one Parquet row. As a result, posting lists do not grow with the corpus, even for frequent terms, and neither
indexing nor searching shuffles postings. All terms are indexed, so one index can be reused for each new benchmark.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from starmart.llm.corpus import keyed, texts_by_key, exclude_keys
from starmart.llm.postings import SEGMENT_SCHEMA, Phrases, Segment, invert
from starmart.llm.workers import null_to_empty, ship_library, iter_text_chunks
from starmart.operators.ordered import prepare_ordered_groups, running_sum
from starmart.sources.scratch import materialize, new_scratch_path

_MATCH_SCHEMA = (
    "segment long, place long, doc_id long, item_id string, start long, end long"
)
# Rows are large, so the writer must check its buffer size after every row, and readers should load only a few at once.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. A match is ``window_words`` consecutive words of an item in order, or all of a shorter item.

    A ``slop`` of 0 requires an exact phrase match. Otherwise up to ``slop`` intervening words are allowed.
    Items are broadcast in blocks of ``block_bytes`` of text, plus at most one item. The index is scanned for each
    block sequentially, so only one block is in memory at a time.
    """

    window_words: int = 10
    slop: int = 0
    block_bytes: int = 4 * 1024 * 1024

    def __post_init__(self):
        if min(self.window_words, self.block_bytes) < 1 or self.slop < 0:
            raise ValueError(
                "A window and a block must not be empty, and the slop must not be negative."
            )


class PositionalIndex:
    """A persisted index. Input rows are keyed by ``segment`` and position (``place``), so ids may be null or repeat."""

    def __init__(self, spark: SparkSession, path: str):
        ship_library(spark)
        self.segments = spark.read.schema(f"{SEGMENT_SCHEMA}, segment long").parquet(
            path
        )

    @classmethod
    def build(
        cls,
        documents_df: DataFrame,
        path: str | None = None,
        segment_bytes: int = 4 * 1024 * 1024,
    ) -> "PositionalIndex":
        """Index ``doc_id`` and ``text`` and write the result to a new ``path``, by default in scratch space.

        Null text is treated as empty, and text longer than ``segment_bytes`` gets its own segment. Duplicate rows are
        indexed separately, other columns are ignored, and empty input produces an empty index.
        """
        spark = documents_df.sparkSession
        ship_library(spark)
        path = path or new_scratch_path(spark, "index")
        texts_df = documents_df.select(
            col("doc_id").cast("long"), null_to_empty("text").alias("text")
        )
        segments_df = texts_df.mapInArrow(
            lambda batches: map(invert, iter_text_chunks(batches, segment_bytes)),
            SEGMENT_SCHEMA,
        )
        segments_df.withColumn("segment", monotonically_increasing_id()).write.options(
            **_PARQUET_WRITE_OPTIONS
        ).parquet(path)
        return cls(spark, path)

    def matches(
        self, items_df: DataFrame, config: SearchConfig = SearchConfig()
    ) -> DataFrame:
        """Find occurrences of benchmark items (``item_id``, ``text``) in the indexed documents.

        Each match has ``doc_id``, ``item_id`` as a string, and word offsets ``start`` and ``end`` (exclusive).
        Overlapping matches of the same item are merged. An item with no words matches nothing.
        """
        spark = items_df.sparkSession
        block_results = []
        for block_df in _iter_item_blocks(items_df, config.block_bytes):
            phrases = spark.sparkContext.broadcast(
                Phrases.of(block_df.toArrow(), config.window_words)
            )
            matches_df = self.segments.mapInArrow(
                partial(_search_segments, phrases, config.slop), _MATCH_SCHEMA
            )
            block_results.append(materialize(matches_df, "matches"))
            phrases.destroy()
        return reduce(DataFrame.unionByName, block_results)

    def contamination(
        self, items_df: DataFrame, config: SearchConfig = SearchConfig()
    ) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit`` (matched word count) and sorted ``item_ids`` per indexed row.

        Item ids are deduplicated. Items with a null id count toward ``n_hit`` but are omitted from ``item_ids``.
        If there are no items, ``n_hit`` is 0 for every row.
        """
        hits = self.matches(items_df, config).groupBy("segment", "place")
        hits = hits.agg(
            _count_covered_words(sort_array(collect_set(struct("start", "end")))).alias(
                "n_hit"
            ),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        documents_df = self.segments.select(
            "segment",
            posexplode(arrays_zip("doc_ids", "word_counts")).alias("place", "row"),
        )
        return documents_df.join(hits, ["segment", "place"], "left").select(
            col("row.doc_ids").alias("doc_id"),
            col("row.word_counts").alias("n_words"),
            zeroifnull("n_hit").alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
        )


def drop_contaminated(
    documents_df: DataFrame, items_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the documents that match no benchmark item, unchanged. Rows sharing an id are checked independently."""
    keyed_df = keyed(documents_df)
    matches_df = PositionalIndex.build(texts_by_key(keyed_df)).matches(items_df, config)
    return exclude_keys(keyed_df, matches_df.select("doc_id").distinct())


def _iter_item_blocks(df: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    df = df.select(
        col("item_id").cast("string"), null_to_empty("text").alias("text")
    ).filter("text != ''")
    item_bytes = octet_length("text") + zeroifnull(octet_length("item_id"))
    if (df.agg(F.sum(item_bytes)).first()[0] or 0) <= block_bytes:
        yield df
        return
    ordered = prepare_ordered_groups(
        df.distinct().withColumn("content", xxhash64("text")),
        (),
        ["item_id", "content"],
    )
    blocks_df = ordered.running(through=running_sum(item_bytes)).rows
    blocks_df = materialize(
        blocks_df.withColumn("block", floor(col("through") / block_bytes)), "items"
    )
    for (block_id,) in blocks_df.select("block").distinct().toLocalIterator():
        yield blocks_df.filter(col("block") == block_id).select("item_id", "text")


def _search_segments(
    phrases: Broadcast, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, segment_id in enumerate(batch["segment"]):
            segment = Segment(batch.slice(row_index, 1))
            item_indices, starts, ends = segment.search(phrases.value, slop)
            doc_indices = segment.document_at(starts)
            yield pa.record_batch(
                {
                    "segment": pa.repeat(segment_id, len(doc_indices)),
                    "place": doc_indices,
                    "doc_id": segment.doc_ids.take(doc_indices),
                    "item_id": phrases.value.item_ids.take(item_indices),
                    "start": starts - segment.borders[doc_indices],
                    "end": ends - segment.borders[doc_indices],
                }
            )


def _count_covered_words(sorted_spans: Column) -> Column:
    def make_state(word_count: Column, max_end: Column) -> Column:
        return struct(word_count.alias("words"), max_end.alias("reach"))

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return make_state(
            acc["words"] + max_end - greatest(acc["reach"], span["start"]), max_end
        )

    zero = lit(0).cast("long")
    return aggregate(sorted_spans, make_state(zero, zero), merge_span)["words"]
