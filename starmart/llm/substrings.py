"""Exact substring deduplication with suffix automata, keeping the first occurrence in the corpus.

The reference set holds the first occurrence of all repeated text, split into shards of bounded size. Text is streamed
through a shard's suffix automaton, and a window is a duplicate wherever the matching statistic reaches the window
length. Overlapping duplicate windows are merged into maximal spans and removed.

Matching all text against all shards would take quadratic time, so text is routed by anchor. A window's anchor is its
minimizer, the word n-gram with the lowest hash; identical windows have identical anchors. Each pass works as follows:

1. Skip windows whose anchor is unique, since they cannot be duplicates. This covers nearly all of a clean corpus.
2. Add the windows around the first occurrence of each repeated anchor to the reference; they are first occurrences too.
3. Match the windows around later occurrences against the shard that holds the first. Automata for the hottest shards
   are broadcast (all of them if the reference is small). The remaining shards are joined with their candidate text.
4. Retry the few unmatched windows, which can only duplicate each other, in another pass with the whole window as the
   anchor. This resolves all of them unless hashes collide, in which case further passes run with new seeds.

Hashes are used only for routing. Words are removed only on an exact match.

Boilerplate and stitched-together text fragment every copy of a document into many short window ranges. A document's
ranges are therefore batched into one row per destination shard, with overlapping words stored only once.
"""

import pickle
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    floor,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from starmart.llm.corpus import keyed
from starmart.llm.suffix_automaton import SuffixAutomaton
from starmart.llm.words import NOT_SPACE, Words, hash_ngrams, byte_class_mask
from starmart.llm.workers import (
    CHUNK_BYTES,
    bounded_slices,
    null_to_empty,
    concat_ranges,
    ship_library,
    repartition_and_group,
    iter_text_chunks,
)
from starmart.operators.joins import (
    broadcast_if_small,
    lookup,
    estimate_row_bytes,
    salted_join,
)
from starmart.sources.scratch import materialize

# Windows are indexed by their first word. ``stretches`` holds half-open window ranges [start, stop) in document ``key``.
# A passage is a substring of that document starting at word offset ``origin``.
_WINDOW_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
_PASSAGES_TYPE = pa.list_(pa.struct({"origin": pa.int32(), "text": pa.binary()}))
_ANCHOR_SCHEMA = "anchor long, key long, origin int, start int, windows int"
_ROUTED_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "shard": pa.int64(),
        "is_reference": pa.bool_(),
        "words": pa.int64(),
        "stretches": _WINDOW_RANGES_TYPE,
        "text": pa.binary(),
    }
)
_MATCH_RESULT_SCHEMA = pa.schema(
    {"key": pa.int64(), "stretches": _WINDOW_RANGES_TYPE, "passages": _PASSAGES_TYPE}
)


def deduplicate_substrings(
    documents: DataFrame,
    window_words: int = 20,
    *,
    anchor_words: int = 8,
    shard_words: int = 40_000,
    broadcast_shards: int = 8,
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and the ``removed`` spans for each row.

    A word is removed if it falls in a window of ``window_words`` words that also starts earlier in the input, either in
    a document with a smaller id or in the same document. Words are split on ASCII whitespace and compared exactly.
    Trailing whitespace is removed with each span; all other whitespace is preserved. Null texts stay null. Null ids
    sort last, and among rows with the same id and text, all but one count as duplicates. Texts may have any length.
    Other columns are ignored, and empty input returns no rows.

    The remaining parameters affect performance only. Each automaton covers about ``shard_words`` words and uses roughly
    500 bytes per word in a task and 70 in a broadcast. At most ``broadcast_shards`` automata are broadcast, each
    covering no more than twice ``shard_words``.
    """
    ship_library(documents.sparkSession)
    keyed_df = keyed(documents.select("doc_id", "text")).select("key", "row.*")
    full_passage = struct(
        lit(0).alias("origin"), null_to_empty("text").cast("binary").alias("text")
    )
    pending_df = keyed_df.select("key", array(full_passage).alias("passages"))
    match_dfs = []
    for seed in count():
        anchor = min(anchor_words, window_words) if seed == 0 else window_words
        anchors_df = pending_df.mapInArrow(
            partial(_find_anchors, window_words, anchor, seed), _ANCHOR_SCHEMA
        )
        routes_df = _route_candidate_ranges(
            materialize(anchors_df, "anchors", "zstd"),
            home_words=max(1, shard_words // 8),
        )
        shards = 1 + _count_reference_words(routes_df, window_words) // shard_words
        extract_excerpts = partial(_extract_excerpt_batches, window_words, shards)
        routed_df = _join_window_ranges(pending_df, routes_df, "inner").mapInArrow(
            extract_excerpts, from_arrow_schema(_ROUTED_SCHEMA)
        )
        matches_df = _match_against_reference(
            materialize(routed_df, "routed", "zstd"),
            window_words,
            shards,
            shard_words,
            broadcast_shards,
        )
        match_dfs.append(matches_df)
        if matches_df.where(size("passages") > 0).isEmpty():
            break
        pending_df = _collect_by_document(matches_df, "passages")
    annotated_df = _join_window_ranges(
        keyed_df,
        _collect_by_document(reduce(DataFrame.unionByName, match_dfs), "stretches"),
        "left",
    )
    output_schema = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
    annotated_df = annotated_df.select(col("doc_id").cast("long"), "text", "stretches")
    return annotated_df.mapInArrow(partial(_remove_spans, window_words), output_schema)


def _route_candidate_ranges(anchors_df: DataFrame, home_words: int) -> DataFrame:
    """Return each document's window ranges that have a repeated anchor.

    ``home`` is the routing key: it identifies the block of text that contains the anchor's first occurrence.
    """
    position = struct("key", "start")
    first_seen_df = anchors_df.groupBy("anchor").agg(
        F.min(position).alias("first"), F.count("*").alias("weight")
    )
    first_seen_df = materialize(first_seen_df.where("weight > 1"), "anchors")
    joined_df = salted_join(
        anchors_df,
        first_seen_df.drop("weight"),
        ["anchor"],
        "inner",
        spread_by=["key", "start"],
        used=first_seen_df,
    )
    ranges_df = joined_df.select(
        "key",
        "origin",
        "start",
        (col("start") + col("windows")).alias("stop"),
        xxhash64("first.key", floor(col("first.start") / home_words)).alias("home"),
        (col("first") == position).alias("is_reference"),
    )
    # Gaps and islands: for adjacent ranges with the same destination, stop minus the running window count is constant.
    partition_cols = ["key", "origin", "home", "is_reference"]
    running_count = F.sum(col("stop") - col("start")).over(
        Window.partitionBy(partition_cols).orderBy("start")
    )
    islands = ranges_df.withColumn("skipped", col("stop") - running_count).groupBy(
        *partition_cols, "skipped"
    )
    merged_df = islands.agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    ranges_col = collect_list(struct("start", "stop", "home", "is_reference"))
    return materialize(
        merged_df.groupBy("key").agg(ranges_col.alias("stretches")), "stretches"
    )


def _count_reference_words(routes_df: DataFrame, window: int) -> int:
    reference_ranges = F.filter("stretches", lambda x: x.is_reference)
    word_count = aggregate(
        reference_ranges,
        lit(0).cast("long"),
        lambda acc, x: acc + x.stop - x.start + window - 1,
    )
    return routes_df.agg(zeroifnull(F.sum(word_count))).first()[0]


def _collect_by_document(matches_df: DataFrame, column: str) -> DataFrame:
    """Concatenate the arrays in ``column`` into one row per document, omitting documents with no entries."""
    grouped = matches_df.where(size(column) > 0).groupBy("key")
    return materialize(
        grouped.agg(flatten(collect_list(column)).alias(column)), column, "zstd"
    )


def _join_window_ranges(texts: DataFrame, ranges_df: DataFrame, how: str) -> DataFrame:
    """Join texts with their window ranges, broadcasting the ranges if small enough to avoid shuffling the texts."""
    num_fields = len(ranges_df.schema["stretches"].dataType.elementType)
    num_entries = ranges_df.agg(zeroifnull(F.sum(size("stretches") + 1))).first()[0]
    return texts.join(
        broadcast_if_small(ranges_df, num_entries * estimate_row_bytes(num_fields)),
        "key",
        how,
    )


def _match_against_reference(
    routed_df: DataFrame,
    window: int,
    shards: int,
    shard_words: int,
    broadcast_shards: int,
) -> DataFrame:
    """Split candidate windows into ranges that match the reference (``stretches``) and unmatched ``passages``."""
    spark = routed_df.sparkSession
    schema = from_arrow_schema(_MATCH_RESULT_SCHEMA)
    reference_df = routed_df.where("is_reference").select(
        "shard", "key", "stretches", "text"
    )
    candidates_df = routed_df.where("NOT is_reference").select(
        "shard", "key", "stretches", "text"
    )
    reference_words, candidate_words = (
        F.sum(when(cond, col("words")))
        for cond in (col("is_reference"), ~col("is_reference"))
    )
    shard_stats_df = materialize(
        routed_df.groupBy("shard").agg(
            reference_words.alias("size"), candidate_words.alias("weight")
        ),
        "loads",
    )

    broadcastable_df = shard_stats_df.where(col("size") <= 2 * shard_words)
    hot_shards = [
        row.shard
        for row in broadcastable_df.orderBy(desc("weight"), "shard")
        .limit(broadcast_shards)
        .collect()
    ]
    is_broadcast = col("shard").isin(hot_shards)
    hot_groups = repartition_and_group(
        reference_df.where(is_broadcast), len(hot_shards), "shard"
    )
    automata_df = hot_groups.applyInArrow(
        lambda shard: _build_serialized_automaton(shard, window),
        "shard long, automaton binary",
    )
    automata = spark.sparkContext.broadcast(dict(automata_df.collect()))
    matches_df = candidates_df.where(is_broadcast).mapInArrow(
        partial(_match_with_broadcast_automata, automata, window), schema
    )

    if shards > len(hot_shards):
        # Salt skewed shards and replicate their reference, so that no group exceeds a small multiple of the shard size.
        replicas_df = shard_stats_df.select(
            "shard", ceil(col("weight") / (10 * shard_words)).alias("copies")
        )

        def group_by_salted_shard(df: DataFrame, salt: Column) -> GroupedData:
            size_bytes = shards * estimate_row_bytes(2)
            with_replicas_df = lookup(
                df.where(~is_broadcast),
                replicas_df,
                ["shard"],
                spread_by=["key"],
                table_bytes=size_bytes,
            )
            return repartition_and_group(
                with_replicas_df.withColumn("copy", salt), shards, "shard", "copy"
            )

        reference_groups = group_by_salted_shard(
            reference_df, explode(sequence(lit(0), col("copies") - 1))
        )
        candidate_groups = group_by_salted_shard(
            candidates_df, pmod(xxhash64("key"), "copies")
        )
        cogroup_matches_df = reference_groups.cogroup(candidate_groups).applyInArrow(
            lambda shard, texts: _match_excerpts(
                [(_build_automaton(shard, window), texts)], window
            ),
            schema,
        )
        matches_df = matches_df.unionByName(cogroup_matches_df)
    matches_df = materialize(matches_df, "matches")
    automata.destroy()
    return matches_df


def _find_anchors(
    window: int, anchor: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows that share an anchor occurrence. Windows sharing an occurrence are distinct."""
    for chunk in iter_text_chunks(map(_explode_passages, batches)):
        words = Words.of(chunk["text"], NOT_SPACE)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = np.array(
            [xxh64_intdigest(word, seed) for word in vocabulary], np.uint64
        )
        ngram_hashes = hash_ngrams(word_hashes[words.ids], anchor)
        window_counts = np.maximum(words.counts - window + 1, 0)
        window_starts = concat_ranges(words.borders[:-1], window_counts)
        anchor_positions = _sliding_argmin(ngram_hashes, window - anchor + 1)[
            window_starts
        ]
        run_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
        row_indices = (
            np.searchsorted(words.borders, window_starts[run_starts], "right") - 1
        )
        anchors = ngram_hashes[anchor_positions[run_starts]]

        # Periodic text repeats the same anchor. Only the first run can be a first occurrence, so merge the later runs.
        same_as_previous = (anchors[1:] == anchors[:-1]) & (
            row_indices[1:] == row_indices[:-1]
        )
        keep_mask = np.ones(len(run_starts), bool)
        keep_mask[2:] = ~(same_as_previous[1:] & same_as_previous[:-1])
        run_starts = run_starts[keep_mask]
        row_indices = row_indices[keep_mask]
        anchors = anchors[keep_mask]

        passage_starts = chunk["origin"].to_numpy()[row_indices]
        yield pa.record_batch(
            {
                "anchor": anchors.view(np.int64),
                "key": chunk["key"].take(row_indices),
                "origin": passage_starts,
                "start": (
                    passage_starts
                    + window_starts[run_starts]
                    - words.borders[row_indices]
                ).astype(np.int32),
                "windows": np.diff(run_starts, append=len(window_starts)).astype(
                    np.int32
                ),
            }
        )


def _explode_passages(documents: pa.RecordBatch) -> pa.RecordBatch:
    passages = pa.RecordBatch.from_struct_array(documents["passages"].flatten())
    return passages.append_column(
        "key", documents["key"].take(documents["passages"].value_parent_indices())
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing only the upper 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & index_mask).astype(np.int64)


def _extract_excerpt_batches(
    window: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passages = batch["passages"]
        passage_bytes = pc.binary_length(passages.flatten().field("text"))
        row_bytes = np.bincount(
            passages.value_parent_indices(), passage_bytes, len(batch)
        ).astype(np.int64)
        for row_slice in bounded_slices(row_bytes, CHUNK_BYTES):
            excerpts = [
                row
                for document in batch[row_slice].to_pylist()
                for row in _iter_document_excerpts(document, window, shards)
            ]
            yield pa.RecordBatch.from_pylist(excerpts, _ROUTED_SCHEMA)


def _iter_document_excerpts(document: dict, window: int, shards: int) -> Iterator[dict]:
    """Yield one row per (``shard``, ``is_reference``) pair, with its sorted window ranges and the words they cover."""
    passages = {
        passage["origin"]: (passage["text"], _word_byte_offsets(passage["text"]))
        for passage in document["passages"]
    }
    passage_starts = sorted(passages)
    excerpts = defaultdict(lambda: ([], []))
    for window_range in sorted(document["stretches"], key=lambda x: x["start"]):
        start, stop = window_range["start"], window_range["stop"]
        ranges, fragments = excerpts[
            window_range["home"] % shards, window_range["is_reference"]
        ]
        passage_start = passage_starts[bisect_right(passage_starts, start) - 1]
        text, offsets = passages[passage_start]
        first_new_word = max(start, ranges[-1][1] + window - 1) if ranges else start
        fragments.append(
            text[
                offsets[first_new_word - passage_start] : offsets[
                    stop - passage_start + window - 1
                ]
            ]
        )
        if ranges and ranges[-1][1] == start:
            start = ranges.pop()[0]
        ranges.append((start, stop))
    for (shard, is_reference), (ranges, fragments) in excerpts.items():
        num_words = sum(stop - start + window - 1 for start, stop in ranges)
        yield dict(
            zip(
                _ROUTED_SCHEMA.names,
                (
                    document["key"],
                    shard,
                    is_reference,
                    num_words,
                    ranges,
                    b" ".join(fragments),
                ),
            )
        )


def _iter_range_slices(
    stretches: list[dict], window: int
) -> Iterator[tuple[int, slice]]:
    """Yield each window range's start in the document and the slice of the excerpt's words that it covers."""
    covered_end = skipped_words = 0
    for window_range in stretches:
        skipped_words += max(0, window_range["start"] - covered_end)
        covered_end = window_range["stop"] + window - 1
        yield window_range["start"], slice(
            window_range["start"] - skipped_words, covered_end - skipped_words
        )


def _build_automaton(shard: pa.Table, window: int) -> SuffixAutomaton:
    """Build a shard's automaton, adding ranges separately since a window between two may not be a first occurrence."""
    excerpts = zip(
        shard["stretches"].to_pylist(), map(bytes.split, shard["text"].to_pylist())
    )
    return SuffixAutomaton(
        words[word_slice]
        for ranges, words in excerpts
        for _, word_slice in _iter_range_slices(ranges, window)
    )


def _build_serialized_automaton(shard: pa.Table, window: int) -> pa.Table:
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "automaton": [pickle.dumps(_build_automaton(shard, window))],
        }
    )


def _match_with_broadcast_automata(
    automata: Broadcast, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match each chunk against the automata, deserializing one at a time. Large chunks amortize that cost."""
    for chunk in iter_text_chunks(batches, 16 * CHUNK_BYTES):
        shards = chunk["shard"].to_numpy()
        shard_inputs = (
            (pickle.loads(automata.value[shard]), chunk.filter(shards == shard))
            for shard in np.unique(shards)
        )
        yield from _match_excerpts(shard_inputs, window).to_batches()


def _match_excerpts(
    shard_inputs: Iterable[tuple[SuffixAutomaton, pa.Table | pa.RecordBatch]],
    window: int,
) -> pa.Table:
    """Match each table of excerpts against its automaton and return one row per document."""
    results = defaultdict(lambda: {"stretches": [], "passages": []})
    for automaton, excerpts in shard_inputs:
        for key, ranges, text in zip(
            *(excerpts[name].to_pylist() for name in ("key", "stretches", "text"))
        ):
            words = text.split()
            is_match_end = np.array(automaton.matching_statistics(words)) >= window
            for start, word_slice in _iter_range_slices(ranges, window):
                range_words = words[word_slice]
                is_duplicate = is_match_end[word_slice][window - 1 :]
                boundaries = (np.flatnonzero(np.diff(is_duplicate)) + 1).tolist()
                for run_start, run_stop in zip(
                    [0, *boundaries], [*boundaries, len(is_duplicate)]
                ):
                    if is_duplicate[run_start]:
                        results[key]["stretches"].append(
                            (start + run_start, start + run_stop)
                        )
                    else:
                        results[key]["passages"].append(
                            (
                                start + run_start,
                                b" ".join(
                                    range_words[run_start : run_stop + window - 1]
                                ),
                            )
                        )
    return pa.Table.from_pylist(
        [{"key": key} | result for key, result in results.items()], _MATCH_RESULT_SCHEMA
    )


def _remove_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        texts, word_counts, removed_spans = [], [], []
        for text, ranges in zip(
            chunk["text"].cast(pa.binary()).to_pylist(), chunk["stretches"].to_pylist()
        ):
            offsets, spans = _word_byte_offsets(text or b""), _merge_into_spans(
                ranges or [], window
            )
            boundaries = [
                0,
                *(offsets[word_index] for span in spans for word_index in span),
                None,
            ]
            texts.append(
                text
                and b"".join(
                    text[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                )
            )
            word_counts.append(len(offsets) - 1)
            removed_spans.append(spans)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": word_counts,
                "n_removed": [
                    sum(end - start for start, end in spans) for spans in removed_spans
                ],
                "removed": pa.array(
                    removed_spans,
                    pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
                ),
            }
        )


def _merge_into_spans(stretches: list[dict], window: int) -> list[tuple[int, int]]:
    spans = []
    for start, stop in sorted(
        (window_range["start"], window_range["stop"]) for window_range in stretches
    ):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, stop + window - 1))
    return spans


def _word_byte_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the length of the text."""
    is_word_byte = byte_class_mask(b" " + text, NOT_SPACE)
    return np.append(np.flatnonzero(is_word_byte[1:] & ~is_word_byte[:-1]), len(text))
