"""Pack examples into training sequences under three simultaneous limits: tokens, segments and loss tokens.

This is vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for vector
bin packing", 2011). Sequences are filled one at a time. Among the pieces that fit, the packer picks the one whose
demand vector has the largest dot product with the remaining capacity, so a sequence that is low on one resource favours
pieces that use the others.

Examples are hash-partitioned into pools of bounded size, which are packed independently. Planning shuffles only the
example sizes, and the result does not depend on the input partitioning.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zeroifnull,
)

from starmart.llm.arrays import bind
from starmart.llm.corpus import keyed
from starmart.llm.tokens import CHUNK_BYTES, ID_TYPE, encoder_of
from starmart.llm.workers import (
    sizes_to_offsets,
    ship_library,
    repartition_and_group,
    iter_text_chunks,
)
from starmart.operators.joins import broadcast_if_small, estimate_row_bytes
from starmart.operators.ordered import WindowFrame, prepare_ordered_groups, running_sum
from starmart.sources.scratch import materialize

_ENCODED_SCHEMA = (
    "key long, doc_id long, prompt_tokens long, doc_tokens long, ids binary"
)
_PIECE_FIELDS = ("start", "length", "loss_tokens", "sequence", "offset")
_PLAN_SCHEMA = f"pool long, key long, pieces array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>"


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


def pack_examples(
    examples: DataFrame,
    tokenizer: Broadcast,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    *,
    prompt: str | None = None,
    pool_examples: int = 4096,
) -> DataFrame:
    """Tokenize and pack rows of ``doc_id`` and ``text``, returning one row per piece.

    An example consists of the token ids of the optional ``prompt`` column, then those of ``text``, then ``end_id``.
    All tokens except the prompt contribute to the loss. An example is split only if it exceeds a limit on its own, in
    which case its pieces are as long as the limits allow. A null text or prompt is treated as empty. Rows with null or
    duplicate ids are packed like any other. Among pieces with equal demands, the smaller id is placed first. Other
    columns are ignored, and empty input returns no rows.

    Each piece has ``doc_id``, ``start`` within its example, ``length``, ``loss_tokens`` (the number of trailing tokens
    that contribute to the loss), ``doc_tokens``, a contiguous zero-based ``sequence_id``, its ``offset`` within that
    sequence, and its token ``ids``.
    """
    ship_library(examples.sparkSession)
    rows = keyed(
        examples.select(
            "doc_id", "text", (col(prompt) if prompt else lit("")).alias("prompt")
        )
    )
    rows = rows.select(
        "key", col("row.doc_id").cast("long").alias("doc_id"), "row.prompt", "row.text"
    )
    encoded = materialize(
        rows.mapInArrow(partial(_encode_examples, tokenizer, end_id), _ENCODED_SCHEMA),
        "tokens",
        "zstd",
    )

    num_examples, num_tokens = encoded.agg(
        count("*"), zeroifnull(F.sum("doc_tokens"))
    ).first()
    plan = _plan_packing(
        encoded, limits, pools=max(1, -(-num_examples // pool_examples))
    )
    max_pieces = num_examples + num_tokens // min(limits.tokens, limits.loss_tokens)
    placed = encoded.join(
        broadcast_if_small(
            plan,
            num_examples * estimate_row_bytes(3) + max_pieces * estimate_row_bytes(5),
        ),
        "key",
    )

    def with_ids(piece: Column, ids: Column) -> Column:
        byte_offset, num_bytes = (
            (piece[name] * ID_TYPE.itemsize).cast("int") for name in ("start", "length")
        )
        return piece.withField("ids", substring(ids, byte_offset + 1, num_bytes))

    pieces = bind(
        col("ids"), lambda ids: transform("pieces", lambda piece: with_ids(piece, ids))
    )
    sequence_id = (col("first_sequence") + col("sequence")).alias("sequence_id")
    return placed.select(
        "doc_id", "doc_tokens", "first_sequence", inline(pieces)
    ).select(
        "doc_id",
        "start",
        "length",
        "loss_tokens",
        "doc_tokens",
        sequence_id,
        "offset",
        "ids",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its unpadded ``ids`` and the ``segments`` for attention and loss masks."""
    piece = struct("offset", "length", "loss_tokens", "doc_id", "start", "ids")
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "segments"
        ),
    )


def place_pieces(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a sequence and offset to each piece in a pool. Pieces with equal demands are placed in input order."""
    capacity = np.array(astuple(limits))
    demands = np.column_stack([lengths, np.ones_like(lengths), loss_tokens])
    if (demands > capacity).any():
        raise ValueError("A piece exceeds the limits on its own.")
    # Pieces with the same shape are interchangeable, so score only the distinct shapes, which are sorted by length.
    shapes, shape_indices, pending_counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    queue = np.argsort(shape_indices, kind="stable")
    queue_ends = pending_counts.cumsum()
    shape_lengths, _, shape_loss_tokens = shapes.T.copy()
    # Weight each resource by its mean demand in the pool; demands and remaining space are normalized by capacity.
    weighted = shapes / capacity * (demands.mean(axis=0) / capacity) / capacity

    sequences = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    sequence = 0
    remaining = capacity.copy()
    num_placed = 0
    while num_placed < len(lengths):
        num_candidates = (
            shape_lengths.searchsorted(remaining[0], "right") if remaining[1] else 0
        )
        scores = (weighted[:num_candidates] @ remaining) * (
            shape_loss_tokens[:num_candidates] <= remaining[2]
        )
        if not num_candidates or not scores[best := scores.argmax()]:
            sequence = sequence + 1
            remaining = capacity.copy()
            continue
        piece_idx = queue[queue_ends[best] - pending_counts[best]]
        sequences[piece_idx], offsets[piece_idx] = (
            sequence,
            limits.tokens - remaining[0],
        )
        remaining -= shapes[best]
        pending_counts[best] -= 1
        if not pending_counts[best]:
            weighted[best] = 0
        num_placed += 1
    return sequences, offsets


def _encode_examples(
    tokenizer: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = encoder_of(*tokenizer.value)
    for chunk in iter_text_chunks(batches, CHUNK_BYTES, ["prompt", "text"]):
        prompt_ids = encoder.encode(chunk["prompt"])
        ids = pc.binary_join_element_wise(
            prompt_ids, encoder.encode(chunk["text"], end_id), b""
        )
        counts = [
            pc.binary_length(arr).to_numpy().astype(np.int64) // ID_TYPE.itemsize
            for arr in (prompt_ids, ids)
        ]
        names = ["key", "doc_id", "prompt_tokens", "doc_tokens", "ids"]
        yield pa.record_batch([chunk["key"], chunk["doc_id"], *counts, ids], names)


def _plan_packing(sizes: DataFrame, limits: SequenceLimits, pools: int) -> DataFrame:
    """Build the packing plan: the ``pieces`` of each ``key`` and the ``first_sequence`` id of its pool."""
    ship_library(sizes.sparkSession)
    pooled = sizes.select(
        pmod(xxhash64("key"), lit(pools)).alias("pool"),
        "key",
        "doc_tokens",
        "prompt_tokens",
    )
    packed = repartition_and_group(pooled, pools, "pool").applyInArrow(
        lambda pool: _pack_pool(pool, limits), _PLAN_SCHEMA
    )
    plan = materialize(packed, "packing")
    counts = plan.groupBy("pool").agg(
        (F.max(array_max("pieces.sequence")) + 1).alias("sequences")
    )
    cumulative = prepare_ordered_groups(counts, (), ["pool"], at_most=pools).running(
        before=running_sum("sequences", WindowFrame.BEFORE)
    )
    pool_offsets = cumulative.rows.select(
        "pool", zeroifnull("before").alias("first_sequence")
    )
    return plan.join(
        broadcast_if_small(pool_offsets, pools * estimate_row_bytes(2)), "pool"
    ).drop("pool")


def _pack_pool(pool: pa.Table, limits: SequenceLimits) -> pa.Table:
    pool = pool.sort_by("key")
    sizes = zip(pool["doc_tokens"].to_pylist(), pool["prompt_tokens"].to_pylist())
    splits = [
        list(_split_example(doc_tokens, prompt_tokens, limits))
        for doc_tokens, prompt_tokens in sizes
    ]
    starts, lengths, loss_tokens = np.array(
        [piece for example in splits for piece in example]
    ).T.copy()
    fields = [starts, lengths, loss_tokens, *place_pieces(lengths, loss_tokens, limits)]
    list_offsets = sizes_to_offsets([len(example) for example in splits]).astype(
        np.int32
    )
    pieces = pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(fields, _PIECE_FIELDS)
    )
    return pa.table({"pool": pool["pool"], "key": pool["key"], "pieces": pieces})


def _split_example(
    doc_tokens: int, prompt_tokens: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, length, loss_tokens)`` for each piece of an example."""
    start = 0
    while start < doc_tokens:
        remaining_prompt_tokens = max(0, prompt_tokens - start)
        length = min(
            doc_tokens - start,
            limits.tokens,
            remaining_prompt_tokens + limits.loss_tokens,
        )
        yield start, length, max(0, length - remaining_prompt_tokens)
        start += length
