"""SimHash near-duplicate detection with an exact Hamming distance search.

Distinct fingerprints are grouped into tiles, and each pair of tiles is compared with a vectorized XOR and popcount in
numpy. The popcounts of two fingerprints differ by at most their Hamming distance, so popcount serves as a blocking key:
all fingerprints in a tile share it, and tile pairs whose popcounts differ by more than the radius are never generated.

A single popcount prunes only two thirds of all pairs. The same bound holds for the sum of popcount differences over
disjoint bit fields, and each additional field prunes most of the remaining pairs. Larger corpora therefore use as many
fields as possible while keeping tiles well filled. The number of fields affects performance only, never the result.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat
from math import comb, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starmart import settings
from starmart.llm.corpus import keyed, texts_by_key, exclude_keys
from starmart.llm.workers import map_texts, ship_library
from starmart.operators.components import connected_components
from starmart.operators.joins import broadcast_if_small, lookup, estimate_row_bytes
from starmart.sources.scratch import materialize

SEED = 42
MAX_FIELDS = 16
# Maximum number of neighboring blocking keys that a tile is replicated to, regardless of the radius.
MAX_STEPS = 320


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each input row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits, and ``component_id`` is the
    smallest id in the connected component. Texts without words have fingerprint 0 and are matched normally. Rows with
    null ids still connect other rows; ``component_id`` is null only if every id in the component is null. Texts are
    never truncated, and duplicate rows are preserved. Other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    fingerprint_col = map_texts(
        spark, partial(_compute_fingerprints, shingle_words), col("text"), "long"
    )
    fingerprints_df = materialize(
        documents.select("doc_id", fingerprint_col.alias("fingerprint")), "fingerprints"
    )
    stats_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), count("*").alias("weight")
    )
    distinct_df = materialize(stats_df, "fingerprints")
    size_bytes = distinct_df.count() * estimate_row_bytes(3)

    components_df = connected_components(
        link_similar_fingerprints(distinct_df, radius, tile_size)
    ).toDF("fingerprint", "component")
    linked_df = materialize(
        distinct_df.join(broadcast_if_small(components_df, size_bytes), "fingerprint"),
        "linked",
    )
    min_ids_df = linked_df.groupBy("component").agg(F.min("first").alias("leader"))
    members_df = lookup(
        linked_df,
        min_ids_df,
        ["component"],
        spread_by=["fingerprint"],
        table_bytes=size_bytes,
    )
    labels_df = distinct_df.join(
        broadcast_if_small(members_df.select("fingerprint", "leader"), size_bytes),
        "fingerprint",
        "left",
    )
    labels_df = labels_df.select(
        "fingerprint", coalesce("leader", "first").alias("component_id")
    )
    labeled_df = lookup(
        fingerprints_df,
        labels_df,
        ["fingerprint"],
        spread_by=["doc_id"],
        table_bytes=size_bytes,
        key_weights=distinct_df,
    )
    return labeled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the smallest id, nulls last."""
    keyed_df = keyed(documents)
    groups_df = find_near_duplicate_groups(
        texts_by_key(keyed_df), shingle_words, radius
    )
    return exclude_keys(
        keyed_df, groups_df.filter("doc_id != component_id").select("doc_id")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed long: a strict bitwise majority over shingle XXH64 hashes, including duplicates.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with too few words forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(votes > len(hashes) // 2).view(np.int64)[0])


def link_similar_fingerprints(
    distinct_df: DataFrame, radius: int, tile_size: int = 1024
) -> DataFrame:
    """Return edges (``a``, ``b``) between similar values in a materialized table of distinct ``fingerprint`` values.

    The edges yield the same connected components as all pairs within ``radius`` bits. Each tile pair emits only a
    spanning forest of its matches, which avoids one edge per pair in large clusters of near-duplicates.
    """
    spark = distinct_df.sparkSession
    ship_library(spark)
    num_fingerprints = distinct_df.count()
    boundaries = _choose_field_boundaries(num_fingerprints, radius, tile_size)
    popcounts_df = distinct_df.select(
        "fingerprint",
        _population_counts(col("fingerprint"), boundaries).alias("counts"),
    )
    block_sizes_df = popcounts_df.groupBy("counts").agg(
        ceil(count("*") / tile_size).alias("parts"), count("*").alias("weight")
    )
    block_sizes_df = materialize(block_sizes_df, "tiles")
    size_bytes = block_sizes_df.count() * estimate_row_bytes(3)
    with_sizes_df = lookup(
        popcounts_df,
        block_sizes_df,
        ["counts"],
        spread_by=["fingerprint"],
        table_bytes=size_bytes,
        key_weights=block_sizes_df,
    )
    tile_index = pmod(xxhash64("fingerprint"), col("parts")).alias("part")
    tiles_df = materialize(
        with_sizes_df.groupBy("counts", tile_index).agg(
            collect_list("fingerprint").alias("tile")
        ),
        "tiles",
    )

    # Probe only non-negative blocking key deltas, so that each tile pair is generated once.
    delta_col = explode(lit(_popcount_deltas(boundaries, radius)))
    probes_df = tiles_df.toDF("from_counts", "from_part", "visitor").withColumn(
        "step", delta_col
    )
    probes_df = probes_df.withColumn("counts", col("from_counts") + col("step"))
    probes_df = lookup(
        probes_df,
        block_sizes_df,
        ["counts"],
        spread_by=["from_counts", "from_part"],
        table_bytes=size_bytes,
    )
    first_tile_index = when(col("step") == 0, col("from_part")).otherwise(0)
    probes_df = probes_df.select(
        "visitor",
        "counts",
        explode(sequence(first_tile_index, col("parts") - 1)).alias("part"),
    )
    num_partitions = min(
        settings.get_shuffle_partitions(spark), 1 + num_fingerprints // tile_size
    )
    pairs_df = probes_df.repartition(num_partitions, "counts", "part").join(
        tiles_df.hint("shuffle_hash"), ["counts", "part"]
    )
    return pairs_df.select("visitor", "tile").mapInArrow(
        partial(_compare_tiles, radius), "a long, b long"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array([fingerprint(text, shingle_words) for text in encoded], pa.int64())


def _choose_field_boundaries(
    num_fingerprints: int, radius: int, tile_size: int
) -> list[int]:
    """Return the finest even split of 64 bits within ``MAX_STEPS`` whose expected block size fills a quarter tile."""
    for num_fields in range(MAX_FIELDS, 1, -1):
        boundaries = [64 * field // num_fields for field in range(num_fields + 1)]
        collision_prob = prod(
            comb(2 * width, width) / 4**width for width in np.diff(boundaries).tolist()
        )
        num_deltas = (
            sum(2**k * comb(num_fields, k) * comb(radius, k) for k in range(radius + 1))
            // 2
        )
        if (
            num_fingerprints * collision_prob >= tile_size / 4
            and num_deltas <= MAX_STEPS
        ):
            return boundaries
    return [0, 64]


def _place_values(boundaries: list[int]) -> list[int]:
    """Return the place values used to pack the per-field popcounts as digits of a single blocking key."""
    base = int(np.diff(boundaries).max()) + 1
    return [base**field for field in range(len(boundaries) - 1)]


def _population_counts(value: Column, boundaries: list[int]) -> Column:
    fields = (
        shiftrightunsigned(shiftleft(value, 64 - end), 64 - end + start)
        for start, end in pairwise(boundaries)
    )
    return sum(
        bit_count(field).cast("long") * place_value
        for field, place_value in zip(fields, _place_values(boundaries))
    )


def _popcount_deltas(boundaries: list[int], radius: int) -> list[int]:
    """Return the non-negative blocking key deltas that can result from flipping at most ``radius`` bits."""
    deltas = {0}
    for _ in range(radius):
        deltas |= {
            delta + sign * place_value
            for delta in deltas
            for place_value in _place_values(boundaries)
            for sign in (1, -1)
        }
    return sorted(delta for delta in deltas if delta >= 0)


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for probe_tile, tile in zip(batch["visitor"], batch["tile"]):
            left = probe_tile.values.to_numpy()
            right = tile.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_indices, right_indices = np.divmod(
                np.flatnonzero(distances <= radius), len(right)
            )
            if len(left_indices):
                edges.append(_spanning_forest(left[left_indices], right[right_indices]))
        yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["a", "b"])


def _spanning_forest(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 2 x N array of edges from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    non_root_mask = nodes[roots] != nodes
    return np.stack([nodes[non_root_mask], nodes[roots[non_root_mask]]])
