"""Approximate nearest neighbour search by cosine similarity, using multi-probe p-stable LSH.

For unit vectors, the highest cosine similarity is the smallest Euclidean distance. Each hash function projects a vector
onto a Gaussian direction and quantizes the result into slots; a table's bucket combines the slots of several functions
(Datar et al., 2004). A query also probes adjacent buckets, closest boundaries first, since those are the most likely to
contain a neighbour (Lv et al., "Multi-probe LSH", 2007). Candidates from all tables are merged and ranked by exact
cosine similarity.

The bucket width is tuned to a recall target. Rows are hash-partitioned into shards, which spreads a hot bucket across
all of them, and a directory maps each bucket to its shards. A query is routed only to shards that hold one of its
probed buckets, so its fan-out never exceeds its candidate count. Candidate lists are never shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cache
from heapq import heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from starmart.llm.corpus import lottery
from starmart.llm.workers import (
    matrix_to_lists,
    lists_to_matrix,
    concat_ranges,
    ship_library,
    repartition_and_group,
)
from starmart.operators.joins import lookup, estimate_row_bytes
from starmart.sources.scratch import materialize

# Approximate bytes of index data per task. The same budget applies separately to the task's queries.
TILE_BYTES = 32 * 1024 * 1024
# Number of bucket perturbations per table from which a query's probes are selected.
NUM_PERTURBATIONS = 128

_HASH_BATCH_SIZE = 512
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class StableHashes:
    """LSH functions for each table. A bucket key is the table's salt plus its slots weighted by ``multipliers``."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    salts: np.ndarray
    width: float
    probes: int

    @classmethod
    def draw(
        cls,
        dimension: int,
        tables: int,
        functions: int,
        width: float,
        probes: int,
        seed: int,
    ) -> "StableHashes":
        rng = np.random.default_rng(seed)
        directions = rng.normal(size=(dimension, tables * functions))
        shifts = rng.random((tables, functions))
        multipliers = rng.integers(2**62, size=(tables, functions))
        salts = rng.integers(2**62, size=tables)
        return cls(directions, shifts, multipliers, salts, width, probes)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._keys(self._positions(vectors))

    def probed_buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the :meth:`probe_sequence` of each vector."""
        return np.array([self.probe_sequence(vector) for vector in vectors])

    def probe_sequence(self, vector: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe across all tables, from most to least likely to contain a neighbour.

        A neighbour's projection is Gaussian around the query's, so buckets are ranked by the sum of squared distances
        to the slot boundaries crossed to reach them, smallest first.
        """
        positions = self._positions(vector[None])[0]
        boundary_distances = np.hstack([positions % 1, 1 - positions % 1])
        boundary_order = np.argsort(boundary_distances, axis=1)
        perturbations = _build_perturbation_sets(self.shifts.shape[1])
        costs = (
            np.take_along_axis(boundary_distances, boundary_order, axis=1) ** 2
            @ perturbations.T
        )
        table_idx, perturbation_idx = np.divmod(
            np.argsort(costs, axis=None)[: self.probes], len(perturbations)
        )
        key_deltas = np.take_along_axis(
            np.hstack([-self.multipliers, self.multipliers]), boundary_order, axis=1
        )
        return self._keys(positions)[table_idx] + (
            key_deltas[table_idx] * perturbations[perturbation_idx]
        ).sum(axis=1)

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        rescaled, norms = _rescale_vectors(vectors)
        projected = rescaled @ self.directions / (norms[:, None] * self.width)
        return projected.reshape(len(vectors), *self.shifts.shape) + self.shifts

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return (np.floor(positions).astype(np.int64) * self.multipliers).sum(
            axis=-1
        ) + self.salts


@dataclass(frozen=True)
class NeighbourIndex:
    """Sharded LSH index for nearest neighbour search.

    ``rows`` holds every valid vector with its ``buckets`` and ``shard``, and ``directory`` maps each ``bucket`` to its
    ``shards``. ``sample_recall`` is the recall measured on the tuning sample.
    """

    rows: DataFrame
    directory: DataFrame
    shards: int
    hashes: StableHashes
    sample_recall: float

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int = 5,
        target_recall: float = 0.98,
        *,
        tables: int = 48,
        functions: int = 14,
        probes: int = 1024,
        sample_size: int = 256,
        seed: int = 0,
    ) -> "NeighbourIndex":
        """Index ``vec_id`` and ``embedding``, tuned to reach ``target_recall`` on the ``k`` nearest neighbours.

        ``probes`` is the number of probes per query across all ``tables``, and ``functions`` is the number of hash
        functions per table. The bucket width is tuned on ``sample_size`` rows, with ground truth from a brute-force
        search over all rows. A row is dropped if its id or vector is null, if the vector is zero or has a null or
        non-finite component, or if its dimension differs from the most common one.
        """
        if not 0 < target_recall <= 1 or min(k, tables, functions, probes) < 1:
            raise ValueError(
                "The recall must lie above 0 and up to 1, and all counts must be positive."
            )
        ship_library(vectors.sparkSession)
        valid_vectors = _filter_valid_vectors(vectors)
        most_common = (
            valid_vectors.groupBy(size("vector").alias("length"))
            .count()
            .orderBy(desc("count"), "length")
            .first()
        )
        dimension = most_common.length if most_common else 1
        valid_vectors = _deduplicate_and_materialize(valid_vectors, dimension)
        initial_hashes = StableHashes.draw(
            dimension, tables, functions, 1.0, probes, seed
        )
        index_bytes = valid_vectors.count() * estimate_row_bytes(dimension + tables)
        num_shards = max(
            vectors.sparkSession.sparkContext.defaultParallelism,
            ceil(index_bytes / TILE_BYTES),
        )
        sharded = valid_vectors.withColumn(
            "shard", pmod(_row_hash(), lit(num_shards)).cast("int")
        )
        hashes, sample_recall = _tune_bucket_width(
            initial_hashes, sharded, num_shards, k, target_recall, sample_size
        )
        rows = _with_buckets(sharded, hashes.buckets)
        entries = rows.select("shard", explode("buckets").alias("bucket"))
        directory = materialize(
            entries.groupBy("bucket").agg(collect_set("shard").alias("shards")),
            "directory",
        )
        return cls(rows, directory, num_shards, hashes, sample_recall)

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each valid query.

        The result has ``query_id``, ``rank``, ``vec_id`` and the cosine similarity ``score``. Ties go to the smaller
        id, and a query never matches its own id. Rows that share an id are deduplicated, keeping the best score.
        Queries with fewer than ``k`` results fall back to brute-force search. Other columns are ignored. Returns no
        rows if there are no queries or the index is empty.
        """
        queries = _deduplicate_and_materialize(
            _filter_valid_vectors(queries), self.dimension
        )
        approximate = materialize(
            _nearest(self.rows, self._visits(queries), k, self.hashes), "neighbours"
        )
        complete_ids = approximate.filter(col("rank") == k).select("query_id")
        fallback_queries = materialize(
            queries.join(complete_ids, col("id") == col("query_id"), "anti"), "queries"
        )
        if fallback_queries.isEmpty():
            return approximate
        exact = _nearest(
            self.rows, _replicate_to_shards(fallback_queries, self.shards), k
        )
        return approximate.join(complete_ids, "query_id", "semi").unionByName(exact)

    def search_exactly(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Run a brute-force version of :meth:`search`. Use it on a few queries to measure recall."""
        return _nearest(
            self.rows,
            _replicate_to_shards(
                _deduplicate_and_materialize(
                    _filter_valid_vectors(queries), self.dimension
                ),
                self.shards,
            ),
            k,
        )

    @property
    def dimension(self) -> int:
        return len(self.hashes.directions)

    def _visits(self, queries: DataFrame) -> DataFrame:
        """Replicate each materialized query to every ``shard`` that holds one of its probed buckets."""
        queries = queries.withColumn("query", _row_hash())
        probed = _with_buckets(queries, self.hashes.probed_buckets)
        probes = probed.select("query", explode("buckets").alias("bucket"))
        probe_shards = lookup(probes, self.directory, ["bucket"], spread_by=["query"])
        routes = materialize(
            probe_shards.select("query", explode("shards").alias("shard")).distinct(),
            "routes",
        )
        return queries.join(routes, "query").drop("query")


def _replicate_to_shards(queries: DataFrame, num_shards: int) -> DataFrame:
    return queries.withColumn("shard", explode(sequence(lit(0), lit(num_shards - 1))))


def _row_hash() -> Column:
    return xxhash64("id", "vector")


def _deduplicate_and_materialize(valid_vectors: DataFrame, dimension: int) -> DataFrame:
    """Materialize the distinct rows whose vectors have the given dimension.

    Distinct rows hash evenly across partitions, even if they share an id or a vector.
    """
    return materialize(
        valid_vectors.filter(size("vector") == dimension).distinct(), "vectors"
    )


def _with_buckets(
    rows: DataFrame, bucket_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _HASH_BATCH_SIZE):
                chunk = batch.slice(start, _HASH_BATCH_SIZE)
                yield chunk.append_column(
                    "buckets",
                    matrix_to_lists(bucket_fn(lists_to_matrix(chunk["vector"]))),
                )

    return materialize(
        rows.mapInArrow(
            add_buckets, f"{rows.schema.toNullable().toDDL()}, buckets array<long>"
        ),
        "buckets",
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    return rows.filter(
        isnotnull("id") & is_finite & exists("vector", lambda component: component != 0)
    )


def _tune_bucket_width(
    hashes: StableHashes,
    rows: DataFrame,
    num_shards: int,
    k: int,
    target_recall: float,
    sample_size: int,
) -> tuple[StableHashes, float]:
    """Return the hashes with the smallest width that reaches ``target_recall`` on a sample, and their recall."""
    sampled_rows = (
        rows.select("id", "vector").orderBy(lottery("id", "vector")).limit(sample_size)
    )
    sample = materialize(sampled_rows.dropDuplicates(["id"]), "sample")
    ground_truth = _nearest(rows, _replicate_to_shards(sample, num_shards), k).join(
        sample.toDF("query_id", "query"), "query_id"
    )
    # At most ``sample_size * k`` pairs.
    pairs = rows.join(
        broadcast(ground_truth), col("id") == col("vec_id")
    ).dropDuplicates(["query_id", "vec_id"])
    pairs = pairs.select("query", "vector", "score").toArrow()
    if not len(pairs):
        return hashes, 1.0

    queries, query_indices = np.unique(
        lists_to_matrix(pairs["query"]), axis=0, return_inverse=True
    )
    neighbours = lists_to_matrix(pairs["vector"])

    @cache
    def measure_recall(width: float) -> float:
        trial = replace(hashes, width=width)
        probed = [set(trial.probe_sequence(query).tolist()) for query in queries]
        hits = [
            not probed[i].isdisjoint(keys)
            for i, keys in zip(query_indices, trial.buckets(neighbours).tolist())
        ]
        return float(np.mean(hits))

    distances = np.sqrt(np.maximum(2 - 2 * pairs["score"].to_numpy(), 0))
    low = max(float(np.quantile(distances, target_recall)), 0.01)
    high = 2 * low
    while measure_recall(high) < target_recall:
        low, high = high, 2 * high
    while high > 1.03 * low:
        mid = (low * high) ** 0.5
        low, high = (mid, high) if measure_recall(mid) < target_recall else (low, mid)
    return replace(hashes, width=high), measure_recall(high)


def _iter_candidates(
    shard: pa.Table, queries: np.ndarray, hashes: StableHashes | None
) -> Iterator[tuple[int, np.ndarray | slice]]:
    """Yield each query's index with the distinct row indices in its probed buckets, or all rows if ``hashes`` is None.

    Probes are recomputed here rather than shuffled, since they are many times larger than the query itself.
    """
    if hashes is None:
        yield from ((query_idx, slice(None)) for query_idx in range(len(queries)))
        return
    buckets = lists_to_matrix(shard["buckets"])
    order = np.argsort(buckets, axis=None)
    keys = buckets.ravel()[order]
    row_indices = order // buckets.shape[1]
    for query_idx, query in enumerate(queries):
        probes = np.sort(hashes.probe_sequence(query))
        starts = keys.searchsorted(probes)
        is_candidate = np.zeros(len(shard), bool)
        is_candidate[
            row_indices[
                concat_ranges(starts, keys.searchsorted(probes, "right") - starts)
            ]
        ] = True
        yield query_idx, np.flatnonzero(is_candidate)


def _nearest(
    rows: DataFrame, visits: DataFrame, k: int, hashes: StableHashes | None = None
) -> DataFrame:
    """Search each ``shard`` with the queries routed to it in ``visits``, and merge the top ``k`` results per query.

    Queries for a hot shard are split into blocks to handle skew, and only that shard is replicated across them.
    """
    num_blocks = F.ceil(F.sum(8 * size("vector")) / TILE_BYTES).alias("blocks")
    shard_loads = materialize(visits.groupBy("shard").agg(num_blocks), "loads")
    num_shards, num_tiles = shard_loads.agg(
        count("*"), zeroifnull(F.sum("blocks"))
    ).first()

    def group_by_tile(df: DataFrame, block: Column) -> GroupedData:
        with_loads = lookup(
            df,
            shard_loads,
            ["shard"],
            spread_by=["id", "vector"],
            table_bytes=num_shards * estimate_row_bytes(2),
        )
        return repartition_and_group(
            with_loads.withColumn("block", block).drop("blocks"),
            num_tiles,
            "shard",
            "block",
        )

    index_groups = group_by_tile(rows, explode(sequence(lit(0), col("blocks") - 1)))
    query_groups = group_by_tile(visits, pmod(_row_hash(), "blocks"))
    shard_results = index_groups.cogroup(query_groups).applyInArrow(
        lambda shard, query_block: _search_shard(shard, query_block, k, hashes),
        _RESULT_SCHEMA,
    )
    best_scores = shard_results.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, hashes: StableHashes | None
) -> pa.Table:
    results = {
        "query_id": [np.empty(0, np.int64)],
        "vec_id": [np.empty(0, np.int64)],
        "score": [np.empty(0)],
    }
    if len(shard) and len(query_block):
        ids = shard["id"].to_numpy()
        query_ids = query_block["id"].to_numpy()
        vectors, norms = _rescale_vectors(lists_to_matrix(shard["vector"]))
        queries, query_norms = _rescale_vectors(lists_to_matrix(query_block["vector"]))
        # Keep enough top rows to get k distinct ids besides the query's own, even with duplicate ids.
        top_n = k + 1 + len(ids) - len(np.unique(ids))
        for query_idx, candidates in _iter_candidates(shard, queries, hashes):
            query_id = query_ids[query_idx]
            query = queries[query_idx]
            query_norm = query_norms[query_idx]
            # Unlike a matrix product, einsum sums every row in the same order, so equal vectors tie exactly.
            scores = np.einsum("ij,j->i", vectors[candidates], query) / (
                norms[candidates] * query_norm
            )
            threshold = (
                np.partition(scores, -top_n)[-top_n] if len(scores) > top_n else -np.inf
            )
            keep_mask = (scores >= threshold) & (ids[candidates] != query_id)
            top_ids = ids[candidates][keep_mask]
            scores = scores[keep_mask]
            order = np.lexsort([top_ids, -scores])
            top_k = order[np.sort(np.unique(top_ids[order], return_index=True)[1])[:k]]
            for column, values in zip(
                results.values(),
                (np.full(len(top_k), query_id), top_ids[top_k], scores[top_k]),
            ):
                column.append(values)
    return pa.table({name: np.concatenate(chunks) for name, chunks in results.items()})


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled vectors and their L2 norms.

    Scaling by powers of two is exact and avoids overflow and underflow when squaring.
    """
    rescaled = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return rescaled, np.sqrt(np.einsum("ij,ij->i", rescaled, rescaled))


@cache
def _build_perturbation_sets(functions: int) -> np.ndarray:
    """Build the perturbation sets with the lowest expected cost, one per row; column j is the j-th nearest boundary.

    The j-th nearest and j-th farthest boundaries belong to the same hash function, so a set cannot contain both.
    """
    rank = np.arange(1, functions + 1)
    near_costs = rank * (rank + 1) / (4 * (functions + 1) * (functions + 2))
    expected_costs = np.concatenate(
        [near_costs, (1 - rank / (functions + 1) + near_costs)[::-1]]
    )
    perturbations = [()]
    heap = [(expected_costs[0], (0,))]
    while heap and len(perturbations) < NUM_PERTURBATIONS:
        _, boundaries = heappop(heap)
        if not any(
            2 * functions - 1 - boundary in boundaries for boundary in boundaries
        ):
            perturbations.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < 2 * functions:
            for successor in (
                (*boundaries[:-1], next_boundary),
                (*boundaries, next_boundary),
            ):
                heappush(heap, (expected_costs[list(successor)].sum(), successor))
    return np.array(
        [
            [boundary in boundaries for boundary in range(2 * functions)]
            for boundaries in perturbations
        ]
    )
