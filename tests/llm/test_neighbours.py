from dataclasses import replace

import numpy as np
import pytest

from starmart import settings
from starmart.llm import neighbours
from starmart.llm.neighbours import NeighbourIndex, StableHashes
from tests.llm import brute_force
from tests.llm.corpora import make_dataframe


@pytest.fixture(scope="module")
def vectors() -> dict[int, list[float]]:
    """Generate clusters of ten vectors with widely varying norms. The last third are duplicates of one vector."""
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(100, 32)), 10, axis=0) + 0.3 * rng.normal(
        size=(1000, 32)
    )
    return dict(
        enumerate(
            [
                *(points * 10 ** rng.uniform(-3, 3, (1000, 1))).tolist(),
                *[[1.0] * 32] * 500,
            ]
        )
    )


@pytest.fixture(scope="module")
def index(spark, vectors) -> NeighbourIndex:
    return NeighbourIndex.build(
        make_dataframe(spark, "embeddings", list(vectors.items())), sample_size=100
    )


@pytest.fixture(scope="module")
def queries(spark, vectors):
    return make_dataframe(spark, "embeddings", list(vectors.items())[::20])


@pytest.fixture(scope="module")
def found(index, queries) -> list:
    return sorted(index.search(queries).collect())


def test_recall_against_brute_force_with_exact_scores(found, vectors):
    expected = {
        query: brute_force.nearest(vectors, query, len(vectors))
        for query in range(0, 1500, 20)
    }
    assert [(row.query_id, row.rank) for row in found] == [
        (query, rank) for query in expected for rank in range(1, 6)
    ]
    assert all(
        row.score == pytest.approx(dict(expected[row.query_id])[row.vec_id], abs=1e-14)
        for row in found
    )
    assert (
        np.mean(
            [
                row.vec_id in dict(expected[row.query_id][:5])
                for row in found
                if row.query_id < 1000
            ]
        )
        >= 0.9
    )


def test_exact_search_matches_brute_force(index, queries, vectors):
    actual = sorted(index.search_exactly(queries).collect())
    expected = [
        vec_id
        for query in range(0, 1500, 20)
        for vec_id, _ in brute_force.nearest(vectors, query, 5)
    ]
    assert [row.vec_id for row in actual] == expected


def test_breaks_ties_between_duplicates_by_smallest_id(found):
    assert [row.vec_id for row in found if row.query_id == 1000] == [
        1001,
        1002,
        1003,
        1004,
        1005,
    ]
    assert [row.vec_id for row in found if row.query_id == 1480] == [
        1000,
        1001,
        1002,
        1003,
        1004,
    ]


def test_probes_scan_small_fraction_of_clustered_vectors(index, vectors):
    points = np.array(list(vectors.values()))[:1000]
    buckets = index.hashes.buckets(points)
    assert index.rows.count() == 1500 and index.sample_recall >= 0.98
    assert (
        np.mean(
            [
                np.isin(buckets, index.hashes.probe_sequence(query)).any(axis=1)
                for query in points[::50]
            ]
        )
        < 0.05
    )


def test_results_are_independent_of_tile_size(index, queries, found, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_BYTES", 4000)
    assert sorted(index.search(queries).collect()) == found


def test_prunes_shards_without_candidates_and_returns_same_results(
    spark, session_conf, vectors, queries, found, monkeypatch
):
    session_conf(settings.BROADCAST_BYTES, "10000")
    monkeypatch.setattr(neighbours, "TILE_BYTES", 10_000)
    index = NeighbourIndex.build(
        make_dataframe(spark, "embeddings", list(vectors.items())), sample_size=100
    )
    recorded_routes = []
    original_nearest = neighbours._nearest

    def spy_nearest(rows, routed_queries, *args):
        recorded_routes.append(routed_queries.select("id", "shard").collect())
        return original_nearest(rows, routed_queries, *args)

    monkeypatch.setattr(neighbours, "_nearest", spy_nearest)
    assert sorted(index.search(queries).collect()) == found

    rows = index.rows.collect()
    probes = {
        query: set(index.hashes.probe_sequence(np.array(vectors[query])))
        for query in range(0, 1500, 20)
    }
    expected = {
        (query, row.shard)
        for query in probes
        for row in rows
        if not probes[query].isdisjoint(row.buckets)
    }
    assert sorted(map(tuple, recorded_routes[0])) == sorted(expected)
    assert sum(query < 1000 for query, _ in expected) < 0.4 * 50 * index.shards


def test_earlier_probes_have_higher_hit_rate():
    rng = np.random.default_rng(2)
    hashes = StableHashes.draw(
        16, tables=8, functions=8, width=0.8, probes=1024, seed=0
    )
    points = rng.normal(size=(400, 16))
    neighbour_buckets = hashes.buckets(points + 0.3 * rng.normal(size=points.shape))
    sequences = [hashes.probe_sequence(point) for point in points]
    assert (
        set(sequences[0][:8]) == set(hashes.buckets(points[:1])[0])
        and len(set(sequences[0])) == 1024
    )
    hit_rates = np.mean(
        [
            np.isin(sequence, buckets)
            for sequence, buckets in zip(sequences, neighbour_buckets)
        ],
        axis=0,
    )
    assert (
        np.diff([chunk.mean() for chunk in np.split(hit_rates, [8, 32, 256])]) < 0
    ).all()


def test_ignores_invalid_rows_and_falls_back_to_full_scan_without_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [-1e-300, 0.0]),
        (4, [0.0, 1.0]),
        (4, [-1.0, 0.1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    df = make_dataframe(
        spark,
        "embeddings",
        [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1.0, 0.0])],
    )
    index = NeighbourIndex.build(df)
    zero_probe_index = replace(index, hashes=replace(index.hashes, probes=0))
    actual = sorted(
        zero_probe_index.search(df.filter("vec_id = 1 OR vec_id >= 10")).collect()
    )
    assert [tuple(row) for row in actual] == [
        (1, 1, 2, pytest.approx(0.5**0.5)),
        (1, 2, 4, 0),
        (1, 3, 3, -1),
    ]
