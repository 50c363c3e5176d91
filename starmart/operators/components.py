"""Distributed connected components using randomized graph contraction.

Each node selects the node with the lowest hash within two hops as its leader. The graph is contracted onto these
leaders, and the process repeats with new hashes. A star of any size contracts in one iteration and a path shrinks to
a third, so the number of iterations is logarithmic (based on Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from starmart.operators.joins import lookup, measure_bytes
from starmart.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, identified by an arbitrary member node."""
    edges = materialize(edges.toDF("a", "b"), "edges")
    size_bytes = measure_bytes(edges)
    leader_history: list[tuple[DataFrame, int]] = []
    for iteration in count():
        # There are at most two nodes per edge, which bounds the size of the leaders table.
        leaders = materialize(
            _select_leaders(edges, iteration, 2 * size_bytes), "leaders"
        )
        leader_history.append((leaders, 2 * size_bytes))
        edges = materialize(_contract_edges(edges, leaders, 2 * size_bytes), "edges")
        size_bytes = measure_bytes(edges)
        if size_bytes == 0:
            break

    components, size_bytes = leader_history.pop()
    for leaders, leaders_bytes in reversed(leader_history):
        components = _propagate_leaders(leaders, components, size_bytes)
        size_bytes = leaders_bytes
    return components.toDF("node", "component")


def _propagate_leaders(
    leaders: DataFrame, next_leaders: DataFrame, next_leaders_bytes: int
) -> DataFrame:
    """Remap each node's leader through ``next_leaders``, keeping the current leader if there is no match."""
    next_hop = next_leaders.toDF("leader", "next")
    joined = lookup(
        leaders,
        next_hop,
        ["leader"],
        "left",
        spread_by=["node"],
        table_bytes=next_leaders_bytes,
    )
    return joined.select("node", coalesce("next", "leader").alias("leader"))


def _select_leaders(edges: DataFrame, iteration: int, leaders_bytes: int) -> DataFrame:
    min_hash_leader = min_by("leader", xxhash64(lit(iteration), "leader")).alias(
        "leader"
    )
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    one_hop_candidates = directed_edges.select(
        "neighbour", explode(array("node", "neighbour")).alias("leader")
    )
    one_hop_leaders = one_hop_candidates.groupBy("neighbour").agg(min_hash_leader)
    return (
        lookup(
            directed_edges,
            one_hop_leaders,
            ["neighbour"],
            spread_by=["node"],
            table_bytes=leaders_bytes,
        )
        .groupBy("node")
        .agg(min_hash_leader)
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, leaders_bytes: int
) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup(
            edges,
            leaders.toDF(endpoint, f"to_{endpoint}"),
            [endpoint],
            spread_by=["a", "b"],
            table_bytes=leaders_bytes,
        )
    leader_edges = edges.filter(col("to_a") != col("to_b"))
    return leader_edges.select(
        least("to_a", "to_b").alias("a"), greatest("to_a", "to_b").alias("b")
    ).distinct()
