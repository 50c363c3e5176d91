"""Test the generic operators against brute-force results on skewed inputs where one key has a third of the rows."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations_with_replacement

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from starmart import settings
from starmart.operators.components import connected_components
from starmart.operators.edit_distance import find_pairs_within_distance
from starmart.operators.joins import lookup, measure_bytes
from starmart.operators.nearest_sets import find_nearest_sets
from starmart.operators.ordered import (
    WindowFrame,
    add_surrogate_key,
    prepare_ordered_groups,
    running_max,
    running_min,
    running_sum,
)
from starmart.quality.identity import similar_customers
from tests.compare import assert_same_rows, get_query_plan, collect_sorted_rows


def random_skewed_key(rng: random.Random):
    return rng.choice(["hot", None, f"cold {rng.randrange(100)}"])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, cluster_plans, how):
    rng = random.Random(1)
    df = spark.createDataFrame(
        [(random_skewed_key(rng), n) for n in range(600)], "key string, n int"
    )
    lookup_df = spark.createDataFrame(
        [("hot", 0), (None, 1), *[(f"cold {n}", n) for n in range(50)]],
        "key string, v int",
    )
    joined_df = lookup(df, lookup_df, ["key"], how, spread_by=["n"])
    assert "_salt" in get_query_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_salting_distributes_hot_key_when_join_key_types_differ(
    spark, cluster_plans, session_conf
):
    session_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(6000).withColumn(
        "key", when(col("id") < 2000, 0).otherwise(col("id")).cast("int")
    )
    joined_df = lookup(df, spark.range(6000).toDF("key"), ["key"], spread_by=["id"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) < 1500


def test_lookup_broadcasts_only_within_size_threshold(spark, session_conf):
    lookup_df = spark.range(10).select(
        col("id").alias("key"), repeat(lit("x"), 1000).alias("text")
    )
    size_bytes = measure_bytes(lookup_df)
    assert size_bytes > 10_000
    for threshold, expect_broadcast in ((size_bytes, True), (size_bytes - 1, False)):
        session_conf(settings.BROADCAST_BYTES, str(threshold))
        joined_df = lookup(
            spark.range(500).toDF("key"), lookup_df, ["key"], spread_by=["key"]
        )
        assert (
            "strategy=broadcast" in get_query_plan(joined_df, "extended")
        ) == expect_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_lookup_prefilters_large_table_by_small_batch_keys(spark, session_conf, how):
    session_conf(settings.BROADCAST_BYTES, "1000")
    batch_df = spark.createDataFrame(
        [(5, 1), (5, 2), (None, 3), (-1, 4)], "key bigint, n int"
    )
    lookup_df = spark.range(10_000).toDF("key")
    joined_df = lookup(batch_df, lookup_df, ["key"], how, spread_by=["n"])
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        batch_df.join(lookup_df, "key", how)
    )


def test_sliced_running_aggregates_match_brute_force(spark, cluster_plans):
    rng = random.Random(2)
    start = datetime(2021, 3, 14, 2)
    data = [
        (
            random_skewed_key(rng),
            start + timedelta(microseconds=rng.choice([0, n])),
            n,
            rng.choice([None, *range(-5, 9)]),
        )
        for n in range(900)
    ]
    df = spark.createDataFrame(data, "key string, at timestamp_ntz, n int, value int")
    groups = prepare_ordered_groups(df, ["key"], ["at", "n"])
    result = groups.running(
        total=running_sum("value"),
        high=running_max("value", WindowFrame.BEFORE),
        low=running_min("value", WindowFrame.AFTER),
    )

    rows_by_key = defaultdict(list)
    for key, _, n, value in sorted(data, key=lambda row: row[1:3]):
        rows_by_key[key].append((n, value))

    def aggregate_frame(agg_func, frame):
        values = [value for _, value in frame if value is not None]
        return agg_func(values) if values else None

    expected = [
        (
            n,
            aggregate_frame(sum, group[: i + 1]),
            aggregate_frame(max, group[:i]),
            aggregate_frame(min, group[i + 1 :]),
        )
        for group in rows_by_key.values()
        for i, (n, _) in enumerate(group)
    ]
    assert_same_rows(
        collect_sorted_rows(result.rows.select("n", "total", "high", "low")), expected
    )
    max_slice_size = (
        groups.sliced.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < 100


def test_surrogate_keys_are_consecutive_despite_gaps_in_sort_key(spark, cluster_plans):
    values = [-(2**63), -5, *range(400), 10**15, 2**63 - 1]
    df = spark.createDataFrame([(value,) for value in reversed(values)], "value bigint")
    keyed_df = add_surrogate_key(df, ["value"], "id", after=10)
    assert dict(collect_sorted_rows(keyed_df)) == dict(enumerate(values, start=11))


def test_connected_components_on_chain_star_and_random_graphs(spark, session_conf):
    session_conf(settings.BROADCAST_BYTES, "20000")
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, 1001 + n) for n in range(200)]
        + [(5000, 5000), (0, 1)]
    )
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(130)
    ]
    expected = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    actual = defaultdict(list)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, {frozenset(nodes) for nodes in expected.values()})
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_pairs_within_distance_match_brute_force(spark, max_distance):
    rng = random.Random(max_distance)

    def random_word(max_length: int) -> str:
        return "".join(rng.choices("abé😀", k=rng.randrange(max_length + 1)))

    texts = [(1, "John " + random_word(6)) for _ in range(80)] + [
        (rng.choice([1, 2]), random_word(7)) for _ in range(120)
    ]
    expected = [
        (group_a, a, b, distance)
        for (group_a, a), (group_b, b) in combinations_with_replacement(
            sorted(set(texts)), 2
        )
        if group_a == group_b and (distance := edit_distance(a, b)) <= max_distance
    ]
    df = spark.createDataFrame(
        [*texts, (None, "ab"), (1, None)], "day int, name string"
    )
    assert_same_rows(
        collect_sorted_rows(
            find_pairs_within_distance(df, "day", "name", max_distance, small_block=4)
        ),
        expected,
    )


def test_same_name_customer_pairs_are_distributed_across_partitions(
    spark, cluster_plans
):
    customers_df = spark.range(3000).selectExpr(
        "date '1900-01-01' AS birthdate",
        "'N N' AS name_customer",
        "string(id) AS customer_natural_key",
        "'' AS username",
    )
    partition_sizes = [
        size
        for _, size in similar_customers(customers_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 3000 * 2999 // 2
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_tiled_join_of_short_strings_emits_each_pair_once(spark, cluster_plans):
    texts = [(1, chr(0x4E00 + n // 20) + chr(0x4E00 + n % 20)) for n in range(400)]
    pairs_df = find_pairs_within_distance(
        spark.createDataFrame(texts, "day int, name string"), "day", "name", 2
    )
    assert "_across" in get_query_plan(pairs_df)
    assert (
        tuple(pairs_df.agg(count("*"), count_distinct("text_a", "text_b")).first())
        == (400 * 401 // 2,) * 2
    )


def test_nearest_sets_approximate_exact_nearest_neighbors(spark, cluster_plans):
    rng = random.Random(4)
    sets = [
        frozenset(
            rng.sample(range(5 * (n % 9), 5 * (n % 9) + 25), rng.randrange(5, 16))
        )
        for n in range(400)
    ]
    sets += [frozenset(range(8))] * 200 + [frozenset([-1])]
    df = spark.createDataFrame(
        [(n, list(items)) for n, items in enumerate(sets)], "n int, items array<int>"
    )
    matches = {row.n: row for row in find_nearest_sets(df, "n", "items", 0.3).collect()}

    def jaccard_similarity(a: int, b: int) -> float:
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    for n, row in matches.items():
        assert row.peer != n and row.shared == len(sets[n] & sets[row.peer])
        assert 0.3 <= row.similarity == jaccard_similarity(n, row.peer)
    best_scores = [
        max(jaccard_similarity(n, other) for other in range(len(sets)) if other != n)
        for n in range(400)
    ]
    within_tolerance = [
        n in matches and matches[n].similarity >= best_scores[n] - 0.1
        for n in range(400)
        if best_scores[n] >= 0.4
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)
    assert all(matches[n].similarity == 1 for n in range(400, 600))
    assert 600 not in matches
