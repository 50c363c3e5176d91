import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import simhash
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    collect_sorted_rows,
)


@settings(deadline=None, database=None)
@given(st.text("abAÉé \t\n\x0b\x1c\x85\u00a0", max_size=30), st.integers(1, 4))
def test_fingerprint_matches_brute_force(text, shingle_words):
    assert simhash.fingerprint(
        text.encode(), shingle_words
    ) % 2**64 == brute_force.fingerprint(text, shingle_words)


@pytest.mark.parametrize(("radius", "tile_rows"), [(2, 4096), (2, 4), (3, 16), (0, 64)])
def test_tile_pruning_preserves_connected_components(
    spark, cluster_plans, radius, tile_rows
):
    rng = random.Random(radius)
    values = [
        0,
        1,
        2**63,
        2**64 - 1,
        2**64 - 4,
        *(rng.getrandbits(64) for _ in range(500)),
    ]
    for _ in range(1000):
        base = values[5] if rng.random() < 0.4 else rng.choice(values)
        values.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    distinct = np.unique(np.array(values, np.uint64))
    signed = distinct.view(np.int64)
    pairs = signed[
        np.argwhere(np.bitwise_count(distinct[:, None] ^ distinct) <= radius)
    ].tolist()

    edges_df = simhash.link_similar_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": signed})), radius, tile_rows
    )
    nodes = signed.tolist()
    assert brute_force.connected_components(
        nodes, edges_df.collect()
    ) == brute_force.connected_components(nodes, pairs)


def test_near_duplicate_groups_match_brute_force_components(spark):
    rng = random.Random(1)
    words = generate_text(rng, 600).split()
    revisions = []
    for _ in range(40):
        words[rng.randrange(600)] = "changed"
        revisions.append(" ".join(words))
    texts = [
        *EDGE_CASE_TEXTS,
        *revisions,
        *[generate_text(rng, 50) for _ in range(40)],
        *["One of MANY copies"] * 40,
    ]
    rng.shuffle(texts)
    hashes = [brute_force.fingerprint(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 2
    ]
    expected = brute_force.connected_components(range(len(texts)), edges)
    assert any(
        (hashes[member] ^ hashes[root]).bit_count() > 2
        for member, root in expected.items()
    )

    groups_df = simhash.find_near_duplicate_groups(
        make_dataframe(
            spark, "documents", [*enumerate(texts), (None, "no id and no copy")]
        )
    )
    assert {row.doc_id: row.component_id for row in groups_df.collect()} == expected | {
        None: None
    }


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    unique_rows = [
        (3, "one two three"),
        (3, "another text entirely"),
        (4, None),
        (None, "alone without an id"),
    ]
    duplicate_rows = [
        (5, "ONE  two\nthree"),
        (3, "one two three"),
        (None, "one two three"),
        (6, ""),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        make_dataframe(spark, "documents", duplicate_rows + unique_rows)
    )
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        make_dataframe(spark, "documents", unique_rows)
    )
