import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import substrings
from starmart.llm.substrings import deduplicate_substrings
from starmart.llm.suffix_automaton import SuffixAutomaton
from starmart.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    collect_sorted_rows,
)


def assert_equals_brute_force(
    spark, texts: list[str | None], window: int, **options
) -> None:
    rows = [(7 * i - 50, text) for i, text in enumerate(texts)]
    cleaned = sorted(
        deduplicate_substrings(
            make_dataframe(spark, "documents", rows), window, **options
        ).collect()
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            brute_force.split_on_whitespace(row.text),
        )
        for row in cleaned
    ]
    assert actual == brute_force.remove_repeated_substrings(rows, window)


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=20))
def test_matching_statistics_returns_longest_matching_suffix_lengths(passages, text):
    def get_match_length(end: int) -> int:
        return max(
            end - start
            for start in range(end + 1)
            if any(text[start:end] in passage for passage in ["", *passages])
        )

    assert SuffixAutomaton(passages).matching_statistics(text) == [
        get_match_length(end) for end in range(1, len(text) + 1)
    ]


def test_deduplicates_near_duplicates_self_repeats_and_shared_passages(spark):
    rng = random.Random(1)
    original = generate_text(rng, 300).split()
    passage = generate_text(rng, 20).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            " ".join(word if rng.random() < 0.98 else "edit" for word in original)
            for _ in range(30)
        ],
        *[
            f"{generate_text(rng, 15)} {' '.join(passage[:length])} {generate_text(rng, 15)}"
            for length in (12, 19, 19, 20, 20)
        ],
        " ".join(passage).upper(),
        "\t\n".join(passage),
        *["echo " * 20, "loop " * 21, "one two three " * 3000],
        f"{generate_text(rng, 40_000)} {' '.join(original)}",
    ]
    assert_equals_brute_force(spark, texts, 20)


@pytest.mark.parametrize("broadcast_shards", [0, 2])
def test_deduplicates_dense_repeats_across_many_small_shards(
    spark, cluster_plans, broadcast_shards
):
    rng = random.Random(broadcast_shards)
    texts = [" ".join(rng.choices("abcdé", k=rng.randrange(60))) for _ in range(120)]
    assert_equals_brute_force(
        spark,
        texts + texts[:3] * 20,
        5,
        anchor_words=2,
        shard_words=100,
        broadcast_shards=broadcast_shards,
    )


def test_preserves_whitespace_and_orders_duplicate_and_null_ids(spark):
    rows = [
        (None, "a b c"),
        (2, " x\n\na  b\tc y\n"),
        (1, "a b c"),
        (1, "a b c"),
        (3, None),
    ]
    cleaned_df = deduplicate_substrings(make_dataframe(spark, "documents", rows), 3)
    assert collect_sorted_rows(
        cleaned_df.select("doc_id", "text", "n_removed", "removed.start")
    ) == [
        (1, "", 3, [0]),
        (1, "a b c", 0, []),
        (2, " x\n\ny\n", 3, [1]),
        (3, None, 0, []),
        (None, "", 3, [0]),
    ]


@pytest.mark.parametrize("broadcast_shards", [0, 8])
def test_intermediate_rows_scale_with_documents_not_shared_passages(
    spark, monkeypatch, broadcast_shards
):
    rng, row_counts = random.Random(2), Counter()

    def materialize_and_count(df, label, *options):
        materialized_df = materialize(df, label, *options)
        row_counts[label] += materialized_df.count()
        return materialized_df

    monkeypatch.setattr(substrings, "materialize", materialize_and_count)
    passages = [generate_text(rng, 25) for _ in range(40)]
    texts = [*passages, *[" ".join(passages)] * 60]
    assert_equals_brute_force(spark, texts, 20, broadcast_shards=broadcast_shards)
    assert 0 < row_counts["matches"] <= 2 * len(texts) and 0 < row_counts[
        "routed"
    ] <= 3 * len(texts)
