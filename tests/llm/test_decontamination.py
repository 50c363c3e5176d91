import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.decontamination import (
    PositionalIndex,
    SearchConfig,
    drop_contaminated,
)
from starmart.llm.postings import Phrases, Segment, invert
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    collect_sorted_rows,
)

_WORD_LIST_STRATEGY = st.lists(st.sampled_from("aaabbc"), max_size=14)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(_WORD_LIST_STRATEGY, min_size=1, max_size=4),
    _WORD_LIST_STRATEGY,
    st.integers(1, 4),
    st.integers(0, 3),
)
def test_phrase_and_proximity_search_matches_brute_force(documents, item, window, slop):
    segment = Segment(
        invert(
            pa.record_batch(
                {"doc_id": range(len(documents)), "text": [*map(" ".join, documents)]}
            )
        )
    )
    phrases = Phrases.of(
        pa.table({"item_id": ["only"], "text": [" ".join(item)]}), window
    )
    actual = {
        pos
        for _, start, end in segment.search(phrases, slop).T
        for pos in range(start, end)
    }
    windows = [
        item[start : start + window]
        for start in range(max(len(item) - window + 1, bool(item)))
    ]
    assert actual == {
        doc_offset + pos
        for doc_offset, words in zip(segment.borders, documents)
        for phrase in windows
        for pos in brute_force.find_phrase_positions(words, phrase, slop)
    }


@pytest.mark.parametrize(("segment_bytes", "block_bytes"), [(2**22, 2**22), (500, 300)])
def test_contamination_matches_brute_force_across_segment_and_block_sizes(
    spark, segment_bytes, block_bytes
):
    rng = random.Random(1)
    question = generate_text(rng, 25)
    other_question = generate_text(rng, 12, "bb")
    items = [
        (10, question),
        (9, question),
        (9, question),
        (2, "Écho, X"),
        (3, "la " * 40),
        (None, other_question),
        (4, None),
        (5, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(rng, 30_000)} {question.upper()}",
        "--".join(question.split()[3:14]) + " gap " + question,
        " ".join(question.split()[:9]),
        " ".join(question.split()[9:18]),
        "ÉCHO x écho x",
        "la " * 5000,
        other_question,
    ]
    rows = [*enumerate(texts), (None, question), (8, "clean"), (8, "clean")]
    index = PositionalIndex.build(
        make_dataframe(spark, "documents", rows), segment_bytes=segment_bytes
    )
    actual = index.contamination(
        make_dataframe(spark, "benchmark", items), SearchConfig(block_bytes=block_bytes)
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        brute_force.contamination(rows, items)
    )


def test_persisted_index_can_be_reloaded_and_searched(spark, tmp_path):
    documents = make_dataframe(
        spark,
        "documents",
        [(1, "so the quick and very brown fox"), (2, "fox brown quick the")],
    )
    PositionalIndex.build(documents, str(tmp_path / "index"))
    index = PositionalIndex(spark, str(tmp_path / "index"))
    items = make_dataframe(spark, "benchmark", [(7, "The quick brown fox")])
    assert index.matches(items, SearchConfig(slop=1)).isEmpty()
    assert collect_sorted_rows(
        index.matches(items, SearchConfig(slop=2)).drop("segment", "place")
    ) == [(1, "7", 1, 7)]


@pytest.mark.parametrize(
    "options", [{"window_words": 0}, {"slop": -1}, {"block_bytes": 0}]
)
def test_rejects_invalid_search_config(options):
    with pytest.raises(ValueError, match="must not"):
        SearchConfig(**options)


def test_drops_contaminated_rows_by_text_not_doc_id(spark):
    documents = make_dataframe(
        spark,
        "documents",
        [
            (1, "the secret answer"),
            (1, "clean"),
            (None, "Secret answer!"),
            (None, None),
        ],
    )
    clean_df = drop_contaminated(
        documents, make_dataframe(spark, "benchmark", [(1, "secret answer")])
    )
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        documents.filter("text IS NULL OR text = 'clean'")
    )
    assert (
        drop_contaminated(documents, make_dataframe(spark, "benchmark", [])).count()
        == 4
    )
