import random
from contextlib import closing
from itertools import accumulate
from math import log2

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import tokens
from starmart.llm.elias_fano import EliasFano
from starmart.llm.token_files import ShardReader, read_token_files, write_token_files
from starmart.llm.tokens import broadcast_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    ids_of,
    generate_text,
    tokenizer_pair,
)

_FRAGMENTS = [
    *"aZs1'.,<|> \t\r\n\x0b\x1c\x85\u00a0\u1680\u2003\u3000\u0301\u0338éΣİ😀“語",
    " ",
    " ",
    "'ll",
    "<|endoftext|>",
]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "prefixed byte_bpe_50k.json"]
)
@settings(deadline=None, max_examples=400, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    encoder, reference = tokenizer_pair(name)
    expected = [
        reference.encode(text, add_special_tokens=False).ids + [2] for text in texts
    ]
    assert [
        *map(ids_of, encoder.encode(pa.array(texts), end_id=2).to_pylist())
    ] == expected


def test_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED", 50)
    encoder, reference = tokenizer_pair("byte_bpe_50k.json")
    for text in (generate_text(random.Random(seed), 40) for seed in range(5)):
        assert (
            ids_of(encoder.encode(pa.array([text]))[0].as_py())
            == reference.encode(text, add_special_tokens=False).ids
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1), max_size=700).map(sorted)
)
def test_elias_fano_round_trips_sorted_sequences(values):
    assert (
        EliasFano.from_bytes(EliasFano.of(values).to_bytes())
        .select(np.arange(len(values)))
        .tolist()
        == values
    )


def test_elias_fano_has_near_optimal_size_and_supports_random_access():
    rng = np.random.default_rng(0)
    offsets = rng.geometric(1 / 1300, 50_000).cumsum()
    indices = rng.integers(50_000, size=1000)
    encoded = EliasFano.of(offsets)
    assert (
        8 * len(encoded.to_bytes()) / len(offsets)
        < log2(offsets[-1] / len(offsets)) + 2.5
    )
    assert (encoded.select(indices) == offsets[indices]).all()
    with pytest.raises(IndexError):
        encoded.select([50_000])
    with pytest.raises(ValueError, match="rising"):
        EliasFano.of([2, 1])


@pytest.mark.parametrize(("end_id", "id_bytes"), [(2, 2), (70_000, 4)])
def test_token_files_round_trip_in_doc_id_order(
    spark, session_conf, tmp_path, end_id, id_bytes
):
    session_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    output_dir = tmp_path / "token files"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *[generate_text(rng, rng.randrange(90)) for _ in range(200)],
    ]
    rows = [
        (-(2**63), "first"),
        *enumerate(texts),
        *[(900, "again")] * 100,
        (2**63 - 1, "last"),
        (None, "no id"),
    ]
    tokenizer = broadcast_tokenizer(spark, "word_bpe_49k.json")
    write_token_files(
        make_dataframe(spark, "documents", rows[::-1]),
        str(output_dir),
        tokenizer,
        end_id,
        shard_tokens=2000,
    )

    reference = tokenizer_pair("word_bpe_49k.json")[1]
    ids = [
        reference.encode(text or "", add_special_tokens=False).ids + [end_id]
        for _, text in rows
    ]
    shards = sorted(output_dir.glob("*.bin"))
    assert len(shards) > 8
    assert np.concatenate(
        [np.memmap(path, f"<u{id_bytes}", "r") for path in shards]
    ).tolist() == sum(ids, [])

    # Simulate an orphaned file left by a task attempt on a lost executor.
    (output_dir / "00000000-000000-lost.bin").write_bytes(b"\x01\x02\x03")
    stored_rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = zip(
        [doc_id for doc_id, _ in rows], accumulate(map(len, ids), initial=0), ids
    )
    assert [(row.doc_id, row.start, ids_of(row.ids)) for row in stored_rows] == list(
        expected
    )
    with closing(ShardReader(str(shards[0].with_suffix("")))) as shard:
        assert shard[4].tolist() == ids[4]


@pytest.mark.parametrize("as_text", [False, True])
def test_special_token_literal_can_be_encoded_as_plain_text(spark, tmp_path, as_text):
    text, end_id = "before <|endoftext|> after", 50256
    tokenizer = broadcast_tokenizer(spark, "byte_bpe_50k.json", special_as_text=as_text)
    write_token_files(
        make_dataframe(spark, "documents", [(1, text)]),
        str(tmp_path),
        tokenizer,
        end_id,
    )
    *ids, last_id = ids_of(read_token_files(spark, str(tmp_path)).first().ids)
    assert last_id == end_id and (end_id not in ids) == as_text
    assert (
        tokenizer_pair("byte_bpe_50k.json")[1].decode(ids, skip_special_tokens=False)
        == text
    )


def test_rejects_corpus_overwrite_and_truncated_shard(spark, tmp_path):
    documents_df = make_dataframe(
        spark, "documents", [(-(2**63), "some words"), (2**63 - 1, "far away")]
    )
    tokenizer = broadcast_tokenizer(spark, "word_bpe_49k.json")
    write_token_files(documents_df, str(tmp_path), tokenizer, 2)
    assert sorted(
        row.doc_id for row in read_token_files(spark, str(tmp_path)).collect()
    ) == [-(2**63), 2**63 - 1]
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, str(tmp_path), tokenizer, 2)
    path = next(tmp_path.glob("*.bin"))
    path.write_bytes(path.read_bytes()[:-2])
    with pytest.raises(ValueError, match="length"):
        ShardReader(str(path.with_suffix("")))
