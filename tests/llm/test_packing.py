import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col

from starmart.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    place_pieces,
)
from starmart.llm.tokens import broadcast_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    ids_of,
    generate_text,
    tokenizer_pair,
    collect_sorted_rows,
)

TOKENIZER_FILE = "byte_bpe_50k.json"


def encode(text: str | None) -> list[int]:
    return (
        tokenizer_pair(TOKENIZER_FILE)[1]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def grouped(pieces: list, group_by: str, order_by: str) -> dict[int, list]:
    sorted_pieces = sorted(pieces, key=lambda piece: (piece[group_by], piece[order_by]))
    return {
        key: list(group)
        for key, group in groupby(sorted_pieces, lambda piece: piece[group_by])
    }


def assert_within_limits(pieces: list, limits: SequenceLimits) -> None:
    sequences = grouped(pieces, "sequence_id", "offset")
    assert list(sequences) == list(range(len(sequences)))
    for sequence_pieces in sequences.values():
        *offsets, num_tokens = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [piece.offset for piece in sequence_pieces] == offsets
        assert num_tokens <= limits.tokens and len(sequence_pieces) <= limits.segments
        assert sum(piece.loss_tokens for piece in sequence_pieces) <= limits.loss_tokens


def test_packs_each_token_once_with_low_padding_regardless_of_partitioning(spark):
    rng = random.Random(1)
    tokenizer = broadcast_tokenizer(spark, TOKENIZER_FILE)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 1023,
        " a" * 1024,
        *[generate_text(rng, rng.randrange(400)) for _ in range(400)],
    ]
    documents = make_dataframe(spark, "documents", list(enumerate(texts)))
    pieces = pack_examples(documents, tokenizer, 0, pool_examples=250).collect()
    assert_within_limits(pieces, SequenceLimits())
    for text, doc_pieces in zip(
        texts, grouped(pieces, "doc_id", "start").values(), strict=True
    ):
        ids = encode(text) + [0]
        assert sum((ids_of(piece.ids) for piece in doc_pieces), []) == ids and len(
            doc_pieces
        ) == -(-len(ids) // 1024)
        assert all(
            ids_of(piece.ids) == ids[piece.start :][: piece.length]
            and piece.doc_tokens == len(ids)
            for piece in doc_pieces
        )
    assert sum(piece.length for piece in pieces) > 0.98 * 1024 * len(
        {piece.sequence_id for piece in pieces}
    )
    assert collect_sorted_rows(
        pack_examples(documents.repartition(5), tokenizer, 0, pool_examples=250)
    ) == collect_sorted_rows(pieces)


def test_excludes_prompts_from_loss_and_respects_all_limits(spark, cluster_plans):
    rng = random.Random(2)
    limits = SequenceLimits(tokens=64, segments=4, loss_tokens=24)
    # The instructions and answers are synthetic.
    rows = [
        (
            n,
            generate_text(rng, rng.randrange(12)),
            rng.choice([None, generate_text(rng, rng.randrange(25))]),
        )
        for n in range(200)
    ]
    examples = make_dataframe(spark, "documents", rows).withColumn(
        "instruction", col("lang")
    )
    packed_df = pack_examples(
        examples,
        broadcast_tokenizer(spark, TOKENIZER_FILE),
        9,
        limits,
        prompt="instruction",
        pool_examples=60,
    )
    pieces = packed_df.collect()
    assert_within_limits(pieces, limits)
    for (_, answer, instruction), doc_pieces in zip(
        rows, grouped(pieces, "doc_id", "start").values(), strict=True
    ):
        assert sum((ids_of(piece.ids) for piece in doc_pieces), []) == encode(
            instruction
        ) + encode(answer) + [9]
        assert sum(
            (
                ids_of(piece.ids)[piece.length - piece.loss_tokens :]
                for piece in doc_pieces
            ),
            [],
        ) == encode(answer) + [9]
    expected = {
        key: b"".join(piece.ids for piece in group)
        for key, group in grouped(pieces, "sequence_id", "offset").items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_packs_all_rows_with_duplicate_or_null_ids(spark):
    rows = [(1, "same")] * 300 + [(None, None)]
    pieces = pack_examples(
        make_dataframe(spark, "documents", rows),
        broadcast_tokenizer(spark, TOKENIZER_FILE),
        0,
    ).collect()
    assert_within_limits(pieces, SequenceLimits())
    assert collect_sorted_rows((piece.doc_id, piece.length) for piece in pieces) == [
        (1, 2)
    ] * 300 + [(None, 1)]


def test_pairs_pieces_with_complementary_loss_token_counts():
    # Packing in input order or by length alone would need 30 sequences.
    lengths = np.full(40, 50)
    loss_tokens = np.array([1] * 20 + [45] * 20)
    sequence_ids, _ = place_pieces(
        lengths, loss_tokens, SequenceLimits(tokens=100, segments=8, loss_tokens=50)
    )
    assert sequence_ids.max() + 1 == 20


def test_rejects_unsatisfiable_limits():
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(segments=0)
    with pytest.raises(ValueError, match="on its own"):
        place_pieces(np.array([2000]), np.array([1]), SequenceLimits())
