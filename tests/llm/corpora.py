"""Builders for small test corpora. All texts, people and addresses are synthetic."""

import json
import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starmart.llm.tokens import ID_TYPE, Encoder

_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "labels": {"doc_id": _ID, "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {
        "vec_id": _ID,
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    },
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
}

# Output and intermediate column names used by the operators.
CLASHING_NAMES = """
    key row score verdict lang_pred spans fingerprint component_id segment place start length offset ids statistics fold
    weight count id vector rank host path rule features probability content origin stretches prompt _salt _slice
""".split()

SYLLABLES = {
    "aa": "ka lo mi tu na pe ri so".split(),
    "bb": "sch ung ei ber keit ach ü zu".split(),
    "cc": "ción ña que os ar ll ez í".split(),
    "dd": "ра но ви ст ко ль ег ты".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "İstanbul ǅ ß É é\u00a0e\u0301 😀\u2003\x1c\x85 \x00",
    "12 34 !?",
    "a" * 70_000,
]


def table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from tuples of its leading columns, filling the remaining columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
    )


def make_dataframe(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from :func:`table`, adding columns whose names collide with the operators'."""
    extra_columns = dict.fromkeys(CLASHING_NAMES, lit("extra"))
    return (
        spark.createDataFrame(table(name, rows))
        .repartition(3)
        .withColumns(extra_columns)
    )


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 5)))

    return " ".join(
        generate_word() + rng.choice(["", "", "", "", "", ",", ".", ".\n"])
        for _ in range(num_words)
    )


def collect_sorted_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


@cache
def tokenizer_pair(name: str) -> tuple[Encoder, Tokenizer]:
    """Return our encoder and the reference tokenizer.

    A ``prefixed`` variant prepends a space to each text, so its input must not be split into chunks.
    """
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], name.removeprefix("prefixed ")).read_text(
            encoding="utf-8"
        )
    )
    if name.startswith("prefixed "):
        config["pre_tokenizer"]["add_prefix_space"] = True
    return Encoder(json.dumps(config)), Tokenizer.from_str(json.dumps(config))


def ids_of(stored: bytes) -> list[int]:
    return np.frombuffer(stored, ID_TYPE).tolist()
