"""Read and write a tokenized corpus as binary files that can be memory-mapped for training.

A corpus is a directory of shards sorted by ``doc_id``, plus a ``manifest`` Parquet table that lists them:

- ``<shard>.bin`` holds the concatenated token ids of its documents, as little-endian uint16 if the vocabulary fits and
  uint32 otherwise.
- ``<shard>.idx`` holds a header followed by the document offsets and document ids, both Elias-Fano encoded. Each offset
  takes about 2 + log2(tokens per document) bits instead of 64.

Each task attempt writes to unique file names, and the manifest lists only files from attempts that Spark committed.
A lost executor can leave orphaned files, but they are never read.
"""

import struct
import uuid
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from starmart import settings
from starmart.llm.elias_fano import EliasFano
from starmart.llm.tokens import CHUNK_BYTES, ID_TYPE, encoder_of
from starmart.llm.words import split_bytes, concat_text_bytes
from starmart.llm.workers import (
    bounded_slices,
    sizes_to_offsets,
    null_to_empty,
    ship_library,
    iter_text_chunks,
)
from starmart.operators.ordered import WindowFrame, prepare_ordered_groups, running_sum
from starmart.sources.files import FileSystem

_MAGIC = b"TOKEF001"
# Header fields: magic bytes, bytes per token id, first doc_id, and byte length of the encoded offsets.
_HEADER = struct.Struct("<8sBqI")
_READ_BATCH_DOCUMENTS = 8192
_READ_BATCH_TOKENS = 2 * 1024 * 1024


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    shard_tokens: int = 2**26,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to a new ``folder``, sorted by ``doc_id``.

    A null or empty text is stored as just ``end_id``. Every row is written; null ids sort last, and ties are broken by
    text hash. A shard is closed once it reaches ``shard_tokens`` tokens, but documents are never split across shards.
    Other columns are ignored, and empty input produces a corpus with no shards.
    """
    spark = documents.sparkSession
    filesystem = FileSystem(spark, folder)
    if filesystem.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a corpus.")
    ship_library(spark)
    texts_df = documents.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    # Salt with the source partition id so that large groups of identical rows can be spread across tasks.
    texts_df = texts_df.withColumns(
        {"content": xxhash64("text"), "origin": spark_partition_id()}
    )
    sort_cols = [asc_nulls_last("doc_id"), "content", "origin"]
    sorted_df = (
        texts_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("doc_id", "text")
    )
    write_partition = partial(
        _write_shards, filesystem.qualified(folder), tokenizer, end_id, shard_tokens
    )
    shards_df = sorted_df.mapInArrow(
        write_partition, "shard string, documents long, tokens long"
    )
    manifest_df = (
        prepare_ordered_groups(shards_df, (), ["shard"])
        .running(start=running_sum("tokens", WindowFrame.BEFORE))
        .rows
    )
    manifest_df.withColumn("start", zeroifnull("start")).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (the global token offset) and ``ids`` (packed 32-bit integers) for each document."""
    ship_library(spark)
    manifest_df = spark.read.parquet(f"{folder}/manifest").repartition(
        settings.get_shuffle_partitions(spark)
    )
    read_partition = partial(_read_shards, FileSystem(spark, folder).qualified(folder))
    return manifest_df.mapInArrow(read_partition, "doc_id long, start long, ids binary")


class ShardReader:
    """Random-access reader for one shard, given its path without an extension. Does not require a Spark session."""

    def __init__(self, location: str):
        filesystem, path = _resolve_filesystem(location)
        with filesystem.open_input_stream(f"{path}.idx") as stream:
            index = stream.read()
        magic, id_bytes, self._first_id, offsets_size = _HEADER.unpack_from(index)
        if magic != _MAGIC:
            raise ValueError(f"{location}.idx is not an index of token ids.")
        self.id_type = np.dtype(f"<u{id_bytes}")
        self.borders = EliasFano.from_bytes(
            index[_HEADER.size : _HEADER.size + offsets_size]
        )
        self._id_steps = EliasFano.from_bytes(index[_HEADER.size + offsets_size :])
        self._ids = filesystem.open_input_file(f"{path}.bin")
        if self._ids.size() != id_bytes * int(self.borders.select([len(self)])[0]):
            self.close()
            raise ValueError(
                f"{location}.bin does not have the length that its index states."
            )

    def __len__(self) -> int:
        return self.borders.count - 1

    def __getitem__(self, place: int) -> np.ndarray:
        return self.ids_between(*self.borders.select([place, place + 1]).tolist())

    def ids_between(self, start: int, end: int) -> np.ndarray:
        id_bytes = self.id_type.itemsize
        return np.frombuffer(
            self._ids.read_at((end - start) * id_bytes, start * id_bytes), self.id_type
        )

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        has_id = indices < self._id_steps.count
        id_deltas = np.zeros(len(indices), np.uint64)
        id_deltas[has_id] = self._id_steps.select(indices[has_id])
        return pa.array(id_deltas.view(np.int64) + self._first_id, mask=~has_id)

    def close(self) -> None:
        self._ids.close()


def _write_shards(
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = encoder_of(*tokenizer.value)
    id_type = np.dtype("<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4")
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    chunks = iter_text_chunks(batches, min(CHUNK_BYTES, shard_tokens))
    for shard_index, first_chunk in enumerate(chunks):
        shard_name = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex}"
        doc_ids, lengths, num_tokens = [], [], 0
        with filesystem.open_output_stream(f"{path}/{shard_name}.bin") as stream:
            for chunk in chain([first_chunk], chunks):
                token_bytes, offsets = concat_text_bytes(
                    encoder.encode(chunk["text"], end_id)
                )
                stream.write(
                    np.frombuffer(token_bytes, ID_TYPE).astype(id_type).tobytes()
                )
                # Copy the ids, because a view would keep the batch's texts in memory.
                doc_ids.append(chunk["doc_id"].drop_null().to_numpy().copy())
                lengths.append(np.diff(offsets) // ID_TYPE.itemsize)
                num_tokens += len(token_bytes) // ID_TYPE.itemsize
                if num_tokens >= shard_tokens:
                    break
        with filesystem.open_output_stream(f"{path}/{shard_name}.idx") as stream:
            stream.write(
                _serialize_index(
                    np.concatenate(doc_ids), np.concatenate(lengths), id_type
                )
            )
        yield pa.record_batch(
            {
                "shard": [shard_name],
                "documents": [sum(map(len, lengths))],
                "tokens": [num_tokens],
            }
        )


def _serialize_index(
    doc_ids: np.ndarray, lengths: np.ndarray, id_type: np.dtype
) -> bytes:
    """Serialize a shard index. Null ids sort last and are omitted, so ``doc_ids`` may be shorter than ``lengths``."""
    first_id = int(doc_ids[0]) if len(doc_ids) else 0
    encoded_offsets = EliasFano.of(sizes_to_offsets(lengths)).to_bytes()
    encoded_id_deltas = EliasFano.of((doc_ids - first_id).view(np.uint64)).to_bytes()
    return (
        _HEADER.pack(_MAGIC, id_type.itemsize, first_id, len(encoded_offsets))
        + encoded_offsets
        + encoded_id_deltas
    )


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with closing(ShardReader(f"{folder}/{entry['shard']}")) as reader:
            for batch_start in range(0, len(reader), _READ_BATCH_DOCUMENTS):
                indices = np.arange(
                    batch_start,
                    min(batch_start + _READ_BATCH_DOCUMENTS, len(reader)) + 1,
                )
                batch_offsets = reader.borders.select(indices).astype(np.int64)
                for doc_slice in bounded_slices(
                    np.diff(batch_offsets), _READ_BATCH_TOKENS
                ):
                    offsets = batch_offsets[doc_slice.start : doc_slice.stop + 1]
                    token_ids = reader.ids_between(
                        int(offsets[0]), int(offsets[-1])
                    ).astype(ID_TYPE)
                    doc_tokens = split_bytes(
                        token_ids, (offsets - offsets[0]) * ID_TYPE.itemsize
                    ).cast(pa.binary())
                    starts = entry["start"] + offsets[:-1]
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids(indices[doc_slice]),
                            "start": starts,
                            "ids": doc_tokens,
                        }
                    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Hadoop-style URI to an Arrow filesystem and path."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), str(
            Path(location.removeprefix("file:")).absolute()
        )
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
