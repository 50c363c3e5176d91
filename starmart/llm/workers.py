"""Helpers for running NumPy code on Arrow batches in Spark's Python workers with bounded memory."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

import starmart
from starmart import settings
from starmart.sources.files import FileSystem
from starmart.sources.scratch import get_shared_folder

CHUNK_BYTES = 1024 * 1024

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so that it need not be installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(starmart.__file__).parent
    # If this is not a directory, the library came from a spark-submit archive, which the executors already have.
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{get_shared_folder(spark)}/starmart/library-{uuid.uuid4().hex}.zip"
        FileSystem(spark, path).create_bytes(path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def repartition_and_group(df: DataFrame, num_groups: int, *keys: str) -> GroupedData:
    """Repartition and group ``df`` by ``keys``, distributing about ``num_groups`` groups across separate tasks.

    Spark would otherwise coalesce small partitions, even though each group is expensive to process. The columns are
    re-aliased because Spark cannot cogroup two DataFrames that share a column reference.
    """
    num_partitions = max(
        1, min(2 * num_groups, settings.get_shuffle_partitions(df.sparkSession))
    )
    return df.toDF(*df.columns).repartition(num_partitions, *keys).groupBy(*keys)


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``max_bytes`` in ``columns``. Individual texts are never split."""
    for batch in batches:
        for row_slice in bounded_slices(
            sum(_byte_lengths(batch[name]) for name in columns), max_bytes
        ):
            yield batch[row_slice]


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to whole texts in chunks of up to ``max_bytes``. Nulls are treated as empty."""
    ship_library(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in bounded_slices(_byte_lengths(texts), max_bytes)
            ]
        )

    return arrow_udf(apply_in_chunks, return_type)(null_to_empty(text))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a contiguous layout, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()
