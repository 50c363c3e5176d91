"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Unlike a cached DataFrame, a materialized table survives executor loss, truncates the lineage of iterative jobs, and
allows column pruning on later reads.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starmart.sources.files import FileSystem

# Scratch directory of the enclosing ``released_afterwards`` block, if any.
_current_scratch_folder: ContextVar[str | None] = ContextVar(
    "scratch_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in scratch space."""
    parent_dir = _current_scratch_folder.get() or f"{get_shared_folder(spark)}/starmart"
    return f"{parent_dir}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to scratch space and read it back, so it is computed only once."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    _create_writer(df).parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, label: str, num_buckets: int, keys: list[str]
) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``keys`` so joins and aggregations on them do not shuffle this table.

    Spark tracks bucketing only for catalog tables, so the table is registered just long enough to load it.
    """
    spark = df.sparkSession
    table_name = f"starmart_{label}_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, label)
    qualified_path = FileSystem(spark, path).qualified(path)
    _create_writer(df).bucketBy(num_buckets, keys).saveAsTable(
        table_name, "parquet", path=qualified_path, compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _create_writer(df: DataFrame) -> DataFrameWriter:
    # Dictionary encoding of IDs, timestamps and measures takes a fifth of the write time and rarely helps.
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": True
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    return df.write.option("parquet.enable.dictionary", False).options(
        **dictionary_options
    )


@contextmanager
def released_afterwards(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory inside the block and delete it on exit.

    Results must be saved or consumed inside the block. Scratch tables created outside such a block are retained, like
    Spark checkpoints, because a lazily evaluated result may still depend on them.
    """
    shared_dir = get_shared_folder(spark)
    fs = FileSystem(spark, shared_dir)
    token = _current_scratch_folder.set(fs.own_path(f"{shared_dir}/starmart-"))
    try:
        yield
    finally:
        _current_scratch_folder.reset(token)
        fs.remove_own_paths()
