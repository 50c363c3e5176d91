"""Helpers for reading a corpus, assigning unique row keys, excluding rows and sampling training examples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from starmart.operators.joins import lookup, estimate_row_bytes
from starmart.operators.ordered import add_surrogate_key
from starmart.sources.scratch import materialize
from starmart.sources.tables import ensure_parallelism


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir``. Documents are repartitioned if needed to use all cores."""
    df = spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")
    return ensure_parallelism(df) if table == "documents" else df


def keyed(documents_df: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct and add a unique ``key`` that increases with ``doc_id``.

    The key is the id itself unless any id is null or duplicated. Only then is a surrogate key assigned and the result
    materialized: null ids sort last, and ties are broken by a hash of the text. The struct prevents name collisions
    between input columns and intermediate columns.
    """
    keyed_df = documents_df.select(
        col("doc_id").cast("long").alias("key"), struct("*").alias("row")
    )
    if keyed_df.groupBy("key").count().filter("key IS NULL OR count > 1").isEmpty():
        return keyed_df
    sort_keys = {
        "unnamed": isnull("key"),
        "key": col("key"),
        "content": xxhash64("row.text"),
        "arrival": monotonically_increasing_id(),
    }
    numbered_df = add_surrogate_key(
        keyed_df.withColumns(sort_keys), list(sort_keys), "place"
    )
    return materialize(numbered_df.select(col("place").alias("key"), "row"), "keyed")


def texts_by_key(keyed_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from :func:`keyed` rows, using the unique key as ``doc_id``."""
    return keyed_df.select(col("key").alias("doc_id"), col("row.text").alias("text"))


def exclude_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join :func:`keyed` rows with ``keys`` (one column of distinct keys) and return the original columns."""
    keys = materialize(keys.toDF("key"), "dropped")
    filtered_df = lookup(
        df,
        keys,
        ["key"],
        "anti",
        spread_by=["key"],
        table_bytes=keys.count() * estimate_row_bytes(1),
    )
    return filtered_df.select("row.*")


def lottery(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1), so sampling is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit("lottery"), *columns), 11) / float(2**53)
