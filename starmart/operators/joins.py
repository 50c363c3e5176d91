"""Skew-aware joins that balance work across tasks regardless of the join key distribution."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sqrt,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from starmart import settings
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize

ROW_OVERHEAD_BYTES = 16
FIELD_BYTES = 8
# A join key that produces fewer output rows than this is not worth splitting.
MIN_TILE_ROWS = 10_000


def estimate_row_bytes(num_fields: int) -> int:
    """Estimate the in-memory size of a row of fixed-width fields."""
    return ROW_OVERHEAD_BYTES + FIELD_BYTES * num_fields


def measure_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size of ``table`` from its actual values rather than from compressed file sizes."""
    row_bytes = lit(estimate_row_bytes(len(table.columns))).cast("bigint")
    for field in table.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_bytes += FIELD_BYTES * zeroifnull(
                octet_length(to_json(field.name))
            ).cast("bigint")
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    table_bytes: int | None = None,
    key_weights: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table``, which must be unique on ``keys``; ``how`` is inner, left, semi or anti.

    A small table is broadcast. Otherwise each hot key is salted in proportion to its row count, and only
    the table rows for hot keys are replicated. AQE skew join handling is not reliable here: it is skipped
    when one side is already partitioned, as an aggregated table is. If ``rows`` has few distinct keys, as
    in a micro-batch, the table is filtered to those keys before the shuffle.

    ``spread_by`` names columns that distinguish rows with the same key. Their hash is the salt, which keeps
    partitioning deterministic across task retries.

    Two optional arguments avoid extra passes over expensive inputs: ``table_bytes`` is a known upper bound
    on the table's size, and ``key_weights`` (every key in ``rows``, with a ``weight``) is used instead of
    ``rows`` to count keys.
    """
    keys = list(keys)
    if table_bytes is None:
        table_bytes = measure_bytes(table)
    if table_bytes <= settings.broadcast_bytes(rows.sparkSession):
        return rows.join(broadcast(table), keys, how)

    if key_weights is None:
        key_weights = rows.select(*keys, lit(1).alias("weight"))
    return _shuffle_join(rows, table, keys, how, spread_by, key_weights)


def star_join(
    rows: DataFrame, tables: Mapping[str, DataFrame], spread_by: Sequence[str]
) -> DataFrame:
    """Left join ``rows`` to each dimension using :func:`lookup`. ``tables`` maps each join key to its dimension."""
    table_sizes = run_concurrently(
        rows.sparkSession, [partial(measure_bytes, table) for table in tables.values()]
    )
    joined = rows
    for (key, table), size_bytes in zip(tables.items(), table_sizes):
        weights = rows.select(key, lit(1).alias("weight"))
        joined = lookup(
            joined,
            table,
            [key],
            "left",
            spread_by=spread_by,
            table_bytes=size_bytes,
            key_weights=weights,
        )
    return joined


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both have heavily duplicated keys. Both inputs are read twice.

    A key that would produce over a quarter of an average task's output is salted into a grid of tiles. Each left row
    is replicated across one grid row and each right row across one grid column, so every pair joins in exactly one tile.
    """
    keys, num_partitions = list(keys), settings.get_shuffle_partitions(
        left.sparkSession
    )
    key_hash = _key_hash(left, keys)
    tagged_keys = left.select(key_hash, lit(1.0), lit(0.0)).union(
        right.select(key_hash, lit(0.0), lit(1.0))
    )
    key_counts = (
        tagged_keys.toDF("_key_hash", "lefts", "rights")
        .groupBy("_key_hash")
        .sum("lefts", "rights")
    )
    left_count = col("lefts")
    right_count = col("rights")
    matched_counts = materialize(
        key_counts.toDF("_key_hash", "lefts", "rights").filter(
            left_count * right_count > 0
        ),
        "keys",
    )
    total_rows, max_key_rows = matched_counts.agg(
        F.sum(left_count * right_count), F.max(left_count * right_count)
    ).first()
    rows_per_tile = max(MIN_TILE_ROWS, (total_rows or 0) / (4 * num_partitions))
    if (max_key_rows or 0) <= rows_per_tile:
        return left.join(right, keys)

    # Fewer than 4 * num_partitions keys can exceed the threshold.
    num_tiles = ceil(left_count * right_count / rows_per_tile)
    grid_height = least(
        left_count, num_tiles, ceil(sqrt(num_tiles * left_count / right_count))
    )
    grid_shape = {
        "_down": grid_height.cast("int"),
        "_across": least(right_count, ceil(num_tiles / grid_height)).cast("int"),
    }
    grids = (
        matched_counts.filter(num_tiles > 1)
        .withColumns(grid_shape)
        .select("_key_hash", *grid_shape)
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_grid = df.join(
            broadcast(grids), key_hash == col("_key_hash"), "left"
        ).fillna(1, list(grid_shape))
        salt = pmod(xxhash64(*df.columns), col(salt_col)).cast("int").alias(salt_col)
        replica_index = explode(sequence(lit(0), col(replica_col) - 1)).alias(
            replica_col
        )
        # Repartition explicitly so that AQE does not coalesce tiles, which have small inputs but large outputs.
        return with_grid.select(*df.columns, salt, replica_index).repartition(
            num_partitions, *keys, *grid_shape
        )

    return (
        salt_and_replicate(left, "_down", "_across")
        .join(salt_and_replicate(right, "_across", "_down"), [*keys, *grid_shape])
        .drop(*grid_shape)
    )


def broadcast_if_small(table: DataFrame, max_bytes: int) -> DataFrame:
    """Add a broadcast hint if the size bound ``max_bytes`` is within the threshold. Use for joins without hot keys."""
    return (
        broadcast(table)
        if max_bytes <= settings.broadcast_bytes(table.sparkSession)
        else table
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    used: DataFrame,
) -> DataFrame:
    """Shuffle join with hot keys salted, as in :func:`lookup`. ``used`` holds materialized key counts (``weight``)."""
    keys = list(keys)
    total_weight, max_weight = used.agg(F.sum("weight"), F.max("weight")).first()
    # A key is hot if it exceeds a quarter of an average task's rows, so there are fewer than four hot keys per task.
    rows_per_salt = max(
        1,
        (total_weight or 0) / (4 * settings.get_shuffle_partitions(rows.sparkSession)),
    )
    if (max_weight or 0) <= rows_per_salt:
        return rows.join(table, keys, how)
    key_hash = _key_hash(rows, keys)
    num_salts = ceil(col("weight") / rows_per_salt)
    hot_keys = used.filter(num_salts > 1).select(
        key_hash.alias("_key_hash"), num_salts.alias("_salts")
    )
    hot_keys = hot_keys.groupBy("_key_hash").agg(F.max("_salts").alias("_salts"))

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.join(broadcast(hot_keys), key_hash == col("_key_hash"), "left")
        return joined.select(*df.columns, coalesce("_salts", lit(1)).alias("_salts"))

    salted = with_salt_count(rows).withColumn(
        "_salt", pmod(xxhash64(*spread_by), "_salts")
    )
    replicated = with_salt_count(table).withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _shuffle_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    spread_by: Sequence[str],
    key_weights: DataFrame,
) -> DataFrame:
    key_counts = materialize(
        key_weights.groupBy(*keys).agg(F.sum("weight").alias("weight")), "keys"
    )
    if key_counts.count() * estimate_row_bytes(1) <= settings.broadcast_bytes(
        rows.sparkSession
    ):
        key_hash = _key_hash(rows, keys)
        referenced_hashes = key_counts.select(key_hash.alias("_key_hash"))
        table = table.join(
            broadcast(referenced_hashes), key_hash == col("_key_hash"), "semi"
        )
    return salted_join(rows, table, keys, how, spread_by=spread_by, used=key_counts)


def _key_hash(rows: DataFrame, keys: list[str]) -> Column:
    """Hash the join keys so that null keys can be salted too. Keys are cast first because the hash depends on type."""
    return xxhash64(
        *[col(key).cast(rows.schema[key].dataType.simpleString()) for key in keys]
    )
