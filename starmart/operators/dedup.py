"""Deduplicate to one row per key using an explicit ordering.

These operators use aggregates rather than windows: partial aggregation reduces even a heavily skewed key to one
row per task before the shuffle. Ordering columns must not be null, and only exact duplicates may tie.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return _deduplicate(min_by, df, keys, order_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _deduplicate(max_by, df, keys, order_by)


def build_key_map(
    dimension: DataFrame, natural_key: Column | str, surrogate_key: str, output_col: str
) -> DataFrame:
    """Map each natural key to its highest surrogate key, as ``output_col``, so that joins never fan out."""
    return dimension.groupBy(natural_key).agg(F.max(surrogate_key).alias(output_col))


def _deduplicate(
    agg_func: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    # Aggregate each column separately so that Spark can prune unused columns.
    sort_key = struct(*order_by) if len(order_by) > 1 else order_by[0]
    agg_exprs = [
        agg_func(column, sort_key).alias(column)
        for column in df.columns
        if column not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(df.columns)
