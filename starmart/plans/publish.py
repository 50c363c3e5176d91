"""Publish the star schema, its denormalized table and a data dictionary under stable names for external consumers."""

from collections import defaultdict
from collections.abc import Mapping
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, shiftright, to_json
from pyspark.sql.types import IntegralType

from starmart.operators.reshape import build_summary_rows, union_all
from starmart.plans.warehouse import read_star_tables, denormalize_facts
from starmart.sources.publication import register_published_views, publish_tables
from starmart.sources.store import Snapshot

WIDE_FACT_TABLE = "wide_fact_export"
DATA_DICTIONARY_TABLE = "data_dictionary"


def publish_warehouse(
    snapshot: Snapshot, location: str, database: str | None = None
) -> DataFrame:
    """Publish the seven tables, with arrays as compact JSON, and return the data dictionary of the published data."""
    spark, location = snapshot.spark, str(location).rstrip("/")
    tables = {
        name: df.withColumns(
            {
                column: to_json(column)
                for column, dtype in df.dtypes
                if dtype.startswith("array")
            }
        )
        for name, df in (
            read_star_tables(snapshot) | {WIDE_FACT_TABLE: denormalize_facts(snapshot)}
        ).items()
    }
    publish_tables(spark, location, tables)
    published_tables = {
        name: spark.read.parquet(f"{location}/{name}") for name in tables
    }
    publish_tables(
        spark, location, {DATA_DICTIONARY_TABLE: data_dictionary(published_tables)}
    )
    register_published_views(
        spark, location, [*tables, DATA_DICTIONARY_TABLE], database
    )
    return spark.read.parquet(f"{location}/{DATA_DICTIONARY_TABLE}")


def data_dictionary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column: its ordinal position and exact row, null and distinct counts.

    Each column is scanned separately and keeps its type, so a task holds and shuffles only one column's raw values.
    """
    column_ids = count()
    summary_dfs = []
    dfs_by_type = defaultdict(list)
    for name, df in tables.items():
        row_specs = []
        for position, (column, dtype) in enumerate(df.dtypes, start=1):
            column_id = lit(next(column_ids))
            dfs_by_type[dtype].append(
                df.select(column_id.alias("number"), col(column).alias("value"))
            )
            labels = {
                "number": column_id,
                "table_name": name,
                "column_name": column,
                "column_no": lit(position),
            }
            row_specs.append(
                labels
                | {
                    "row_count": F.count("*"),
                    "null_count": F.count("*") - F.count(column),
                }
            )
        summary_dfs.append(build_summary_rows(df, row_specs))
    partial_counts_df = union_all(
        _count_distinct_values(union_all(column_dfs))
        for column_dfs in dfs_by_type.values()
    )
    distinct_counts_df = partial_counts_df.groupBy("number").agg(
        F.sum("values").alias("distinct_count")
    )
    dictionary_df = (
        union_all(summary_dfs)
        .join(broadcast(distinct_counts_df), "number", "left")
        .drop("number")
    )
    return dictionary_df.fillna(0, ["distinct_count"])


def _count_distinct_values(values_df: DataFrame) -> DataFrame:
    """Return partial counts in ``values`` that sum to the distinct count for each column id (``number``).

    Integers, which are mostly keys, are shuffled as 64-bit bitmaps instead of as individual rows.
    """
    values_df = values_df.filter(col("value").isNotNull())
    if not isinstance(values_df.schema["value"].dataType, IntegralType):
        return values_df.distinct().select("number", lit(1).alias("values"))
    bitmap_count = expr("bit_count(bit_or(shiftleft(1L, CAST(value & 63 AS INT))))")
    return (
        values_df.groupBy("number", shiftright("value", 6))
        .agg(bitmap_count.alias("values"))
        .select("number", "values")
    )
