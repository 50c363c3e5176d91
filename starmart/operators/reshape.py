"""Helpers for reshaping DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, expr, inline, lit, struct
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from starmart.operators.ordered import prepare_ordered_groups, running_sum

CELL_SCHEMA = "row_no bigint, field string, text_value string, integer_value bigint, float_value double"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(columns).limit(0)


def with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns by position, since names in an arbitrary SQL result may be duplicated or need quoting."""
    return df.toDF(*[f"column_{index}" for index in range(len(df.columns))])


def build_summary_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column | str]]
) -> DataFrame:
    """Build one row per spec, whose fields are literal labels (strings) or aggregates over all of ``df`` (columns).

    Unlike a ``groupBy``, this also returns a row for a label with no matching input rows.
    """
    structs = [
        struct(*[lit(value).alias(name) for name, value in spec.items()])
        for spec in row_specs
    ]
    return df.agg(array(*structs).alias("lines")).select(inline("lines"))


def with_row_count(df: DataFrame, output_col: str) -> DataFrame:
    """Add the total row count as a column, without moving all rows to a single partition as a window would."""
    return df.withColumn(output_col, df.agg(count("*")).scalar())


def unpivot_tables(
    tables: Mapping[str, DataFrame],
    label_col: str,
    *,
    stored: bool = False,
    at_most: int | None = None,
) -> DataFrame:
    """Unpivot tables with different schemas into a single DataFrame with one row per cell.

    ``label_col`` holds the table name and ``row_no`` numbers its rows in ascending order. The value goes in
    ``text_value``, ``integer_value`` or ``float_value``, depending on the source column's type.
    """

    def pack_cells(name: str, df: DataFrame) -> DataFrame:
        renamed_df = with_positional_names(df)
        cells = [
            _build_cell_struct(column, field)
            for column, field in zip(renamed_df.columns, df.schema)
        ]
        return renamed_df.select(
            lit(name).alias(label_col), array(*cells).alias("cells")
        )

    packed_df = union_all(pack_cells(name, df) for name, df in tables.items())
    ordered_groups = prepare_ordered_groups(
        packed_df, [label_col], ["cells"], stored=stored, at_most=at_most
    )
    return ordered_groups.running(row_no=running_sum(lit(1))).rows.select(
        label_col, "row_no", inline("cells")
    )


def _build_cell_struct(column: str, field: StructField) -> Column:
    """Build a cell struct as one SQL expression, since building each part in Python costs several JVM calls."""
    if isinstance(field.dataType, IntegralType):
        target_type = "bigint"
    elif isinstance(field.dataType, FractionalType):
        target_type = "double"
    else:
        target_type = "string"
    value_types = {
        "text_value": "string",
        "integer_value": "bigint",
        "float_value": "double",
    }
    casts = [
        f"CAST({column if dtype == target_type else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in value_types.items()
    ]
    return expr(f"struct('' AS field, {', '.join(casts)})").withField(
        "field", lit(field.name)
    )
