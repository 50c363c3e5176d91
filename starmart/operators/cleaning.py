"""Convert nested documents with string fields into flat, typed rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, posexplode, struct, when

from starmart.functions.dates import extract_date_token, is_iso, token_to_timestamp
from starmart.functions.scalars import to_number


def flatten(
    documents: DataFrame, array_col: str, position_col: str, parent_cols: Sequence[str]
) -> DataFrame:
    """Explode the struct array ``array_col`` into one row per element, with its 0-based position and ``parent_cols``.

    A null element produces a row with null fields; a null or empty array produces no rows.
    """
    exploded = documents.select(
        *parent_cols, posexplode(array_col).alias(position_col, "_element")
    )
    return exploded.select(*parent_cols, position_col, "_element.*")


def normalize_dates(df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Parse the Extended JSON date in ``source_col`` into a UTC timestamp in ``target_col`` and add ``date_form``.

    ``date_form`` is ``iso`` or ``millis`` for parsed dates, and ``missing`` or ``invalid`` otherwise.
    """
    token = col("_token")
    date_form = (
        when(col(source_col).isNull(), "missing")
        .when(col(target_col).isNull(), "invalid")
        .when(is_iso(token), "iso")
        .otherwise("millis")
    )
    return (
        df.withColumn("_token", extract_date_token(col(source_col)))
        .withColumn(target_col, token_to_timestamp(token))
        .select(*df.columns, target_col, date_form.alias("date_form"))
    )


def coerce_numbers(
    df: DataFrame, required: Sequence[str], optional: Sequence[str]
) -> DataFrame:
    """Cast string columns to double and add ``bad_field``, the name of the first invalid column.

    A ``required`` column must hold a number; an ``optional`` one may also be null.
    """
    parsed_cols = {name: col(f"_{name}") for name in (*required, *optional)}
    violations = {name: parsed_cols[name].isNull() for name in required}
    violations |= {
        name: parsed_cols[name].isNull() & col(name).isNotNull() for name in optional
    }
    return df.withColumns(
        {f"_{name}": to_number(col(name)) for name in parsed_cols}
    ).select(
        *[
            parsed_cols[name].alias(name) if name in parsed_cols else name
            for name in df.columns
        ],
        first_violation(violations).alias("bad_field"),
    )


def prevent_filter_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prevent downstream filters from recomputing expensive ``columns``.

    Spark pushes a filter below the projection that defines its columns by inlining their expressions,
    which would parse every date once per condition. It does not push below a generator that outputs them.
    Filters on all other columns are still pushed down to the scan.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, inline(array(struct(*columns))))


def first_violation(violations: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null. As in SQL CHECK, a null condition is not a violation."""
    (name, condition), *remaining = violations.items()
    return reduce(
        lambda acc, rule: acc.when(rule[1], rule[0]), remaining, when(condition, name)
    )
