"""Helpers for comparing results, ignoring row order and floating-point differences caused by summation order."""

import io
import math
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.crosscheck import build_duckdb_sql
from starmart.schemas import RAW_TABLE_SCHEMAS


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def run_reference_query(
    name: str, data_dir, replacements: dict[str, str] | None = None
) -> pa.Table:
    """Run a DuckDB reference query on the raw tables in ``data_dir``, applying any ``replacements`` to its SQL."""
    sql = build_duckdb_sql(name)
    for old, new in (replacements or {}).items():
        assert old in sql
        sql = sql.replace(old, new)
    with duckdb.connect() as connection:
        for table in RAW_TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    table = actual.toArrow()
    assert [(field.name, field.type) for field in table.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(collect_sorted_rows(table), collect_sorted_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, want in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} instead of {want}"


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]
