"""Aggregates that support partial aggregation: reapplying one to its partial results gives the final result."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when


class AggregateSpec(NamedTuple):
    """An ``aggregate`` function and its input ``value``. Evaluates to null on empty input, even for counts."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str


def count_of(condition: Column | None = None) -> AggregateSpec:
    return AggregateSpec(
        F.sum, lit(1) if condition is None else when(condition, 1).otherwise(0)
    )


def sum_of(value: Column | str) -> AggregateSpec:
    return AggregateSpec(F.sum, value)


def min_of(value: Column | str) -> AggregateSpec:
    return AggregateSpec(F.min, value)


def max_of(value: Column | str) -> AggregateSpec:
    return AggregateSpec(F.max, value)
