"""Column helpers for parsing strings and numbers from the source systems."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, lit, when

_NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_FINITE_DECIMAL_PATTERN = r"^\d{1,300}+(?:\.\d++)?\z"


def non_empty(text: Column) -> Column:
    """Convert empty strings to null. Whitespace is not trimmed."""
    return when(text != "", text)


def to_number(text: Column) -> Column:
    """Parse an ASCII decimal string as a finite double, or return null.

    A plain cast would also accept ``NaN``, ``Infinity``, ``0x1p3`` and ``5d``. Most values are short
    unsigned decimals, which need no overflow check and so are cast only once.
    """
    value = text.cast("double")
    is_finite_number = text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf"))
    return when(text.rlike(_FINITE_DECIMAL_PATTERN), value).when(
        is_finite_number, value
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def array_size_or_zero(items: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(items), lit(0))
