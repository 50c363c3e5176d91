"""Array expressions missing from Spark SQL, implemented with built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    flatten,
    lit,
    sequence,
    size,
    sqrt,
    transform,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return transform(array(value), lambda x: func(x))[0]


def in_blocks(items: Column) -> Column:
    """Split an array of n items into non-empty blocks of about sqrt(n) items. ``items`` must be cheap to evaluate."""
    block_size = (sqrt(size(items)) + 1).cast("int")
    blocks = transform(
        sequence(lit(0), block_size),
        lambda i: F.slice(items, i * block_size + 1, block_size),
    )
    return F.filter(blocks, lambda block: size(block) > 0)


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array using ``combine``, starting from 0.

    Appending to an accumulator would copy it at every step. Scanning in blocks takes O(n^1.5) instead of O(n^2).
    """

    def fold_prefix(items: Column, length: Column, initial: Column) -> Column:
        return aggregate(F.slice(items, 1, length), initial, combine)

    def scan_block(block: Column, carry: Column) -> Column:
        return bind(
            carry,
            lambda initial: transform(
                block, lambda _, i: fold_prefix(block, i, initial)
            ),
        )

    def scan_all_blocks(blocks: Column) -> Column:
        return bind(
            transform(blocks, lambda block: fold_prefix(block, size(block), lit(0))),
            lambda totals: transform(
                blocks,
                lambda block, i: scan_block(block, fold_prefix(totals, i, lit(0))),
            ),
        )

    return flatten(bind(bind(values, in_blocks), scan_all_blocks))
