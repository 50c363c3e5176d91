"""Running aggregates and row numbers over ordered groups of any size.

A window function processes each group in a single task. Groups too large for that are range-partitioned into
slices using sampled boundaries. The window is evaluated per slice and combined with carry-over values from the
other slices, held in a table with one row per slice. All other groups use a regular window.

The boundaries are literals in the query plan, so slice assignment is deterministic across task retries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    product,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from starmart import settings
from starmart.sources.scratch import materialize

MAX_SLICES = 16384
SAMPLES_PER_SLICE = 20

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class WindowFrame(Enum):
    """The rows of a group that an aggregate covers, relative to the current row."""

    THROUGH = "the earlier rows and the row itself"
    BEFORE = "the earlier rows"
    AFTER = "the later rows"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results can be combined. Evaluates to null if its frame has no non-null values."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str
    span: WindowFrame


def running_sum(
    value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(F.sum, lambda a, b: coalesce(a + b, a, b), value, frame)


def running_product(
    value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(product, lambda a, b: coalesce(a * b, a, b), value, frame)


def running_min(
    value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(F.min, least, value, frame)


def running_max(
    value: Column | str, frame: WindowFrame = WindowFrame.THROUGH
) -> RunningAggregate:
    return RunningAggregate(F.max, greatest, value, frame)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order`` within each group. Created by :func:`prepare_ordered_groups`.

    ``whole`` holds the groups that fit in one task. ``sliced`` holds the larger groups, with a ``_slice`` ID per row.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame | None
    sliced: DataFrame | None = None
    sliced_is_stored: bool = True

    @property
    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.whole
        sliced = self.sliced.drop("_slice")
        return sliced if self.whole is None else self.whole.unionByName(sliced)

    def running(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add one column per running aggregate. Chain calls when an aggregate depends on an earlier one."""
        whole = (
            None
            if self.whole is None
            else _apply_window_aggregates(self.whole, self.keys, self.order, aggregates)
        )
        sliced = None if self.sliced is None else self._across_slices(aggregates)
        return replace(self, whole=whole, sliced=sliced, sliced_is_stored=False)

    def with_columns(self, **columns: Column) -> "OrderedGroups":
        whole, sliced = (
            None if df is None else df.withColumns(columns)
            for df in (self.whole, self.sliced)
        )
        return replace(self, whole=whole, sliced=sliced)

    def reordered(self, order_by: Sequence[str]) -> "OrderedGroups":
        """Return the same groups with a new sort order. Only the large groups need to be sliced again."""
        if self.sliced is None:
            return replace(self, order=tuple(order_by))
        large_groups = materialize(self.sliced.drop("_slice"), "ordered")
        boundaries = _find_slice_boundaries(large_groups, self.keys, order_by)
        return OrderedGroups(
            self.keys,
            tuple(order_by),
            self.whole,
            _with_slice_id(large_groups, [*self.keys, *order_by], boundaries),
        )

    def _across_slices(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        df = (
            self.sliced
            if self.sliced_is_stored
            else materialize(self.sliced, "ordered")
        )
        slice_keys = (*self.keys, "_slice")

        subtotals = []
        carry_aggregates = {}
        combined_cols = []
        for name, agg in aggregates.items():
            carry_frame = (
                WindowFrame.AFTER
                if agg.span is WindowFrame.AFTER
                else WindowFrame.BEFORE
            )
            subtotals.append(agg.aggregate(agg.value).alias(name))
            carry_aggregates[f"_carry_{name}"] = replace(
                agg, value=name, span=carry_frame
            )
            combined_cols.append(
                agg.combine(col(f"_carry_{name}"), col(name)).alias(name)
            )

        # Every slice is adjacent to a boundary, so at most 2 * MAX_SLICES carry-over rows are broadcast.
        per_slice = _apply_window_aggregates(
            df.groupBy(*slice_keys).agg(*subtotals),
            self.keys,
            ["_slice"],
            carry_aggregates,
        )
        carry_values = per_slice.select(
            struct(*slice_keys).alias("_carry_to"), *carry_aggregates
        )
        partial_results = _apply_window_aggregates(
            df, slice_keys, self.order, aggregates
        )
        joined = partial_results.join(
            broadcast(carry_values), struct(*slice_keys) == col("_carry_to"), "left"
        )
        return joined.select(*df.columns, *combined_cols)


def prepare_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    stored: bool = False,
    at_most: int | None = None,
) -> OrderedGroups:
    """Prepare ``df`` for running aggregates. ``order_by`` should be unique within each group.

    Detecting large groups takes extra passes, so ``df`` is first materialized to scratch storage unless it is
    already ``stored``. Both steps are skipped if ``at_most``, a known upper bound on rows per group, is small.
    """
    keys, order_by = tuple(keys), tuple(order_by)
    if at_most is not None and at_most <= settings.get_min_slice_rows(df.sparkSession):
        return OrderedGroups(keys, order_by, df)
    if not stored:
        df = materialize(df, "ordered")
    boundaries = _find_slice_boundaries(df, keys, order_by)
    if not boundaries:
        return OrderedGroups(keys, order_by, df)
    is_large = _group_hash(keys).isin({boundary.group for boundary in boundaries})
    small_groups = df.filter(~is_large) if keys else None
    return OrderedGroups(
        keys,
        order_by,
        small_groups,
        _with_slice_id(df.filter(is_large), [*keys, *order_by], boundaries),
    )


def add_surrogate_key(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    *,
    after: int = 0,
    stored: bool = False,
    at_most: int | None = None,
) -> DataFrame:
    """Add a surrogate key of consecutive integers starting at ``after + 1``, ordered by ``order_by``."""
    global_group = prepare_ordered_groups(
        df, (), order_by, stored=stored, at_most=at_most
    )
    numbered = global_group.running(**{output_col: running_sum(lit(1))}).rows
    return numbered.select((col(output_col) + after).alias(output_col), *df.columns)


def _apply_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Apply the aggregates as regular window functions to groups that are known to fit in one task.

    Without keys, all rows go to a single partition. This only happens when the row count is known to be small.
    """

    def build_window_expr(agg: RunningAggregate) -> Column:
        # Spark re-evaluates a frame with a moving start for every row, so reverse the sort to cover following rows.
        direction = desc if agg.span is WindowFrame.AFTER else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        frame_end = 0 if agg.span is WindowFrame.THROUGH else -1
        return agg.aggregate(agg.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return df.withColumns(
        {name: build_window_expr(agg) for name, agg in aggregates.items()}
    )


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[Row]:
    """Sample evenly spaced boundaries in sort order, keeping them only for groups that span more than one.

    Each boundary has a ``group`` hash and a ``position``: the key and ordering column values, encoded as JSON.
    """
    spark = df.sparkSession
    row_count = df.count()
    num_slices = min(
        4 * settings.get_shuffle_partitions(spark),
        MAX_SLICES,
        row_count // settings.get_min_slice_rows(spark),
    )
    if num_slices < 2:
        return []

    sort_keys = df.select(*keys, *order_by)
    sample_size = min(row_count, num_slices * SAMPLES_PER_SLICE)
    candidates = (
        sort_keys.sample(sample_size / row_count, seed=0)
        .agg(sort_array(collect_list(struct("*"))).alias("sample"))
        .select(
            inline(
                F.filter(
                    "sample", lambda _, index: index % (sample_size // num_slices) == 0
                )
            )
        )
        .select(
            _group_hash(keys).alias("group"),
            to_json(struct("*"), _LOSSLESS_JSON_OPTIONS).alias("position"),
        )
        .collect()
    )
    return [
        current
        for previous, current in pairwise(candidates)
        if previous.group == current.group
    ]


def _with_slice_id(
    df: DataFrame, columns: list[str], boundaries: list[Row]
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before the row in sort order.

    The binary search is unrolled into one projection per step to use Spark codegen; a lambda would be interpreted.
    """
    node_index = col("_slice")
    sort_key = struct(*columns)
    schema = ArrayType(df.select(columns).schema)
    df = df.withColumn("_slice", lit(0))
    for level in reversed(range(len(boundaries).bit_length())):
        pivots_json = ",".join(
            boundary.position
            for boundary in boundaries[2**level - 1 :: 2 ** (level + 1)]
        )
        pivots = from_json(lit(f"[{pivots_json}]"), schema, _LOSSLESS_JSON_OPTIONS)
        df = df.withColumn(
            "_slice",
            2 * node_index + when(get(pivots, node_index) <= sort_key, 1).otherwise(0),
        )
    return df


def _group_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)
