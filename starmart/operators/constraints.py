"""Not-null, check, unique and foreign key constraints for tables that have no database to enforce them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, shiftright, when

from starmart.functions.scalars import sum_or_zero
from starmart.operators.cleaning import first_violation
from starmart.operators.joins import lookup
from starmart.operators.reshape import build_summary_rows, union_all
from starmart.schemas import ForeignKey, Table
from starmart.sources.scratch import materialize
from starmart.sources.store import Store

# Maps each relation name to a pair of single-column DataFrames: (child foreign keys, parent keys).
Relations = Mapping[str, tuple[DataFrame, DataFrame]]


class IntegrityError(Exception):
    """Raised when tables violate their constraints. ``violations`` maps each rule to its number of failing rows."""

    def __init__(self, violations: dict[str, int]):
        super().__init__(
            "; ".join(
                f"{rule}: {row_count} rows"
                for rule, row_count in sorted(violations.items())
            )
        )
        self.violations = violations


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns of ``table`` and cast them to their declared types."""
    return df.selectExpr(
        *[
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in table.columns.items()
        ]
    )


def insert_or_skip(
    store: Store,
    table: str,
    df: DataFrame,
    *,
    faults: Mapping[str, Column],
    unique: str,
    order: str,
) -> DataFrame:
    """Append the first valid row for each new ``unique`` key. A row is valid if it matches none of the ``faults``.

    Returns all input rows with an ``outcome``: the first violation, ``duplicate_key`` or ``accepted``. Invalid
    rows are excluded before deduplication and existing keys are skipped, so the insert is idempotent. ``order``
    must be unique; accepted rows are joined back on it to avoid skew from heavily duplicated keys.
    """
    with store.update() as transaction:
        validated = df.withColumn("outcome", first_violation(faults))
        accepted_keys = (
            validated.filter(col("outcome").isNull())
            .groupBy(unique)
            .agg(F.min(order).alias(order))
        )
        if table in transaction.tables:
            accepted_keys = accepted_keys.join(
                transaction.read(table), unique, "left_anti"
            )
        classified = validated.join(
            accepted_keys.select(order, lit("accepted").alias("_won")), order, "left"
        )
        outcome = coalesce("outcome", "_won", lit("duplicate_key")).alias("outcome")
        outcomes = materialize(classified.select(*df.columns, outcome), "outcomes")
        transaction.append(
            table, outcomes.filter(col("outcome") == "accepted").drop("outcome")
        )
    return outcomes


def raise_on_violations(violations_df: DataFrame) -> None:
    """Raise :class:`IntegrityError` with the total ``rows`` per ``rule`` if ``violations_df`` is not empty."""
    if violations := dict(violations_df.groupBy("rule").sum("rows").collect()):
        raise IntegrityError(violations)


def find_row_violations(tables: Sequence[tuple[Table, DataFrame]]) -> DataFrame:
    """Return one violation per row with a null in a required column or an empty string in a non-empty column."""

    def check_table(table: Table, df: DataFrame) -> DataFrame:
        conditions = {f"{name} is null": f"{name} IS NULL" for name in table.required}
        conditions |= {f"{name} is empty": f"{name} = ''" for name in table.non_empty}
        when_clauses = " ".join(
            f"WHEN {condition} THEN '{table.name}.{rule}'"
            for rule, condition in conditions.items()
        )
        # A plain OR filter is pushed down to Parquet, where null count statistics can avoid reading any rows.
        return df.filter(" OR ".join(conditions.values())).selectExpr(
            f"CASE {when_clauses} END AS rule", "1 AS rows"
        )

    return union_all(check_table(table, df) for table, df in tables)


def count_duplicate_primary_keys(
    tables: Sequence[tuple[Table, DataFrame]],
) -> DataFrame:
    """Count duplicate ``rows`` for each primary key ``rule``, excluding the first occurrence of each key.

    Keys are integers, so they are shuffled as 64-bit bitmaps instead of as individual rows.
    """
    keys = union_all(
        df.selectExpr(f"{index} AS table", f"CAST({table.key} AS bigint) AS key")
        for index, (table, df) in enumerate(tables)
    )
    distinct_count = expr("bit_count(bit_or(shiftleft(1L, CAST(key & 63 AS INT))))")
    buckets = (
        keys.dropna()
        .groupBy("table", shiftright("key", 6))
        .agg((count("*") - distinct_count).alias("rows"))
    )
    rules = lit([f"{table.name}.{table.key} repeats" for table, _ in tables])
    return buckets.filter("rows > 0").select(rules[col("table")].alias("rule"), "rows")


def count_unique_violations(tables: Sequence[tuple[Table, DataFrame]]) -> DataFrame:
    """Count duplicate ``rows`` for each unique column ``rule``, excluding the first occurrence of each value."""
    values = union_all(
        df.selectExpr(
            f"'{table.name}.{name} repeats' AS rule", f"CAST({name} AS string) AS value"
        )
        for table, df in tables
        for name in table.unique
    )
    duplicate_counts = (
        values.dropna().groupBy("rule", "value").agg((count("*") - 1).alias("rows"))
    )
    return duplicate_counts.filter("rows > 0").select("rule", "rows")


def get_foreign_key_relations(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> Relations:
    """Return the child and parent columns of each foreign key."""
    return {
        key.name: (
            tables[key.child.name].select(key.column),
            tables[key.parent.name].select(key.parent.key),
        )
        for key in foreign_keys
    }


def count_foreign_key_violations(
    relations: Relations, few_children: bool = False
) -> DataFrame:
    """Count orphaned ``rows`` for each foreign key ``rule``.

    With ``few_children``, a second pass over the child tables avoids shuffling large parent tables.
    """
    child_keys, parent_keys = _get_child_and_parent_keys(relations)
    join_keys = ["relation", "value"]
    orphans = (
        lookup(child_keys, parent_keys, join_keys, "anti", spread_by=join_keys)
        if few_children
        else child_keys.join(parent_keys, join_keys, "anti")
    )
    rules = lit([f"{name} has no parent" for name in relations])
    return orphans.select(
        rules[col("relation")].alias("rule"), col("count").alias("rows")
    )


def count_orphans(relations: Relations) -> DataFrame:
    """Count non-null foreign keys (``checked_rows``) and those without a parent (``orphan_rows``) per ``relation``."""
    child_keys, parent_keys = _get_child_and_parent_keys(relations)
    joined = child_keys.join(
        parent_keys.distinct().withColumn("found", lit(True)),
        ["relation", "value"],
        "left",
    )

    def summarize_relation(index: int, name: str) -> dict[str, Column | str]:
        checked = when(col("relation") == index, col("count"))
        orphans = when(col("found").isNull(), checked)
        return {
            "relation": name,
            "checked_rows": sum_or_zero(checked),
            "orphan_rows": sum_or_zero(orphans),
        }

    return build_summary_rows(
        joined,
        [summarize_relation(index, name) for index, name in enumerate(relations)],
    )


def _get_child_and_parent_keys(relations: Relations) -> tuple[DataFrame, DataFrame]:
    """Return child key counts and parent keys by relation index. Counting first means each child key joins once."""

    def union_with_relation_index(tables: Sequence[DataFrame]) -> DataFrame:
        return union_all(
            df.toDF("value").withColumn("relation", lit(index))
            for index, df in enumerate(tables)
        )

    children, parents = zip(*relations.values())
    return union_with_relation_index(children).dropna().groupBy(
        "relation", "value"
    ).count(), union_with_relation_index(parents)
