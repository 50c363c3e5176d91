"""Compare two stored warehouses by content, ignoring differences in surrogate keys."""

from collections.abc import Mapping
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    pmod,
    shiftright,
    size,
    struct,
    try_element_at,
    try_subtract,
    when,
    xxhash64,
)

from starmart import settings
from starmart.functions.scalars import sum_or_zero
from starmart.operators.joins import star_join, estimate_row_bytes, salted_join
from starmart.operators.reshape import union_all
from starmart.schemas import (
    DIM_ACCOUNTS,
    DIM_CUSTOMERS,
    DIM_DATES,
    DIM_SYMBOL,
    DIM_TYPES,
    FACT_TRANSACTIONS,
    FOREIGN_KEYS,
    STAR_TABLES,
    Table,
)
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize
from starmart.sources.store import Snapshot, Store

# The business key column of each table. Foreign key columns must first be resolved to the parent's business key.
BUSINESS_KEYS = {
    DIM_DATES.name: "id_date",
    DIM_SYMBOL.name: "name_symbol",
    DIM_TYPES.name: "name_type_transacion",
    DIM_CUSTOMERS.name: "customer_natural_key",
    DIM_ACCOUNTS.name: "id_account",
    FACT_TRANSACTIONS.name: "account_id",
}


def compare_warehouses(before: Snapshot, after: Snapshot, store: Store) -> DataFrame:
    """Return one row per table and business key with added or removed rows. Identical rows are matched one to one.

    The changed rows are written to the ``<table>_changes`` tables in ``store``, with their removed and added counts.
    """
    with store.update() as draft:

        def compare_table(table: Table) -> DataFrame:
            changes = draft.replace(
                f"{table.name}_changes", _changes(before, after, table)
            )
            counts = changes.unionByName(
                _count_by_business_key(after, table), allowMissingColumns=True
            )
            key = col(BUSINESS_KEYS[table.name]).cast("string").alias("business_key")
            return counts.select(
                lit(table.name).alias("table_name"),
                key,
                "removed_rows",
                "added_rows",
                "count",
            )

        diffs = union_all(
            run_concurrently(
                store.spark, [partial(compare_table, table) for table in STAR_TABLES]
            )
        )

    removed, added, after_count = map(
        sum_or_zero, ("removed_rows", "added_rows", "count")
    )
    unchanged = after_count - added
    change_type = (
        when(removed + unchanged == 0, "inserted")
        .when(after_count == 0, "deleted")
        .otherwise("updated")
    )
    aggregates = (
        change_type.alias("change"),
        removed.alias("removed_rows"),
        added.alias("added_rows"),
        unchanged.alias("kept_rows"),
    )
    return (
        diffs.groupBy("table_name", "business_key")
        .agg(*aggregates)
        .filter("removed_rows + added_rows > 0")
    )


def _changes(before: Snapshot, after: Snapshot, table: Table) -> DataFrame:
    """Return rows whose counts differ between snapshots. ``gain`` is -1 before and 1 after, so matches sum to zero."""
    columns = _compared_columns(table)
    if table is FACT_TRANSACTIONS:
        deltas = _find_unmatched_facts(before, after)
    else:
        deltas = [
            side.read(table.name).withColumn("gain", lit(sign))
            for side, sign in ((before, -1), (after, 1))
        ]
    resolved = union_all(
        _with_business_keys(df.select(*columns, "gain"), snapshot, table, columns)
        for df, snapshot in zip(deltas, (before, after))
    )
    num_tasks = settings.estimate_task_count(after.spark, union_all(deltas).count())
    delta = col("gain")
    counts = greatest(-delta, lit(0)).alias("removed_rows"), greatest(
        delta, lit(0)
    ).alias("added_rows")
    partitioned = resolved.withColumn(
        "part", pmod(xxhash64(*columns), lit(16 * num_tasks))
    ).repartition(num_tasks, "part")
    return _sum_row_deltas(partitioned).select(*columns, *counts)


def _find_unmatched_facts(before: Snapshot, after: Snapshot) -> list[DataFrame]:
    """Return the unmatched facts as two DataFrames, using the surrogate keys of ``before`` and ``after`` respectively.

    This drops matching facts before business keys widen the rows. Facts that match under one warehouse's surrogate
    keys have the same content. Pairs that match only by business key remain in the result.
    """
    spark = after.spark
    columns = _compared_columns(FACT_TRANSACTIONS)
    old_facts = before.read(FACT_TRANSACTIONS.name)
    new_facts = after.read(FACT_TRANSACTIONS.name)
    parents = _get_parent_tables(FACT_TRANSACTIONS)
    key_map_dfs = run_concurrently(
        spark, [partial(_build_key_map, before, after, *fk) for fk in parents.items()]
    )
    key_maps = dict(zip(parents, key_map_dfs))
    deltas = _remap_foreign_keys(old_facts, key_maps).select(
        *columns, "has_new_keys", lit(-1).alias("gain")
    )
    deltas = deltas.union(new_facts.select(*columns, lit(True), lit(1)))

    # Salt only large accounts: shuffle data compresses much better when an account's facts share a partition.
    old_counts = (
        old_facts.groupBy("account_id")
        .count()
        .join(key_maps["account_id"], "account_id")
    )
    account_counts = (
        new_facts.groupBy("account_id")
        .count()
        .union(old_counts.select("new_account_id", "count"))
    )
    total_rows = old_facts.count() + new_facts.count()
    num_tasks = settings.estimate_task_count(spark, total_rows)
    num_splits = ceil(F.sum("count") / max(1, total_rows / (4 * num_tasks)))
    skewed_accounts = (
        account_counts.groupBy("account_id")
        .agg(num_splits.alias("parts"))
        .filter("parts > 1")
    )
    salt_buckets = when(col("has_new_keys"), coalesce("parts", lit(1))).otherwise(
        num_tasks
    )
    salted = deltas.join(broadcast(skewed_accounts), "account_id", "left").withColumn(
        "part", pmod(xxhash64(*columns), salt_buckets)
    )

    unmatched = materialize(
        _sum_row_deltas(
            salted.drop("parts").repartition(num_tasks, "account_id", "part")
        ),
        "unpaired",
        "zstd",
    )
    return [unmatched.filter("NOT has_new_keys"), unmatched.filter("has_new_keys")]


def _build_key_map(
    before: Snapshot, after: Snapshot, column: str, parent: Table
) -> DataFrame:
    """Map old surrogate keys to ``new_<column>``, the highest new key with the same business key, where one exists."""
    business_key = BUSINESS_KEYS[parent.name]
    new_keys = (
        after.read(parent.name)
        .groupBy(business_key)
        .agg(F.max(parent.key).alias(f"new_{column}"))
    )
    old_keys = before.read(parent.name).select(
        business_key, col(parent.key).alias(column)
    )
    return materialize(
        old_keys.join(new_keys, business_key).drop(business_key), "keys", "zstd"
    )


def _remap_foreign_keys(
    facts: DataFrame, key_maps: Mapping[str, DataFrame]
) -> DataFrame:
    """Remap either all of a fact's foreign keys or none of them; ``has_new_keys`` flags the remapped rows."""
    spark, joined = facts.sparkSession, facts
    packed_maps = dict(
        zip(
            key_maps,
            run_concurrently(
                spark,
                [
                    partial(_pack_key_map_for_broadcast, *item)
                    for item in key_maps.items()
                ],
            ),
        )
    )
    if shuffle_keys := [
        column
        for column, blocks in packed_maps.items()
        if blocks is None and column not in FACT_TRANSACTIONS.nullable
    ]:
        # Resolve the distinct key combinations first, so the facts are shuffled only once for all large dimensions.
        key_counts = materialize(
            facts.groupBy(shuffle_keys).agg(count("*").alias("weight")), "keys", "zstd"
        )
        combined_map = star_join(
            key_counts.drop("weight"),
            {column: key_maps[column] for column in shuffle_keys},
            spread_by=shuffle_keys,
        )
        joined = salted_join(
            facts,
            combined_map,
            shuffle_keys,
            "left",
            spread_by=[FACT_TRANSACTIONS.key],
            used=key_counts,
        )
    for column, blocks in packed_maps.items():
        if blocks is not None:
            block, offset = _block_and_offset(column)
            with_blocks = joined.join(broadcast(blocks), block == col("block"), "left")
            new_key = col(column) + try_element_at("shifts", offset)
            joined = with_blocks.withColumn(f"new_{column}", new_key).drop(
                *blocks.columns
            )
        elif column not in shuffle_keys:
            # Join nullable keys separately: a single null would stop the whole composite key from matching.
            joined = star_join(
                joined, {column: key_maps[column]}, spread_by=[FACT_TRANSACTIONS.key]
            )
    all_mapped = reduce(
        and_, (isnull(column) | isnotnull(f"new_{column}") for column in key_maps)
    )
    key_columns = {
        column: when(all_mapped, col(f"new_{column}")).otherwise(col(column))
        for column in key_maps
    }
    return joined.withColumns(key_columns | {"has_new_keys": all_mapped})


def _pack_key_map_for_broadcast(column: str, key_map: DataFrame) -> DataFrame | None:
    """Delta-encode a key map as 32-bit ``shifts`` per ``block``, reducing it to a fifth of its size.

    Return ``None`` if a delta does not fit in 32 bits or the result is too large to broadcast.
    """
    block, offset = _block_and_offset(column)
    key_delta = try_subtract(f"new_{column}", column).try_cast("int")
    if not key_map.filter(key_delta.isNull()).isEmpty():
        return None
    deltas_by_offset = map_from_entries(collect_list(struct(offset, key_delta))).alias(
        "shifts"
    )
    blocks = materialize(
        key_map.groupBy(block.alias("block")).agg(deltas_by_offset), "shifts"
    )
    size_bytes = blocks.agg(
        sum_or_zero(estimate_row_bytes(8) + 5 * size("shifts"))
    ).first()[0]
    return (
        blocks if size_bytes <= settings.broadcast_bytes(key_map.sparkSession) else None
    )


def _block_and_offset(key: str) -> tuple[Column, Column]:
    return shiftright(key, 6), col(key).bitwiseAND(63).cast("tinyint")


def _sum_row_deltas(df: DataFrame) -> DataFrame:
    """Sum ``gain`` over identical rows and drop those that net to zero.

    Expects repartitioned input, since partial aggregation before the shuffle would only waste memory.
    """
    group_columns = [name for name in df.columns if name != "gain"]
    return (
        df.groupBy(group_columns).agg(F.sum("gain").alias("gain")).filter("gain != 0")
    )


def _count_by_business_key(snapshot: Snapshot, table: Table) -> DataFrame:
    """Return one or more partial ``count`` rows per business key, which sum to its total row count."""
    key = BUSINESS_KEYS[table.name]
    counts = snapshot.read(table.name).groupBy(key).count()
    return _with_business_keys(counts, snapshot, table, [key])


def _with_business_keys(
    df: DataFrame, snapshot: Snapshot, table: Table, spread_by: list[str]
) -> DataFrame:
    """Replace each surrogate foreign key in ``df`` with the parent table's business key."""
    key_lookups = {
        column: snapshot.read(parent.name)
        .select(parent.key, BUSINESS_KEYS[parent.name])
        .toDF(column, f"{column}_resolved")
        for column, parent in _get_parent_tables(table).items()
        if column in df.columns
    }
    resolved_columns = [
        col(f"{name}_resolved" if name in key_lookups else name).alias(name)
        for name in df.columns
    ]
    return star_join(df, key_lookups, spread_by).select(resolved_columns)


def _get_parent_tables(table: Table) -> dict[str, Table]:
    """Return the parent tables that have a surrogate key, indexed by foreign key column."""
    return {
        fk.column: fk.parent
        for fk in FOREIGN_KEYS
        if fk.child is table and fk.parent is not DIM_DATES
    }


def _compared_columns(table: Table) -> list[str]:
    return [name for name in table.columns if name != table.key or table is DIM_DATES]
