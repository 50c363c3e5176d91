"""Apply updates to customer documents, which may arrive out of order.

Versions are ordered by ``changed_at``, then ``update_id``. The last version applied to each customer and account is
stored alongside the warehouse, so stale, late-arriving updates are detected and ignored.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from starmart.functions.scalars import sum_or_zero
from starmart.functions.tiers import current_tier
from starmart.operators.constraints import (
    conform_to_schema,
    raise_on_violations,
    count_foreign_key_violations,
)
from starmart.operators.dedup import keep_last
from starmart.operators.joins import lookup, estimate_row_bytes
from starmart.operators.ordered import (
    WindowFrame,
    add_surrogate_key,
    prepare_ordered_groups,
    running_max,
    running_min,
    running_sum,
)
from starmart.plans.customers import (
    CUSTOMER_KEY,
    explode_accounts,
    filter_valid_customers,
    build_customer_key_map,
    with_attributes,
)
from starmart.plans.mart import StoredMart
from starmart.plans.transactions import get_max_primary_key
from starmart.schemas import DIM_ACCOUNTS, DIM_CUSTOMERS, FACT_TRANSACTIONS, Table
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize
from starmart.sources.store import Draft, Store

ATTRIBUTE_COLUMNS = ("name_customer", "username", "birthdate", "tier", "benefits")
VERSION_COLUMNS = ("changed_at", "update_id")


def upsert_customers(store: Store, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the stored customer dimension and return it with each row's ``merge_outcome``.

    Existing customers keep their surrogate key, new ones get the next keys in sequence, and none are deleted.
    """
    with store.update() as draft:
        existing = draft.read(DIM_CUSTOMERS.name)
        newer_versions = _record_newer_versions(
            draft, "customer_versions", _get_latest_versions(updates), CUSTOMER_KEY
        )
        matched = newer_versions.join(
            existing.select(CUSTOMER_KEY, DIM_CUSTOMERS.key), CUSTOMER_KEY
        )
        changes = conform_to_schema(matched, DIM_CUSTOMERS).union(
            _build_new_customer_rows(newer_versions, existing)
        )
        _upsert(
            draft,
            DIM_CUSTOMERS.name,
            materialize(changes, "customers"),
            DIM_CUSTOMERS.key,
        )
        draft.merge_small_folders()
        merged = draft.read(DIM_CUSTOMERS.name)

    old_attributes = col("earlier")
    is_unchanged = old_attributes == struct(*ATTRIBUTE_COLUMNS)
    outcome = (
        when(old_attributes.isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    compared = merged.join(
        existing.select(CUSTOMER_KEY, struct(*ATTRIBUTE_COLUMNS).alias("earlier")),
        CUSTOMER_KEY,
        "left",
    )
    return compared.select(
        CUSTOMER_KEY,
        DIM_CUSTOMERS.key,
        *ATTRIBUTE_COLUMNS,
        outcome.alias("merge_outcome")
    )


def tier_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each customer's SCD Type 2 tier history. The dimension row is the first version (null ``valid_from``)."""
    initial = customers.select(
        CUSTOMER_KEY, lit(None).cast("timestamp_ntz").alias("valid_from"), "tier"
    )
    by_timestamp = filter_valid_customers(updates).groupBy(
        CUSTOMER_KEY, col("changed_at").alias("valid_from")
    )
    tier_updates = by_timestamp.agg(
        max_by(current_tier(col("tier_and_details")), "update_id").alias("tier")
    )

    versions = prepare_ordered_groups(
        initial.unionByName(tier_updates), [CUSTOMER_KEY], ["valid_from"]
    )
    versions = versions.running(
        previous=running_max(struct("valid_from", "tier"), WindowFrame.BEFORE)
    )
    is_period_start = col("previous").isNull() | ~col("previous.tier").eqNullSafe(
        col("tier")
    )
    periods = versions.running(
        period_no=running_sum(is_period_start.cast("int")),
        valid_to=running_min(
            when(is_period_start, col("valid_from")), WindowFrame.AFTER
        ),
    )
    return periods.rows.filter(is_period_start).select(
        CUSTOMER_KEY,
        col("period_no").cast("int"),
        "tier",
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def tier_at_trade(history: DataFrame, trades: DataFrame) -> DataFrame:
    """Look up the customer's tier as of each trade's ``transaction_date`` in the output of :func:`tier_history`.

    A range join would compare each of a customer's trades with every period. This as-of join instead unions both into
    one timeline per customer, orders changes before trades with the same timestamp, and forward-fills the tier.
    """
    changes = history.select(
        CUSTOMER_KEY, col("valid_from").alias("transaction_date"), "period_no", "tier"
    )
    trade_events = trades.select(CUSTOMER_KEY, "transaction_date", "message_id")
    events = changes.unionByName(trade_events, allowMissingColumns=True)
    timeline = prepare_ordered_groups(
        events, [CUSTOMER_KEY], ["transaction_date", "message_id"]
    )
    filled = timeline.running(period=running_max(struct("period_no", "tier"))).rows
    return filled.dropna(subset="message_id").select(
        "message_id", CUSTOMER_KEY, "transaction_date", "period.tier"
    )


def restate_ownership(store: Store, updates: DataFrame) -> DataFrame:
    """Reassign accounts and their facts to the customers who listed them most recently, and return the transfers.

    Owners missing from the warehouse are inserted. No rows are deleted, surrogate keys are preserved, and only files
    containing a transferred account are rewritten.
    """
    with store.update() as draft:
        claims = _record_newer_versions(
            draft, "account_claims", get_latest_ownership_claims(updates), "account_id"
        )
        old_owners = StoredMart(draft).named_accounts.select(
            "account_id", col(CUSTOMER_KEY).alias("old_owner_key")
        )
        changed = claims.join(old_owners, "account_id").filter(
            col(CUSTOMER_KEY) != col("old_owner_key")
        )
        transfers = materialize(
            changed.select("account_id", "old_owner_key", CUSTOMER_KEY), "moves"
        )

        resolved = with_owner_ids(draft, transfers, updates)
        account_keys = draft.read(DIM_ACCOUNTS.name).select(
            col("id_account").alias("account_id"), DIM_ACCOUNTS.key
        )
        transferred_accounts = materialize(
            lookup(
                account_keys, resolved, ["account_id"], spread_by=[DIM_ACCOUNTS.key]
            ),
            "moved-rows",
        )

        new_owners = transferred_accounts.select(DIM_ACCOUNTS.key, "customer_id")
        accounts, facts = run_concurrently(
            draft.spark,
            [
                lambda: _reassign_account_rows(
                    draft, DIM_ACCOUNTS, DIM_ACCOUNTS.key, new_owners
                ),
                lambda: _reassign_account_rows(
                    draft, FACT_TRANSACTIONS, "account_id", new_owners
                ),
            ],
        )
        # Validate only the customer foreign keys, since no other key has changed.
        customer_ids = draft.read(DIM_CUSTOMERS.name).select(DIM_CUSTOMERS.key)
        rewritten = {"account_customer": accounts, "fact_customer": facts}
        relations = {
            name: (child.select("customer_id"), customer_ids)
            for name, child in rewritten.items()
        }
        raise_on_violations(count_foreign_key_violations(relations, few_children=True))
        draft.merge_small_folders()

    fact_keys = facts.select(
        col("account_id").alias(DIM_ACCOUNTS.key), FACT_TRANSACTIONS.key
    )
    transferred_facts = lookup(
        fact_keys,
        new_owners,
        [DIM_ACCOUNTS.key],
        "semi",
        spread_by=[FACT_TRANSACTIONS.key],
    )
    return (
        transferred_accounts.join(
            transferred_facts.groupBy(DIM_ACCOUNTS.key).count(),
            DIM_ACCOUNTS.key,
            "left",
        )
        .groupBy(
            "account_id", "old_owner_key", col(CUSTOMER_KEY).alias("new_owner_key")
        )
        .agg(count("*").alias("account_rows"), sum_or_zero("count").alias("fact_rows"))
    )


def get_latest_ownership_claims(updates: DataFrame) -> DataFrame:
    """Return each account id in ``updates`` with the customer key and version of the latest update that lists it."""
    return keep_last(
        explode_accounts(updates, *VERSION_COLUMNS), ["account_id"], VERSION_COLUMNS
    )


def with_owner_ids(draft: Draft, claims: DataFrame, updates: DataFrame) -> DataFrame:
    """Add ``customer_id`` to ``claims``, first inserting any missing owners into the dimension from ``updates``."""
    owners = _get_latest_versions(updates).join(
        claims.select(CUSTOMER_KEY).distinct(), CUSTOMER_KEY, "left_semi"
    )
    draft.append(
        DIM_CUSTOMERS.name,
        _build_new_customer_rows(owners, draft.read(DIM_CUSTOMERS.name)),
    )
    return lookup(
        claims,
        build_customer_key_map(draft.read(DIM_CUSTOMERS.name)),
        [CUSTOMER_KEY],
        spread_by=["account_id"],
    )


def _reassign_account_rows(
    draft: Draft, table: Table, account_column: str, new_owners: DataFrame
) -> DataFrame:
    """Set ``customer_id`` to the new owner on the rows of each transferred account, and return the rewritten rows."""
    changes = new_owners.toDF(account_column, "new_owner")
    size_bytes = new_owners.count() * estimate_row_bytes(2)

    def join_changes(df: DataFrame, how: str) -> DataFrame:
        return lookup(
            df,
            changes,
            [account_column],
            how,
            spread_by=[table.key],
            table_bytes=size_bytes,
        )

    def update_owner(df: DataFrame) -> DataFrame:
        return conform_to_schema(
            join_changes(df, "left").withColumn(
                "customer_id", coalesce("new_owner", "customer_id")
            ),
            table,
        )

    return draft.rewrite_files(
        table.name, lambda df: join_changes(df, "semi"), update_owner
    )


def _get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version for each customer key, with its lowest ``update_id`` as ``first_update``."""
    latest = max_by(
        struct(*VERSION_COLUMNS, *ATTRIBUTE_COLUMNS), struct(*VERSION_COLUMNS)
    ).alias("latest")
    by_customer = with_attributes(filter_valid_customers(updates)).groupBy(CUSTOMER_KEY)
    aggregated = by_customer.agg(latest, F.min("update_id").alias("first_update"))
    return aggregated.select(CUSTOMER_KEY, "first_update", "latest.*")


def _record_newer_versions(
    draft: Draft, version_table: str, incoming: DataFrame, key: str
) -> DataFrame:
    """Return the ``incoming`` rows newer than their key's entry in ``version_table``, and upsert their versions."""
    versions = incoming.select(key, struct(*VERSION_COLUMNS).alias("applied"))
    applied = (
        draft.read(version_table)
        if version_table in draft.tables
        else versions.limit(0)
    )
    is_newer = col("applied").isNull() | (struct(*VERSION_COLUMNS) > col("applied"))
    newer_versions = materialize(
        incoming.join(applied, key, "left").filter(is_newer).drop("applied"), "versions"
    )
    _upsert(
        draft,
        version_table,
        newer_versions.select(key, struct(*VERSION_COLUMNS).alias("applied")),
        key,
    )
    return newer_versions


def _upsert(draft: Draft, table: str, changes: DataFrame, key: str) -> None:
    """Delete rows with matching keys, rewriting only the affected files, then append the materialized ``changes``."""
    if table in draft.tables:
        join_changes = partial(
            lookup, table=changes.select(key), keys=[key], spread_by=[key]
        )
        draft.rewrite_files(
            table, partial(join_changes, how="semi"), partial(join_changes, how="anti")
        )
    draft.append(table, changes)


def _build_new_customer_rows(versions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build rows for customers missing from ``dimension``, assigning the next surrogate keys by ``first_update``."""
    new_customers = versions.join(dimension, CUSTOMER_KEY, "left_anti")
    max_id = get_max_primary_key(dimension, DIM_CUSTOMERS)
    return conform_to_schema(
        add_surrogate_key(
            new_customers, ["first_update"], DIM_CUSTOMERS.key, after=max_id
        ),
        DIM_CUSTOMERS,
    )
