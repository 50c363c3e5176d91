"""Building the star schema and publishing it only if it is sound."""

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month, year

from starmart.functions.scalars import sum_or_zero
from starmart.functions.trades import SOURCE_ORDER
from starmart.operators import constraints
from starmart.operators.joins import lookup, star_join
from starmart.operators.reshape import no_rows, union_all
from starmart.plans import accounts, audit, customers, pages, transactions
from starmart.plans.accounts import AccountDirectory
from starmart.plans.customers import CUSTOMER_KEY
from starmart.schemas import (
    COLLECTIONS,
    DIM_ACCOUNTS,
    DIM_CUSTOMERS,
    DIM_DATES,
    DIM_SYMBOL,
    DIM_TYPES,
    FACT_TRANSACTIONS,
    FOREIGN_KEYS,
    STAR_TABLES,
)
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize, released_afterwards
from starmart.sources.store import Draft, Snapshot, Store
from starmart.sources.tables import RawData

log = logging.getLogger(__name__)


class LoadAborted(Exception):
    """The inputs were refused before anything was written."""


def return_empty_on_abort(schema: str) -> Callable:
    """For jobs that start with a load: if its inputs are refused, log why and return an empty ``schema``."""

    def decorate(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(job)
        def guarded(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return job(spark, *args, **kwargs)
            except LoadAborted as reason:
                log.error("%s aborted, nothing was written: %s", job.__name__, reason)
                return no_rows(spark, schema)

        return guarded

    return decorate


def build_warehouse(
    store: Store, raw: RawData, notes: Mapping[str, DataFrame] | None = None
) -> Snapshot:
    """Replace everything in ``store`` by a star schema built from ``raw``, in one step as readers see it.

    Bad documents are skipped and counted. Raises :class:`LoadAborted` for a missing or empty collection and
    ``IntegrityError`` for a broken rule; then, as after any other failure, the store is unchanged.
    ``notes`` are further tables about the inputs, which are published together with the star.
    """
    validate_inputs(store.spark, raw)
    with store.update(start_empty=True) as draft:
        further = [
            partial(draft.replace, name, rows) for name, rows in (notes or {}).items()
        ]
        run_concurrently(store.spark, [partial(write_star, draft, raw), *further])
    log.info("Published version %d of %s", draft.version, store.root)
    return draft


def ensure_warehouse(store: Store, raw: RawData) -> Snapshot:
    """The warehouse in ``store``, built from ``raw`` first if there is none."""
    stored = store.snapshot()
    return (
        stored
        if FACT_TRANSACTIONS.name in stored.tables
        else build_warehouse(store, raw)
    )


def validate_inputs(spark: SparkSession, raw: RawData) -> None:
    """Refuse a missing or empty collection, which would otherwise replace a good warehouse by an empty one."""

    def has_rows(name: str) -> bool:
        try:
            return not getattr(raw, name).isEmpty()
        except FileNotFoundError:
            return False

    found = run_concurrently(spark, [partial(has_rows, name) for name in COLLECTIONS])
    if lacking := [name for name, present in zip(COLLECTIONS, found) if not present]:
        raise LoadAborted(f"missing or empty: {', '.join(lacking)}")


def write_star(draft: Draft, raw: RawData) -> None:
    """Write the six tables and their audit to ``draft``, and verify them."""
    with released_afterwards(draft.spark):
        directory, typed = run_concurrently(
            draft.spark,
            [
                partial(write_parties, draft, raw),
                partial(_stage_transactions, draft, raw),
            ],
        )
        classified = pages.classify_pages(typed, directory)

        def write_facts() -> None:
            numbered = pages.number_facts(typed, classified, FACT_TRANSACTIONS.key)
            symbols = draft.read(DIM_SYMBOL.name)
            types = draft.read(DIM_TYPES.name)
            draft.replace(
                FACT_TRANSACTIONS.name, transactions.fact_rows(numbered, symbols, types)
            )
            verify_constraints(read_star_tables(draft))

        def write_audit() -> None:
            outcomes = [
                audit.count_customer_outcomes(raw.customers),
                audit.count_account_outcomes(
                    raw.accounts, draft.read(DIM_ACCOUNTS.name)
                ),
                audit.count_fact_outcomes(pages.count_by_reason(classified)),
                audit.count_date_outcomes(transactions.count_by_day(typed)),
            ]
            audit.record_outcomes(draft, union_all(outcomes))

        run_concurrently(draft.spark, [write_facts, write_audit])


def _stage_transactions(draft: Draft, raw: RawData) -> DataFrame:
    """Type the transactions into scratch space, and write the three dimensions that they define.

    This is the one pass that parses the nested text. Everything later reads a few typed columns of its result.
    """
    columns = (
        *SOURCE_ORDER,
        "account_id",
        *transactions.TRADE_VALUE_COLUMNS,
        "defect",
        "is_coded",
    )
    count = raw.transactions.agg(sum_or_zero(transactions.bucket_size())).first()[0]
    typed = pages.materialize_by_page(
        transactions.parse_buckets(raw.transactions).select(*columns), count
    )
    run_concurrently(
        draft.spark,
        [
            lambda: draft.replace(
                DIM_SYMBOL.name, transactions.build_label_dimension(typed, "symbol")
            ),
            lambda: draft.replace(
                DIM_TYPES.name,
                transactions.build_label_dimension(typed, "transaction_code"),
            ),
            lambda: draft.replace(
                DIM_DATES.name, transactions.dim_dates(transactions.count_by_day(typed))
            ),
        ],
    )
    return typed


def write_parties(draft: Draft, raw: RawData) -> AccountDirectory:
    """Write the customer and account dimensions; returns the directory that leads transactions to them."""
    sizes, account_documents = run_concurrently(
        draft.spark,
        [lambda: customers.compute_customer_stats(raw.customers), raw.accounts.count],
    )
    stored_customers = draft.replace(
        DIM_CUSTOMERS.name, customers.dim_customers(raw.customers, sizes.documents)
    )
    owners = customers.resolve_owner_ids(
        raw.customers, customers.build_customer_key_map(stored_customers), sizes
    )
    owned = accounts.owned_accounts(raw.accounts, owners, sizes)
    stored_accounts = draft.replace(
        DIM_ACCOUNTS.name, accounts.dim_accounts(owned, account_documents)
    )
    return AccountDirectory.of_owners(
        owners, accounts.build_account_key_map(stored_accounts), sizes
    )


def read_star_tables(snapshot: Snapshot) -> dict[str, DataFrame]:
    return {table.name: snapshot.read(table.name) for table in STAR_TABLES}


def verify_constraints(tables: dict[str, DataFrame]) -> None:
    """Raise ``IntegrityError`` unless the six tables keep all their not-null, unique and foreign-key rules."""
    declared = [(table, tables[table.name]) for table in STAR_TABLES]
    checks = [
        lambda: verify_foreign_keys(tables),
        lambda: constraints.raise_on_violations(
            constraints.find_row_violations(declared)
        ),
        lambda: constraints.raise_on_violations(
            constraints.count_duplicate_primary_keys(declared)
        ),
        lambda: constraints.raise_on_violations(
            constraints.count_unique_violations(declared)
        ),
    ]
    run_concurrently(tables[FACT_TRANSACTIONS.name].sparkSession, checks)


def verify_foreign_keys(tables: dict[str, DataFrame]) -> None:
    """Raise ``IntegrityError`` if any row points at a parent that does not exist."""
    constraints.raise_on_violations(
        constraints.count_foreign_key_violations(
            constraints.get_foreign_key_relations(tables, FOREIGN_KEYS)
        )
    )


def verify_new_facts(snapshot: Snapshot, facts: DataFrame) -> None:
    """:func:`verify_foreign_keys` for a batch of facts alone."""
    foreign_keys = [key for key in FOREIGN_KEYS if key.child is FACT_TRANSACTIONS]
    relations = constraints.get_foreign_key_relations(
        read_star_tables(snapshot) | {FACT_TRANSACTIONS.name: facts}, foreign_keys
    )
    constraints.raise_on_violations(
        constraints.count_foreign_key_violations(relations, few_children=True)
    )


def summarize_tables(snapshot: Snapshot) -> DataFrame:
    """Per stored table of the star, its number of rows and the range of its primary key."""
    keys = [
        snapshot.read(table.name).select(lit(number), table.key)
        for number, table in enumerate(STAR_TABLES)
    ]
    # One null key per table gives an empty table its row.
    placeholders = snapshot.spark.range(
        0, len(STAR_TABLES), numPartitions=1
    ).selectExpr("int(id) AS table", "NULL AS key")
    totals = (
        reduce(DataFrame.union, keys, placeholders)
        .groupBy("table")
        .agg(
            F.count("key").alias("row_count"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
        )
    )
    name = lit([table.name for table in STAR_TABLES])[col("table")].alias("table_name")
    return totals.select(name, "row_count", "min_key", "max_key")


def denormalize_facts(snapshot: Snapshot) -> DataFrame:
    """The star as one flat table, for tools that cannot join: each fact with its ticker, account and owner."""
    star = read_star_tables(snapshot)
    owners = star[DIM_CUSTOMERS.name].selectExpr(
        "id_customer AS customer_id", CUSTOMER_KEY, "tier", "birthdate"
    )
    held = (
        star[DIM_ACCOUNTS.name]
        .withColumnRenamed(DIM_ACCOUNTS.key, "account_id")
        .drop("products")
    )
    # A fact's customer is its account's owner, so joining those two first spares the facts one of two shuffles.
    parties = lookup(held, owners, ["customer_id"], spread_by=["account_id"]).drop(
        "customer_id"
    )
    dimensions = {
        "account_id": materialize(parties, "parties"),
        "symbol_id": star[DIM_SYMBOL.name].withColumnRenamed(
            DIM_SYMBOL.key, "symbol_id"
        ),
    }
    wide = star_join(
        star[FACT_TRANSACTIONS.name], dimensions, spread_by=[FACT_TRANSACTIONS.key]
    )
    return wide.select(
        "id_transaction",
        "transaction_date",
        year("transaction_date").alias("year"),
        month("transaction_date").alias("month"),
        "transaction_code",
        "name_symbol",
        "amount",
        "price",
        "total",
        "id_account",
        "limit_budget",
        "customer_natural_key",
        "tier",
        "birthdate",
    )
