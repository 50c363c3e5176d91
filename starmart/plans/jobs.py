"""Jobs that run the full load, or a single step of it, on a folder of raw tables.

Jobs that write take the ``location`` of a store; without one they use a new store in scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, to_json

from starmart.functions import tiers
from starmart.functions.scalars import array_size_or_zero
from starmart.functions.trades import SOURCE_ORDER
from starmart.operators import cleaning, constraints
from starmart.operators.dedup import keep_first
from starmart.operators.ordered import add_surrogate_key
from starmart.plans import audit, customers, publish, transactions, warehouse
from starmart.plans.customers import CUSTOMER_KEY
from starmart.schemas import (
    DIM_ACCOUNTS,
    DIM_CUSTOMERS,
    DIM_DATES,
    DIM_SYMBOL,
    DIM_TYPES,
    FACT_TRANSACTIONS,
    TRANSACTION_FIELDS,
)
from starmart.sources.scratch import materialize, new_scratch_path, released_afterwards
from starmart.sources.store import Store
from starmart.sources.tables import DataFolder


def flatten_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested buckets into one raw row per transaction, keeping its source position for lineage."""
    return _read_flat_transactions(spark, data_dir).select(
        *SOURCE_ORDER, "account_id", *TRANSACTION_FIELDS
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every transaction date and birthdate to UTC and report its source format."""
    flat_df = _read_transactions_for_parsing(spark, data_dir, "date_json")
    trade_dates_df = flat_df.select(
        lit("transaction").alias("origin"), *SOURCE_ORDER, "date_json"
    )
    birthdates_df = DataFolder(spark, data_dir).customers.select(
        lit("birthdate"), "src_ord", lit(0), "birthdate_json"
    )
    dates_df = cleaning.normalize_dates(
        trade_dates_df.union(birthdates_df), "date_json", "instant"
    )
    return dates_df.select("origin", *SOURCE_ORDER, "date_form", "instant")


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every transaction's amount, price and total, and report which field, if any, prevents loading it."""
    typed_df = transactions.coerce_measures(
        _read_transactions_for_parsing(spark, data_dir, "amount", "price", "total")
    )
    return typed_df.select(*SOURCE_ORDER, "amount", "price", "total", "bad_field")


def customer_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the natural key to each customer document that has a username and a name."""
    keyed_df = customers.filter_valid_customers(DataFolder(spark, data_dir).customers)
    return keyed_df.select("src_ord", "username", "name", CUSTOMER_KEY)


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate customers by natural key, keeping the first document."""
    return keep_first(
        customer_natural_key(spark, data_dir), [CUSTOMER_KEY], ["src_ord"]
    )


def active_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the current tier and benefits from each customer document's tier entries."""
    tier_entries = col("tier_and_details")
    return DataFolder(spark, data_dir).customers.select(
        "src_ord",
        array_size_or_zero(tiers.active_entries(tier_entries)).alias("active_entries"),
        tiers.current_tier(tier_entries).alias("tier"),
        to_json(tiers.active_benefits(tier_entries)).alias("benefits"),
    )


def account_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve one owner per account from the customers' account lists."""
    return customers.resolve_account_owners(DataFolder(spark, data_dir).customers)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless surrogate keys from 1 to all input transactions in source order, without a global sort."""
    positions_df = _read_flat_transactions(spark, data_dir).select(
        *SOURCE_ORDER, "account_id"
    )
    return add_surrogate_key(positions_df, SOURCE_ORDER, "surrogate_key")


def key_lookup(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Resolve each bucket's business account id to the surrogate keys of its owner and its account."""
    raw = DataFolder(spark, data_dir)
    with _open_step_store(spark, location).update() as draft:
        directory = warehouse.write_parties(draft, raw)
    resolved_df = directory.resolve(
        raw.transactions.select("src_ord", "account_id"), ["src_ord"]
    )
    return resolved_df.select("src_ord", "account_id", "customer_id", "account_key")


def constrained_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert raw customers into a table with not-null, check and unique constraints; report each row's outcome."""
    username = col("username")
    incoming_df = DataFolder(spark, data_dir).customers.withColumn(
        CUSTOMER_KEY, concat(username, lit("_"), "name")
    )
    violations = {
        "null_username": username.isNull(),
        "empty_username": username == "",
        "null_key": col(CUSTOMER_KEY).isNull(),
    }
    outcomes_df = constraints.insert_or_skip(
        Store(spark, location),
        "customers",
        incoming_df,
        faults=violations,
        unique=CUSTOMER_KEY,
        order="src_ord",
    )
    return outcomes_df.select("src_ord", CUSTOMER_KEY, "outcome")


def dim_dates(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the date dimension and record the number of unparseable transaction dates."""
    flat_df = _read_transactions_for_parsing(spark, data_dir, "date_json")
    normalized_df = cleaning.normalize_dates(flat_df, "date_json", "transaction_date")
    daily_counts_df = materialize(transactions.count_by_day(normalized_df), "days")
    with _open_step_store(spark, location).update() as draft:
        audit.record_outcomes(draft, audit.count_date_outcomes(daily_counts_df))
        return draft.replace(DIM_DATES.name, transactions.dim_dates(daily_counts_df))


def dim_symbol(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the ticker symbol dimension."""
    symbols_df = transactions.build_label_dimension(
        _read_flat_transactions(spark, data_dir), "symbol"
    )
    return _open_step_store(spark, location).replace(DIM_SYMBOL.name, symbols_df)


def dim_type_transactions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the transaction code dimension."""
    types_df = transactions.build_label_dimension(
        _read_flat_transactions(spark, data_dir), "transaction_code"
    )
    return _open_step_store(spark, location).replace(DIM_TYPES.name, types_df)


def dim_customers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the customer dimension and record the number of invalid and duplicate documents."""
    customers_df = DataFolder(spark, data_dir).customers
    with _open_step_store(spark, location).update() as draft:
        dim_df = draft.replace(
            DIM_CUSTOMERS.name,
            customers.dim_customers(customers_df, customers_df.count()),
        )
        audit.record_outcomes(draft, audit.count_customer_outcomes(customers_df))
    return dim_df.withColumn("benefits", to_json("benefits"))


def dim_accounts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the account and customer dimensions and record the number of accounts with no owner."""
    raw = DataFolder(spark, data_dir)
    with _open_step_store(spark, location).update() as draft:
        warehouse.write_parties(draft, raw)
        dim_df = draft.read(DIM_ACCOUNTS.name)
        audit.record_outcomes(draft, audit.count_account_outcomes(raw.accounts, dim_df))
    return dim_df.withColumn("products", to_json("products"))


def fact_transactions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the fact table and the dimensions it references, and return the fact table."""
    with _open_step_store(spark, location).update() as draft:
        warehouse.write_star(draft, DataFolder(spark, data_dir))
        return draft.read(FACT_TRANSACTIONS.name)


@warehouse.return_empty_on_abort(
    "table_name string, row_count bigint, min_key bigint, max_key bigint"
)
def build_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build, validate and publish the star schema; report each stored table's row count and key range."""
    return warehouse.summarize_tables(
        warehouse.build_warehouse(Store(spark, location), DataFolder(spark, data_dir))
    )


def wide_fact_export(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export a warehouse (stored or built from raw tables) as one denormalized table, replacing any prior export."""
    export_store = Store(spark, location)
    snapshot = Store(spark, data_dir).snapshot()
    with released_afterwards(spark):
        if not snapshot.tables:
            with Store(spark).update() as snapshot:
                warehouse.write_star(snapshot, DataFolder(spark, data_dir))
        return export_store.replace(
            "wide_transactions", warehouse.denormalize_facts(snapshot)
        )


@warehouse.return_empty_on_abort(
    "table_name string, column_name string, column_no int, row_count bigint, null_count bigint, distinct_count bigint"
)
def warehouse_publish(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish a warehouse (stored or built from raw tables) as plain Parquet folders; return the data dictionary."""
    location = location or new_scratch_path(spark, "published")
    snapshot = Store(spark, data_dir).snapshot()
    with released_afterwards(spark):
        if not snapshot.tables:
            snapshot = warehouse.build_warehouse(
                Store(spark), DataFolder(spark, data_dir)
            )
        return publish.publish_warehouse(snapshot, location, database)


def _open_step_store(spark: SparkSession, location: str | None) -> Store:
    """Open the store for a single load step. Abort if it holds a warehouse: a partial overwrite would break its keys."""
    store = Store(spark, location)
    if FACT_TRANSACTIONS.name in store.snapshot().tables:
        raise warehouse.LoadAborted(
            f"{store.root} holds a warehouse, which only a full build may replace"
        )
    return store


def _read_flat_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.flatten_buckets(DataFolder(spark, data_dir).transactions)


def _read_transactions_for_parsing(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    return transactions.flatten_for_parsing(
        DataFolder(spark, data_dir).transactions, fields
    )
