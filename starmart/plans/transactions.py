"""Transform raw transaction buckets into facts, rejected records and transaction-derived dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    dayofmonth,
    expr,
    month,
    struct,
    to_date,
    year,
)

from starmart.functions.dates import date_key
from starmart.functions.scalars import array_size_or_zero, non_empty
from starmart.functions.trades import SOURCE_ORDER
from starmart.operators.cleaning import (
    coerce_numbers,
    prevent_filter_pushdown,
    first_violation,
    flatten,
    normalize_dates,
)
from starmart.operators.constraints import conform_to_schema
from starmart.operators.joins import star_join
from starmart.operators.ordered import add_surrogate_key
from starmart.plans.accounts import AccountDirectory
from starmart.schemas import DIM_DATES, DIM_SYMBOL, DIM_TYPES, FACT_TRANSACTIONS, Table
from starmart.sources.tables import ensure_parallelism

# Maps a transaction column to the dimension built from its distinct values.
LABEL_DIMENSIONS = {"symbol": DIM_SYMBOL, "transaction_code": DIM_TYPES}

REJECTION_REASONS = ("bad_date", "bad_measure", "no_owner", "no_account", "no_code")
QUARANTINE_TABLE = "rejected_transactions"

TRADE_VALUE_COLUMNS = (
    "transaction_date",
    "transaction_code",
    "symbol",
    "amount",
    "price",
    "total",
)


def flatten_buckets(buckets: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Explode buckets into one raw row per transaction, identified by ``src_ord`` (bucket) and ``txn_pos`` (position).

    Spark reads every field of an exploded struct once two or more are referenced. Pass the required ``fields``
    to prune the rest from the scan.
    """
    if fields:
        pruned_transactions = arrays_zip(
            *[col(f"transactions.{field}").alias(field) for field in fields]
        )
        buckets = buckets.withColumn("transactions", pruned_transactions)
    return flatten(buckets, "transactions", "txn_pos", ["src_ord", "account_id"])


def flatten_for_parsing(buckets: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """:func:`flatten_buckets` on all cores, even if a few small files or one huge bucket hold most transactions."""
    return ensure_parallelism(
        flatten_buckets(buckets, fields), "src_ord", expr("txn_pos DIV 1024")
    )


def bucket_size() -> Column:
    """Return the number of transactions in a bucket, using one narrow field to avoid scanning the others."""
    return array_size_or_zero("transactions.transaction_code")


def coerce_measures(transactions: DataFrame) -> DataFrame:
    """Cast the measures to numeric types. ``amount`` is required; ``total`` is taken as is, never recomputed."""
    return coerce_numbers(
        transactions, required=["amount"], optional=["price", "total"]
    )


def parse_transactions(transactions: DataFrame) -> DataFrame:
    """Parse flattened raw transactions without dropping any rows.

    ``defect`` is ``bad_date``, ``bad_measure`` or null, ``is_coded`` flags rows that have a transaction code, and
    the ``as_written`` struct preserves the raw values.
    """
    prepared = transactions.withColumns(
        {
            "as_written": struct(
                "date_json", "amount", "price", "total", "transaction_code", "symbol"
            ),
            "symbol": non_empty(col("symbol")),
            "is_coded": col("transaction_code").isNotNull()
            & (col("transaction_code") != ""),
        }
    )
    parsed = coerce_measures(normalize_dates(prepared, "date_json", "transaction_date"))
    defect_rules = {
        "bad_date": col("transaction_date").isNull(),
        "bad_measure": col("bad_field").isNotNull(),
    }
    flagged = parsed.withColumn("defect", first_violation(defect_rules)).drop(
        "date_json", "date_form", "quantity", "bad_field"
    )
    return prevent_filter_pushdown(
        flagged, ["transaction_date", "amount", "price", "total", "defect"]
    )


def parse_buckets(buckets: DataFrame) -> DataFrame:
    """Flatten and parse all transactions in ``buckets``."""
    return parse_transactions(flatten_for_parsing(buckets))


def resolve_bucket_keys(buckets: DataFrame, directory: AccountDirectory) -> DataFrame:
    """Parse all transactions in ``buckets`` and look up their account's keys, keeping unmatched rows."""
    bucket_sizes = buckets.select("account_id", bucket_size().alias("weight"))
    return directory.resolve(parse_buckets(buckets), SOURCE_ORDER, bucket_sizes)


def rejection_reason() -> Column:
    """Return a resolved transaction's first match in ``REJECTION_REASONS``. A missing symbol is allowed."""
    rejection_rules = {
        "no_owner": col("customer_id").isNull(),
        "no_account": col("account_key").isNull(),
        "no_code": ~col("is_coded"),
    }
    return coalesce("defect", first_violation(rejection_rules)).alias("reason")


def is_well_formed() -> Column:
    """Check that a parsed transaction has a valid date and valid measures, regardless of its account and code."""
    return col("defect").isNull()


def is_loadable() -> Column:
    """Check that a parsed transaction can be loaded as a fact, assuming its account is known."""
    return is_well_formed() & col("is_coded")


def is_fact() -> Column:
    """Check that a resolved transaction has no rejection reason.

    Written as a conjunction so that most of the predicate is pushed below the join.
    """
    return is_loadable() & col("account_key").isNotNull()


def get_rejected_transactions(resolved: DataFrame) -> DataFrame:
    """Return the rejected transactions with their raw values and first rejection reason."""
    return resolved.filter(~is_fact()).select(
        *SOURCE_ORDER, "account_id", rejection_reason(), "as_written.*"
    )


def count_by_day(transactions: DataFrame, *extra_group_cols: Column) -> DataFrame:
    """Count transactions by day and ``extra_group_cols``. Rows without a valid date are grouped under a null day."""
    return transactions.groupBy(
        to_date("transaction_date").alias("transaction_date"), *extra_group_cols
    ).count()


def dim_dates(counts_by_day: DataFrame) -> DataFrame:
    """Build the date dimension from all valid transaction dates, including those of rejected transactions."""
    full_date = col("full_date")
    dates = counts_by_day.select(col("transaction_date").alias("full_date")).dropna()
    date_columns = {
        "id_date": date_key(full_date),
        "day": dayofmonth(full_date),
        "month": month(full_date),
        "year": year(full_date),
    }
    return conform_to_schema(dates.withColumns(date_columns), DIM_DATES)


def get_distinct_labels(transactions: DataFrame, column: str) -> DataFrame:
    return transactions.filter(col(column) != "").select(column).distinct()


def build_label_dimension(
    transactions: DataFrame,
    column: str,
    known: DataFrame | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Assign surrogate keys to distinct non-empty ``symbol`` or ``transaction_code`` values in code-point order.

    If ``known`` holds the existing dimension rows, return only the new values, with keys continuing from its maximum.
    """
    table = LABEL_DIMENSIONS[column]
    key_col, label_col = table.columns
    labels = get_distinct_labels(transactions, column).toDF(label_col)
    max_key = 0
    if known is not None:
        labels = labels.join(known, label_col, "left_anti")
        max_key = get_max_primary_key(known, table)
    return add_surrogate_key(
        labels, [label_col], key_col, after=max_key, at_most=at_most
    )


def get_max_primary_key(df: DataFrame, table: Table) -> int:
    """Return the largest primary key in use, or 0 for an empty table."""
    return df.agg(F.max(table.key)).first()[0] or 0


def fact_rows(
    keyed_transactions: DataFrame, symbols: DataFrame, types: DataFrame
) -> DataFrame:
    """Build fact table rows from valid, resolved transactions that already have an ``id_transaction``."""
    dimensions = [
        symbols.toDF("symbol_id", "symbol"),
        types.toDF("type_transaction_id", "transaction_code"),
    ]
    facts = star_join(
        keyed_transactions,
        {dim.columns[1]: dim for dim in dimensions},
        spread_by=[FACT_TRANSACTIONS.key],
    )
    foreign_keys = {
        "account_id": col("account_key"),
        "date_id": date_key(col("transaction_date")),
    }
    return conform_to_schema(facts.withColumns(foreign_keys), FACT_TRANSACTIONS)
