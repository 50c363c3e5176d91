"""The customer dimension and account ownership resolution."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    lit,
    max_by,
    octet_length,
    to_date,
)

from starmart.functions.scalars import array_size_or_zero, non_empty, sum_or_zero
from starmart.functions.tiers import active_benefits, current_tier
from starmart.operators.cleaning import normalize_dates
from starmart.operators.constraints import conform_to_schema
from starmart.operators.dedup import keep_first
from starmart.operators.joins import lookup, estimate_row_bytes
from starmart.operators.ordered import add_surrogate_key
from starmart.schemas import DIM_CUSTOMERS

CUSTOMER_KEY = "customer_natural_key"


class CustomerStats(NamedTuple):
    """Customer document statistics that give an upper bound on the size of every derived table."""

    documents: int
    listed_accounts: int
    key_bytes: int


def compute_customer_stats(customers_df: DataFrame) -> CustomerStats:
    agg_exprs = (
        count("*"),
        sum_or_zero(array_size_or_zero("accounts")),
        sum_or_zero(octet_length(customer_key())),
    )
    return CustomerStats(*customers_df.agg(*agg_exprs).first())


def customer_key() -> Column:
    """Build the key ``<username>_<name>``; null if either is missing or empty. Usernames alone are not unique."""
    return concat(non_empty(col("username")), lit("_"), non_empty(col("name")))


def filter_valid_customers(customers_df: DataFrame) -> DataFrame:
    """Keep the documents that have both a username and a name, and add the customer key."""
    valid_df = customers_df.filter((col("username") != "") & (col("name") != ""))
    return valid_df.withColumn(CUSTOMER_KEY, customer_key())


def with_attributes(customers_df: DataFrame) -> DataFrame:
    """Add the customer dimension attributes. An invalid birthdate becomes null and the row is kept."""
    tier_entries = col("tier_and_details")
    return normalize_dates(customers_df, "birthdate_json", "birthdate").withColumns(
        {
            "name_customer": col("name"),
            "birthdate": to_date("birthdate"),
            "tier": current_tier(tier_entries),
            "benefits": active_benefits(tier_entries),
        }
    )


def deduplicate_customers(customers_df: DataFrame) -> DataFrame:
    """Return one row per customer key, with the ``src_ord`` and attributes of its first document."""
    enriched_df = with_attributes(filter_valid_customers(customers_df)).select(
        "src_ord", *list(DIM_CUSTOMERS.columns)[1:]
    )
    return keep_first(enriched_df, [CUSTOMER_KEY], ["src_ord"])


def dim_customers(customers_df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Build the customer dimension, assigning surrogate keys in order of first appearance."""
    keyed_df = add_surrogate_key(
        deduplicate_customers(customers_df),
        ["src_ord"],
        "id_customer",
        at_most=max_rows,
    )
    return conform_to_schema(keyed_df, DIM_CUSTOMERS)


def explode_accounts(customers_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per non-null ``account_id`` listed on a valid document, with the customer key."""
    exploded_df = filter_valid_customers(customers_df).select(
        explode("accounts").alias("account_id"), CUSTOMER_KEY, *extra_cols
    )
    return exploded_df.filter(col("account_id").isNotNull())


def resolve_account_owners(customers_df: DataFrame) -> DataFrame:
    """Take each account's owner from the last valid document that lists it, even if that is a duplicate customer."""
    by_account = explode_accounts(customers_df, "src_ord").groupBy("account_id")
    return by_account.agg(
        max_by(CUSTOMER_KEY, "src_ord").alias(CUSTOMER_KEY),
        F.max("src_ord").alias("owner_src_ord"),
    )


def build_provisional_key_map(customers_df: DataFrame) -> DataFrame:
    """Map each customer key to its lowest ``src_ord`` as ``customer_id``.

    These ids sort in the same order as the dimension's surrogate keys, but need no key generation pass.
    """
    return (
        filter_valid_customers(customers_df)
        .groupBy(CUSTOMER_KEY)
        .agg(F.min("src_ord").alias("customer_id"))
    )


def build_customer_key_map(dim_df: DataFrame) -> DataFrame:
    """Map each customer key to its surrogate key as ``customer_id``."""
    return dim_df.select(CUSTOMER_KEY, col("id_customer").alias("customer_id"))


def resolve_owner_ids(
    customers_df: DataFrame, key_map_df: DataFrame, stats: CustomerStats
) -> DataFrame:
    """Map each listed ``account_id`` to the ``customer_id`` of its owner."""
    customer_accounts_df = lookup(
        explode_accounts(customers_df, "src_ord"),
        key_map_df,
        [CUSTOMER_KEY],
        spread_by=["src_ord", "account_id"],
        table_bytes=stats.key_bytes + stats.documents * estimate_row_bytes(2),
    )
    return customer_accounts_df.groupBy("account_id").agg(
        max_by("customer_id", "src_ord").alias("customer_id")
    )
