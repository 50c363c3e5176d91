"""The account dimension and the lookup table that maps transactions to their account and owner."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, max_by, when

from starmart.functions.json_values import as_number, parse_value
from starmart.functions.scalars import to_number
from starmart.operators.constraints import conform_to_schema
from starmart.operators.dedup import build_key_map
from starmart.operators.joins import lookup, measure_bytes, estimate_row_bytes
from starmart.operators.ordered import add_surrogate_key
from starmart.plans.customers import CustomerStats
from starmart.schemas import DIM_ACCOUNTS

_JSON_NUMBER_PATTERN = r"^-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"


def limit_budget() -> Column:
    """Parse the account limit: 0 if the field is absent, null if it is explicitly null or not a number."""
    raw_limit = col("limit_json")
    return (
        when(raw_limit.isNull(), 0.0)
        .when(raw_limit.rlike(_JSON_NUMBER_PATTERN), to_number(raw_limit))
        .otherwise(as_number(parse_value(raw_limit)))
    )


def owned_accounts(
    accounts_df: DataFrame, owners_df: DataFrame, stats: CustomerStats
) -> DataFrame:
    """Return the typed account documents that have an owner. Duplicate account ids are kept."""
    products = when(array_size("products") > 0, col("products"))
    typed_df = accounts_df.select(
        "src_ord",
        "account_id",
        limit_budget().alias("limit_budget"),
        products.alias("products"),
    )
    max_bytes = stats.listed_accounts * estimate_row_bytes(2)
    return lookup(
        typed_df,
        owners_df,
        ["account_id"],
        spread_by=["src_ord"],
        table_bytes=max_bytes,
    )


def dim_accounts(
    owned_df: DataFrame, max_rows: int | None = None, after: int = 0
) -> DataFrame:
    """Build the account dimension from :func:`owned_accounts`, with keys in source order from ``after + 1``."""
    keyed_df = add_surrogate_key(
        owned_df, ["src_ord"], "id_account_unique", after=after, at_most=max_rows
    )
    return conform_to_schema(
        keyed_df.withColumnRenamed("account_id", "id_account"), DIM_ACCOUNTS
    )


def build_account_key_map(dim_df: DataFrame) -> DataFrame:
    """Map each business ``account_id`` to ``account_key``, the surrogate key of its last document."""
    return build_key_map(
        dim_df,
        col("id_account").alias("account_id"),
        "id_account_unique",
        "account_key",
    )


@dataclass(frozen=True)
class AccountDirectory:
    """Lookup from each owned ``account_id`` to its ``customer_id`` and, if it has a document, its ``account_key``."""

    rows: DataFrame
    max_bytes: int

    @classmethod
    def of_owners(
        cls, owners_df: DataFrame, keys: DataFrame, stats: CustomerStats
    ) -> "AccountDirectory":
        return cls(
            owners_df.join(keys, "account_id", "left"),
            stats.listed_accounts * estimate_row_bytes(3),
        )

    @classmethod
    def of_dimension(cls, dim_df: DataFrame) -> "AccountDirectory":
        """Build from a stored dimension, which cannot distinguish a missing account document from a missing owner."""
        lookup_df = dim_df.groupBy(col("id_account").alias("account_id")).agg(
            max_by("customer_id", "id_account_unique").alias("customer_id"),
            F.max("id_account_unique").alias("account_key"),
        )
        return cls(
            lookup_df,
            measure_bytes(
                dim_df.select("id_account", "customer_id", "id_account_unique")
            ),
        )

    def resolve(
        self,
        df: DataFrame,
        spread_by: Sequence[str],
        key_weights: DataFrame | None = None,
    ) -> DataFrame:
        """Look up ``customer_id`` and ``account_key`` by ``account_id``; unmatched rows get nulls."""
        return lookup(
            df,
            self.rows,
            ["account_id"],
            "left",
            spread_by=spread_by,
            table_bytes=self.max_bytes,
            key_weights=key_weights,
        )
