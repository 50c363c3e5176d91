"""Entity resolution checks: customer key collisions, likely duplicate customers and linked households."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    lower,
    trim,
)

from starmart.operators.components import connected_components
from starmart.operators.edit_distance import find_pairs_within_distance
from starmart.operators.joins import join_many_to_many, lookup
from starmart.plans.customers import (
    CUSTOMER_KEY,
    explode_accounts,
    filter_valid_customers,
)
from starmart.sources.scratch import materialize


def natural_key_collisions(documents: DataFrame) -> DataFrame:
    """Find distinct (username, name) pairs that produce the same natural key, such as (a_b, c) and (a, b_c).

    ``survives`` marks the pair that the customer dimension keeps.
    """
    grouped_by_identity = filter_valid_customers(documents).groupBy(
        "username", "name", CUSTOMER_KEY
    )
    identity_counts = grouped_by_identity.agg(
        count("*").alias("document_count"), F.min("src_ord").alias("first_src_ord")
    )
    # A key has at most one pair per underscore it contains, so the window partitions are tiny.
    key_window = Window.partitionBy(CUSTOMER_KEY)
    flagged = identity_counts.withColumns(
        {
            "survives": col("first_src_ord") == F.min("first_src_ord").over(key_window),
            "pairs": count("*").over(key_window),
        }
    )
    return flagged.filter("pairs > 1").drop("pairs")


def similar_customers(customers: DataFrame, max_distance: int = 2) -> DataFrame:
    """Find customer pairs with the same birthdate and names within ``max_distance`` edits, ignoring case."""
    normalized = customers.select(
        "birthdate",
        lower(trim("name_customer")).alias("name"),
        CUSTOMER_KEY,
        "username",
    )
    candidates = materialize(normalized.dropna(), "people")
    pairs = find_pairs_within_distance(candidates, "birthdate", "name", max_distance)
    for side in "ab":
        side_customers = candidates.toDF(
            "birthdate", f"text_{side}", f"key_{side}", f"username_{side}"
        )
        pairs = join_many_to_many(
            materialize(pairs, "pairs"), side_customers, ["birthdate", f"text_{side}"]
        )
    return pairs.filter((col("distance") > 0) | (col("key_a") < col("key_b"))).select(
        least("key_a", "key_b").alias("key_a"),
        greatest("key_a", "key_b").alias("key_b"),
        "birthdate",
        col("distance").alias("name_distance"),
        (col("username_a") == col("username_b")).alias("same_username"),
    )


def linked_customer_groups(documents: DataFrame) -> DataFrame:
    """Assign each customer to a group connected by shared accounts, identified by its smallest customer key."""
    customer_accounts = explode_accounts(documents)
    # Linking each customer to the account's smallest customer key gives the same components as linking all pairs.
    key_ranges = customer_accounts.groupBy("account_id").agg(
        F.min(CUSTOMER_KEY).alias("first"), F.max(CUSTOMER_KEY).alias("last")
    )
    shared_accounts = materialize(
        key_ranges.filter(col("first") != col("last")).drop("last"), "shared-accounts"
    )
    edges = lookup(
        customer_accounts, shared_accounts, ["account_id"], spread_by=[CUSTOMER_KEY]
    ).select(CUSTOMER_KEY, "first")
    members = materialize(
        connected_components(edges.filter(col(CUSTOMER_KEY) != col("first"))), "members"
    )

    groups = members.groupBy("component").agg(
        F.min("node").alias("group_key"), count("*").alias("group_size")
    )
    linked_customers = lookup(
        members, groups, ["component"], spread_by=["node"]
    ).withColumnRenamed("node", CUSTOMER_KEY)
    all_customers = filter_valid_customers(documents).select(CUSTOMER_KEY).distinct()
    return all_customers.join(linked_customers, CUSTOMER_KEY, "left").select(
        CUSTOMER_KEY,
        coalesce("group_key", CUSTOMER_KEY).alias("group_key"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
