"""Customer profiles and trading behaviour by customer, tier, age band and cohort."""

from datetime import date

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sort_array,
    to_json,
    try_divide,
    when,
)

from starmart.functions.dates import REPORT_DATE, age_band
from starmart.functions.scalars import sum_or_zero
from starmart.functions.totals import count_of, sum_of
from starmart.functions.trades import BUY, SELL, is_share_purchase, has_code
from starmart.operators.joins import lookup
from starmart.operators.nearest_sets import find_nearest_sets
from starmart.plans.customers import CUSTOMER_KEY
from starmart.plans.mart import Mart
from starmart.sources.scratch import materialize


def customer_summary(mart: Mart) -> DataFrame:
    """Return each customer's tier, total limit and trading metrics, including customers with no accounts or trades."""
    account_stats = mart.current_accounts.groupBy("customer_id").agg(
        count("*").alias("account_count"), F.sum("limit_budget").alias("limit_sum")
    )
    trade_stats = mart.customer_trades.groupBy("customer_id").agg(
        count("*").alias("fact_count"),
        *[count_if(has_code(code)).alias(f"{code}_count") for code in (BUY, SELL)],
        *[
            F.sum(when(has_code(code), col("total"))).alias(f"{code}_total")
            for code in (BUY, SELL)
        ],
        count_distinct("symbol").alias("symbol_count"),
        F.min("transaction_date").alias("first_trade"),
        F.max("transaction_date").alias("last_trade"),
    )
    customers = mart.customers.select("customer_id", CUSTOMER_KEY, "tier")
    joined = customers.join(account_stats, "customer_id", "left").join(
        trade_stats, "customer_id", "left"
    )
    return joined.drop("customer_id").fillna(0)


def tier_activity(mart: Mart) -> DataFrame:
    """Return the customer count, share of multi-account customers and trading metrics per tier."""
    account_counts = mart.accounts.groupBy("customer_id").agg(
        count("*").alias("accounts")
    )
    trade_totals = mart.totals("customer_id", facts=count_of(), amount=sum_of("amount"))
    multi_account_count = count_if(col("accounts") > 1)
    return (
        mart.customers.join(account_counts, "customer_id", "left")
        .join(trade_totals, "customer_id", "left")
        .groupBy("tier")
        .agg(
            count("*").alias("customer_count"),
            multi_account_count.alias("multi_account_count"),
            (multi_account_count / count("*")).alias("multi_account_share"),
            count("facts").alias("trading_customers"),
            sum_or_zero("facts").alias("fact_count"),
            (F.sum("amount") / F.sum("facts")).alias("mean_amount"),
        )
    )


def buyers_by_symbol_and_age(mart: Mart, as_of: date = REPORT_DATE) -> DataFrame:
    """Count distinct buyers per symbol and age band, with their share of the band's customers."""
    bands = mart.customers.select(
        "customer_id", age_band(col("birthdate"), as_of).alias("age_band")
    )
    band_sizes = bands.groupBy("age_band").agg(count("*").alias("band_customers"))
    buyers = (
        mart.customer_trades.filter(is_share_purchase())
        .select("symbol", "customer_id")
        .distinct()
    )
    counts = (
        buyers.join(bands, "customer_id")
        .groupBy("symbol", "age_band")
        .agg(count("*").alias("buyer_count"))
    )
    reach = (col("buyer_count") / col("band_customers")).alias("reach")
    return counts.join(broadcast(band_sizes), "age_band").select(
        *counts.columns, "band_customers", reach
    )


def cohort_retention(mart: Mart) -> DataFrame:
    """Compute yearly retention for customer cohorts defined by the year of their first trade."""
    customer_years = mart.totals("customer_id", "year", facts=count_of())
    active_years = customer_years.groupBy("customer_id").agg(
        collect_list("year").alias("years")
    )
    activity = active_years.select(
        array_min("years").alias("cohort_year"), explode("years").alias("year")
    )
    counts = activity.groupBy(
        "cohort_year", (col("year") - col("cohort_year")).alias("years_since")
    ).agg(count("*").alias("active_customers"))
    # Every customer is active in their first year, so the maximum count equals the cohort size.
    cohorts = counts.withColumn(
        "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort_year"))
    )
    return cohorts.withColumn("retention", col("active_customers") / col("cohort_size"))


def similar_portfolios(
    mart: Mart,
    min_symbols: int = 5,
    min_similarity: float = 0.3,
    trees: int | None = None,
) -> DataFrame:
    """Find each customer's approximate nearest neighbour by the set of symbols purchased.

    More ``trees`` improve match quality; see :func:`find_nearest_sets` for the default.
    """
    buys = mart.customer_trades.filter(is_share_purchase())
    symbol_sets = buys.groupBy("customer_id").agg(
        collect_set("symbol").alias("symbols")
    )
    portfolios = mart.named(symbol_sets.filter(array_size("symbols") >= min_symbols))
    peers = find_nearest_sets(
        portfolios, CUSTOMER_KEY, "symbols", min_similarity, trees
    )
    return peers.withColumnsRenamed({"peer": "peer_key", "shared": "shared_symbols"})


def frequent_product_sets(accounts: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return the product itemsets held by at least ``min_support`` of accounts, with their support and lift."""
    valid_products = F.filter(
        coalesce("products", array()), lambda product: product != ""
    )
    baskets = materialize(
        accounts.select(array_distinct(valid_products).alias("items")), "baskets"
    )
    support = try_divide("freq", lit(baskets.count()))

    # FP-growth computes its threshold in floating point and may overshoot by one basket, so lower minSupport slightly.
    candidates = FPGrowth(minSupport=min_support * (1 - 1e-9)).fit(baskets).freqItemsets
    itemsets = materialize(
        candidates.withColumn("support", support).filter(col("support") >= min_support),
        "product-sets",
    )

    item_support = itemsets.filter(array_size("items") == 1).select(
        explode("items").alias("item"), support.alias("alone")
    )
    members = lookup(
        itemsets.withColumn("item", explode("items")),
        item_support,
        ["item"],
        spread_by=["items"],
    )
    with_expected_support = members.groupBy("items", "freq", "support").agg(
        F.product("alone").alias("if_independent")
    )
    return with_expected_support.select(
        to_json(sort_array("items")).alias("product_set"),
        array_size("items").alias("set_size"),
        col("freq").alias("account_count"),
        "support",
        (col("support") / col("if_independent")).alias("lift"),
    )
