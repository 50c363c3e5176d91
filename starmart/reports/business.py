"""The ten business reports. Output columns keep the Spanish names that report users already know.

Each report aggregates trades to one row per customer or account before looking up any attributes. Top-N reports
break ties by lowest id, so results are deterministic.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from starmart.functions.dates import REPORT_DATE, age_band
from starmart.functions.totals import count_of, max_of, min_of, sum_of
from starmart.functions.trades import BUY, SELL, has_code
from starmart.plans.mart import Mart


def limit_stats(mart: Mart) -> DataFrame:
    """Return the mean, minimum, maximum and population standard deviation of non-null account limits."""
    aggregations = {
        "promedio_limite": avg,
        "minimo_limite": F.min,
        "maximo_limite": F.max,
        "desviacion_estandar": stddev_pop,
    }
    return mart.accounts.agg(
        *[
            F.round(agg_func("limit_budget"), 2).alias(name)
            for name, agg_func in aggregations.items()
        ]
    )


def multi_account_customers(mart: Mart, more_than: int = 1) -> DataFrame:
    """Count the customers whose number of account documents exceeds ``more_than``."""
    accounts_per_customer = mart.accounts.groupBy("customer_id").count()
    return accounts_per_customer.agg(
        count_if(col("count") > more_than).alias("clientes_con_mas_de_una_cuenta")
    )


def month_activity(mart: Mart, month: int = 6) -> DataFrame:
    """Return the mean amount and transaction count for a calendar month, across all years."""
    totals = mart.totals(
        where=F.month("transaction_date") == month,
        amount=sum_of("amount"),
        trades=count_of(),
    )
    return totals.select(
        F.round(col("amount") / col("trades"), 2).alias("promedio_monto_junio"),
        zeroifnull("trades").alias("numero_transacciones_junio"),
    )


def widest_range_account(mart: Mart, top: int = 1) -> DataFrame:
    """Return the accounts with the largest range between their minimum and maximum amount."""
    amount_bounds = mart.totals(
        "account_id", highest=max_of("amount"), lowest=min_of("amount")
    )
    ranges = amount_bounds.select("account_id", col("highest") - col("lowest")).toDF(
        "id_account", "amount_range"
    )
    return ranges.orderBy(desc("amount_range"), "id_account").limit(top)


def product_mix_accounts(
    mart: Mart, products: int = 3, including: str = "Commodity"
) -> DataFrame:
    """Count the account documents whose product list has exactly ``products`` entries and contains ``including``."""
    has_product_mix = (array_size("products") == products) & array_contains(
        "products", including
    )
    return mart.accounts.filter(has_product_mix).agg(
        count("*").alias("cuentas_con_tres_productos_y_commodity")
    )


def top_seller(mart: Mart, code: str = SELL, top: int = 1) -> DataFrame:
    """Return the customers with the most transactions of the given ``code``, across all their accounts."""
    counts = mart.totals("customer_id", where=has_code(code), sell_count=count_of())
    return _get_top_customers(mart, counts, "sell_count", top).select(
        "name_customer", "sell_count"
    )


def top_average_buyer(
    mart: Mart, code: str = BUY, min_buys: int = 10, max_buys: int = 20, top: int = 1
) -> DataFrame:
    """Return the customers with the highest mean buy value among those with ``min_buys`` to ``max_buys`` buys.

    A buy's value falls back to its amount when the total is null.
    """
    buy_value = coalesce("total", "amount")
    buyers = mart.totals(
        "customer_id",
        where=has_code(code),
        buy_count=count_of(),
        invested=sum_of(buy_value),
    )
    buyer_means = buyers.withColumn("mean_value", col("invested") / col("buy_count"))
    eligible = buyer_means.filter(col("buy_count").between(min_buys, max_buys))
    return _get_top_customers(mart, eligible, "mean_value", top).select(
        "username", "buy_count", "mean_value"
    )


def buy_sell_average(mart: Mart) -> DataFrame:
    """Return the mean buy amount and mean sell amount, with null for a side that has no trades."""
    totals = mart.totals(
        where=col("transaction_code").isin(BUY, SELL),
        buys=count_of(has_code(BUY)),
        bought=sum_of(when(has_code(BUY), col("amount"))),
        sells=count_of(has_code(SELL)),
        sold=sum_of(when(has_code(SELL), col("amount"))),
    )
    return totals.select(
        F.round(try_divide("bought", "buys"), 2).alias("promedio_compra"),
        F.round(try_divide("sold", "sells"), 2).alias("promedio_venta"),
    )


def tier_benefits(mart: Mart, tier: str = "Gold") -> DataFrame:
    """Return the distinct benefits of customers in the given ``tier``."""
    benefits = mart.customers.filter(col("tier") == tier).select(
        explode("benefits").alias("beneficios_gold")
    )
    return benefits.distinct().orderBy("beneficios_gold")


def buyers_by_age_band(
    mart: Mart, symbol: str = "amzn", code: str = BUY, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count the customers who ever bought ``symbol``, grouped by their age band on the ``as_of`` date."""
    buyers = mart.totals(
        "customer_id", where=has_code(code), symbol=symbol, buys=count_of()
    )
    return (
        mart.customers.join(buyers, "customer_id", "left_semi")
        .groupBy(age_band(col("birthdate"), as_of).alias("rango_etario"))
        .agg(count("*").alias("cantidad_clientes"))
        .orderBy("rango_etario")
    )


def _get_top_customers(
    mart: Mart, scores: DataFrame, score_col: str, top: int
) -> DataFrame:
    sort_order = [desc(score_col), "customer_id"]
    return (
        scores.orderBy(*sort_order)
        .limit(top)
        .join(mart.customers, "customer_id")
        .orderBy(*sort_order)
        .limit(top)
    )
