"""Reconcile source data against the results of a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    when,
    zeroifnull,
)

from starmart.functions.dates import date_key
from starmart.functions.scalars import non_empty, sum_or_zero
from starmart.functions.totals import count_of
from starmart.functions.trades import SOURCE_ORDER, is_buy_or_sell
from starmart.operators.cleaning import normalize_dates
from starmart.operators.constraints import get_foreign_key_relations, count_orphans
from starmart.operators.reshape import union_all
from starmart.plans import audit
from starmart.plans.customers import CUSTOMER_KEY, explode_accounts
from starmart.plans.mart import RawMart
from starmart.plans.transactions import (
    bucket_size,
    count_by_day,
    flatten_for_parsing,
    is_fact,
    rejection_reason,
    parse_transactions,
)
from starmart.reports import business, profile
from starmart.schemas import (
    DIM_ACCOUNTS,
    DIM_DATES,
    DIM_SYMBOL,
    DIM_TYPES,
    FOREIGN_KEYS,
)
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize
from starmart.sources.tables import RawData


def load_audit(raw: RawData) -> DataFrame:
    """Compute the audit that a load of ``raw`` would record, without running the load."""
    mart = RawMart(raw)
    daily_counts = materialize(
        count_by_day(mart.resolved_transactions, rejection_reason()), "days"
    )
    return union_all(
        [
            audit.count_customer_outcomes(raw.customers),
            audit.count_account_outcomes(raw.accounts, mart.accounts),
            audit.count_fact_outcomes(daily_counts),
            audit.count_date_outcomes(
                daily_counts.groupBy("transaction_date").agg(
                    F.sum("count").alias("count")
                )
            ),
        ]
    )


def control_totals(raw: RawData) -> DataFrame:
    """Return the declared, delivered and loaded transaction counts per account id."""
    source_counts = raw.transactions.groupBy("account_id").agg(
        count("*").alias("document_count"),
        sum_or_zero("transaction_count").alias("declared"),
        F.sum(bucket_size()).alias("delivered"),
        count_if(~col("transaction_count").eqNullSafe(bucket_size())).alias(
            "miscounted_documents"
        ),
    )
    loaded_counts = RawMart(raw).totals("account_id", facts=count_of())
    return source_counts.join(loaded_counts, "account_id", "left").select(
        "account_id",
        "document_count",
        "declared",
        "delivered",
        zeroifnull("facts").alias("loaded"),
        "miscounted_documents",
    )


def profile_vs_warehouse(raw: RawData) -> DataFrame:
    """Compare six metrics between the raw profile and the warehouse. Mismatches are reported, not treated as errors."""
    mart = RawMart(raw)

    def count_labels() -> DataFrame:
        """The one pass over the transactions. The figures for facts, codes and symbols all follow from it."""
        parsed = parse_transactions(
            profile.with_shares(flatten_for_parsing(raw.transactions))
        )
        bucket_sizes = raw.transactions.select(
            "account_id", bucket_size().alias("weight")
        )
        grouped_by_label = mart.directory.resolve(
            parsed, SOURCE_ORDER, bucket_sizes
        ).groupBy("symbol", "transaction_code")
        return materialize(
            grouped_by_label.agg(
                count_if(is_fact()).alias("facts"), count("shares").alias("valued")
            ),
            "labels",
        )

    label_counts, accounts_per_customer = run_concurrently(
        raw.transactions.sparkSession,
        [
            count_labels,
            lambda: materialize(
                mart.accounts.groupBy("customer_id").count(), "holders"
            ),
        ],
    )
    code_count = label_counts.agg(count_distinct(non_empty(col("transaction_code"))))
    buy_sell_labels = label_counts.filter(is_buy_or_sell() & (col("valued") > 0))
    metrics = {
        "transactions": (
            profile.declared_transactions(raw.transactions),
            label_counts.agg(sum_or_zero("facts")),
        ),
        "accounts": (
            profile.distinct_accounts(raw.accounts),
            accounts_per_customer.agg(sum_or_zero("count")),
        ),
        "multi_account_customers": (
            profile.raw_multi_account(raw.customers),
            accounts_per_customer.agg(count_if(col("count") > 1)),
        ),
        "gold_benefits": (
            profile.raw_tier_benefits(raw.customers),
            business.tier_benefits(mart).agg(count("*")),
        ),
        "codes": (code_count, code_count),
        "symbols": (
            buy_sell_labels.agg(count_distinct("symbol")),
            label_counts.agg(count_distinct("symbol")),
        ),
    }
    sides = ["raw_value", "warehouse_value"]
    metric_values = union_all(
        metric_df.toDF("value").withColumns(
            {"measure": lit(metric_name), "side": lit(side)}
        )
        for metric_name, pair in metrics.items()
        for side, metric_df in zip(sides, pair)
    )
    comparison = metric_values.groupBy("measure").agg(
        *[F.max(when(col("side") == side, col("value"))).alias(side) for side in sides]
    )
    return comparison.withColumn("agrees", col("raw_value") == col("warehouse_value"))


def account_link_faults(raw: RawData) -> DataFrame:
    """Find account ids that are not listed by exactly one customer or do not have exactly one account document."""
    grouped_by_account = explode_accounts(raw.customers, "src_ord").groupBy(
        "account_id"
    )
    customer_counts = grouped_by_account.agg(
        count_distinct(CUSTOMER_KEY).alias("listing_customers"),
        max_by(CUSTOMER_KEY, "src_ord").alias("owner_key"),
    )
    document_counts = raw.accounts.groupBy("account_id").agg(
        count("*").alias("account_documents")
    )
    bucket_counts = raw.transactions.groupBy("account_id").agg(
        count("*").alias("transaction_documents")
    )
    count_columns = ["listing_customers", "account_documents", "transaction_documents"]
    links = (
        customer_counts.join(document_counts, "account_id", "full")
        .join(bucket_counts, "account_id", "full")
        .fillna(0, count_columns)
    )
    is_invalid = (col("listing_customers") != 1) | (col("account_documents") != 1)
    return links.filter(col("account_id").isNotNull() & is_invalid).select(
        "account_id", *count_columns, "owner_key"
    )


def build_foreign_key_report(
    star_tables: dict[str, DataFrame], owned_account_ids: DataFrame, feed: DataFrame
) -> DataFrame:
    """Count orphan rows in the ``stored`` star schema and those the ``incoming`` feed would add if loaded as is."""
    messages = normalize_dates(
        feed.dropDuplicates(["message_id"]), "date_json", "transaction_date"
    )
    label_columns = [
        non_empty(col(name)).alias(name) for name in ("transaction_code", "symbol")
    ]
    date_id = date_key(col("transaction_date")).alias("date_id")
    incoming_keys = materialize(
        messages.select(date_id, "account_id", *label_columns), "incoming"
    )

    def build_relation(
        child_key: str, parent: DataFrame, parent_key: str
    ) -> tuple[DataFrame, DataFrame]:
        return incoming_keys.select(col(child_key).cast("string")), parent.select(
            col(parent_key).cast("string")
        )

    incoming_relations = {
        "fact_date": build_relation("date_id", star_tables[DIM_DATES.name], "id_date"),
        "fact_customer": build_relation("account_id", owned_account_ids, "account_id"),
        "fact_account": build_relation(
            "account_id", star_tables[DIM_ACCOUNTS.name], "id_account"
        ),
        "fact_type": build_relation(
            "transaction_code", star_tables[DIM_TYPES.name], "name_type_transacion"
        ),
        "fact_symbol": build_relation(
            "symbol", star_tables[DIM_SYMBOL.name], "name_symbol"
        ),
    }
    scopes = {
        "stored": get_foreign_key_relations(star_tables, FOREIGN_KEYS),
        "incoming": incoming_relations,
    }
    return union_all(
        count_orphans(scopes[scope]).select(lit(scope).alias("scope"), "*")
        for scope in scopes
    )
