"""Recommend the symbols a customer is likely to buy next.

Customers are clustered by purchase history, and each cluster ranks all symbols by the fraction of its customers
who bought them. For a customer who owns n symbols, the top k new symbols are within the first n + k of the
cluster's ranking, which avoids scoring every customer against the full catalogue.
"""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_repeat,
    array_size,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    log2,
    map_from_entries,
    row_number,
    sequence,
    struct,
    to_date,
    try_element_at,
    zeroifnull,
)

from starmart.functions.trades import is_share_purchase
from starmart.models.fitting import training_set
from starmart.operators.joins import lookup
from starmart.operators.ordered import prepare_ordered_groups, running_sum
from starmart.plans.customers import CUSTOMER_KEY
from starmart.plans.mart import Mart
from starmart.sources.scratch import materialize

# Smooth each cluster's purchase rates toward the global rates, as if it had this many extra average customers.
PRIOR_CUSTOMERS = 5


def symbol_recommendations(
    mart: Mart,
    cutoff: date = date(2023, 1, 1),
    top: int = 5,
    num_clusters: int = 24,
    max_iterations: int = 20,
) -> DataFrame:
    """Recommend the ``top`` new symbols for each customer who bought before ``cutoff``, using only those purchases.

    K-means fits ``num_clusters`` clusters (at least 2) and stops on convergence or after ``max_iterations``.
    """
    purchases = mart.customer_trades.filter(
        is_share_purchase() & (to_date("transaction_date") < cutoff)
    )
    # Use log-scaled term frequency so that frequently bought symbols weigh more without dominating.
    repeated_symbols = array_repeat("symbol", (log2("count") + 1).cast("int"))
    counts_by_customer = (
        purchases.groupBy("customer_id", "symbol").count().groupBy("customer_id")
    )
    portfolios = counts_by_customer.agg(
        flatten(collect_list(repeated_symbols)).alias("mentions")
    )
    portfolios = materialize(mart.named(portfolios), "portfolios")

    num_customers = portfolios.count()
    customers = materialize(
        _assign_preference_clusters(
            portfolios, num_customers, num_clusters, max_iterations
        ),
        "tastes",
    )
    rankings = materialize(
        _rank_symbols_by_cluster(customers, num_customers, num_clusters), "rankings"
    )

    ranks = sequence(lit(1), array_size("owned") + top)
    customer_ranks = customers.withColumn("rank", explode(ranks))
    candidates = lookup(
        customer_ranks, rankings, ["taste", "rank"], spread_by=[CUSTOMER_KEY]
    )
    unowned = candidates.filter(~array_contains("owned", col("symbol")))
    final_rank = row_number().over(Window.partitionBy(CUSTOMER_KEY).orderBy("rank"))
    return unowned.select(
        CUSTOMER_KEY, final_rank.alias("place"), "symbol", "score"
    ).filter(col("place") <= top)


def _assign_preference_clusters(
    portfolios: DataFrame, num_customers: int, num_clusters: int, max_iterations: int
) -> DataFrame:
    """Cluster L2-normalized TF-IDF vectors and return each customer's ``owned`` symbols and cluster ID (``taste``)."""
    columns = CUSTOMER_KEY, array_distinct("mentions").alias("owned"), "taste"
    if num_customers == 0:
        return portfolios.withColumn("taste", lit(0)).select(*columns)
    # The model already holds a weight per cluster and symbol, so collecting the vocabulary adds little memory.
    symbols = sorted(
        symbol
        for (symbol,) in portfolios.select(explode("mentions")).distinct().collect()
    )
    term_counts = CountVectorizerModel.from_vocabulary(
        symbols, "mentions", "counts"
    ).transform(portfolios)
    tfidf = (
        IDF(inputCol="counts", outputCol="weights")
        .fit(term_counts)
        .transform(term_counts)
    )
    vectors = Normalizer(inputCol="weights", outputCol="features").transform(tfidf)
    with training_set(
        vectors.select(CUSTOMER_KEY, "features"), [CUSTOMER_KEY], num_customers
    ) as training_df:
        model = KMeans(
            k=num_clusters,
            seed=0,
            maxIter=max_iterations,
            tol=0.01,
            predictionCol="taste",
        ).fit(training_df)
    return model.transform(vectors).select(*columns)


def _rank_symbols_by_cluster(
    customers: DataFrame, num_customers: int, num_clusters: int
) -> DataFrame:
    """Compute the smoothed purchase rate (``score``) and ``rank`` of every symbol in every cluster."""
    cluster_sizes = dict(customers.groupBy("taste").count().collect())
    cluster_size = lit(
        [cluster_sizes.get(cluster_id, 0) for cluster_id in range(num_clusters)]
    )[col("taste")]

    owner_counts = (
        customers.select("taste", explode("owned").alias("symbol"))
        .groupBy("symbol", "taste")
        .count()
    )
    symbol_stats = owner_counts.groupBy("symbol").agg(
        map_from_entries(collect_list(struct("taste", "count"))).alias("by_taste"),
        (F.sum("count") / num_customers).alias("overall"),
    )
    score = (
        zeroifnull(try_element_at("by_taste", "taste"))
        + PRIOR_CUSTOMERS * col("overall")
    ) / (cluster_size + PRIOR_CUSTOMERS)
    scored = symbol_stats.withColumn(
        "taste", explode(sequence(lit(0), lit(num_clusters - 1)))
    ).select("taste", "symbol", score.alias("score"), (-score).alias("descending"))
    ranked = prepare_ordered_groups(
        scored, ["taste"], ["descending", "symbol"]
    ).running(rank=running_sum(lit(1)))
    return ranked.rows.drop("descending")
