"""Segment customers by trade frequency, trade size and proportion of buys."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from starmart.functions.totals import count_of, sum_of
from starmart.functions.trades import BUY, has_code
from starmart.models.fitting import features, safe_log1p, training_set
from starmart.plans.customers import CUSTOMER_KEY
from starmart.plans.mart import Mart
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize

FEATURE_COLUMNS = ("activity", "trade_size", "buy_share")


def customer_segments(mart: Mart, segments: int = 4, restarts: int = 4) -> DataFrame:
    """Return each trading customer's three features and ``segment``, from the best of ``restarts`` k-means runs."""
    features_df = compute_trading_features(mart).select(
        "customer_id",
        log1p("facts").alias("activity"),
        safe_log1p(col("mean_size")).alias("trade_size"),
        "buy_share",
    )
    customers = materialize(mart.named(features_df), "traits")
    stat_exprs = [struct(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS]
    num_customers, *stats = customers.agg(count("*"), *stat_exprs).first()
    if num_customers == 0 or segments == 1:
        return customers.withColumn("segment", lit(0))

    scaled_features = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
    ]
    with training_set(
        customers.select(CUSTOMER_KEY, features(scaled_features)),
        [CUSTOMER_KEY],
        num_customers,
    ) as training_df:
        fit_jobs = [
            partial(
                KMeans(k=segments, seed=seed, tol=0.01, maxIter=30).fit, training_df
            )
            for seed in range(restarts)
        ]
        best_model = min(
            run_concurrently(customers.sparkSession, fit_jobs),
            key=lambda model: model.summary.trainingCost,
        )
    centroids = _reseed_empty_clusters(
        customers, scaled_features, best_model.clusterCenters(), segments
    )
    return customers.withColumn(
        "segment", _nearest(scaled_features, centroids)["segment"]
    )


def compute_trading_features(mart: Mart) -> DataFrame:
    """Compute each trading customer's fact row count (``facts``), ``mean_size`` and ``buy_share``."""
    totals = mart.totals(
        "customer_id",
        facts=count_of(),
        size=sum_of(F.abs("amount")),
        buys=count_of(has_code(BUY)),
    )
    return totals.selectExpr(
        "customer_id", "facts", "size / facts AS mean_size", "buys / facts AS buy_share"
    )


def _reseed_empty_clusters(
    customers: DataFrame,
    scaled_features: list[Column],
    centroids: list,
    num_clusters: int,
) -> list:
    """Drop the centroids of empty clusters and reseed at the customers farthest from their nearest centroid.

    K-means can produce too few clusters when many customers have identical features.
    """
    while True:
        assigned = customers.select(
            _nearest(scaled_features, centroids).alias("nearest"),
            array(*scaled_features).alias("point"),
        )
        farthest_df = assigned.groupBy("nearest.segment").agg(
            F.max(struct("nearest.distance", "point"))
        )
        farthest_by_segment = dict(farthest_df.collect())
        centroids = [centroids[segment] for segment in sorted(farthest_by_segment)]
        distance, farthest_point = max(farthest_by_segment.values())
        if len(centroids) == num_clusters or distance == 0:
            return centroids
        centroids.append(farthest_point)


def _nearest(
    scaled_features: list[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's index (``segment``)."""

    def build_candidate(index: int, centroid: Sequence[float]) -> Column:
        distance = sum(
            (value - float(coordinate)) ** 2
            for value, coordinate in zip(scaled_features, centroid)
        )
        return struct(distance.alias("distance"), lit(index).alias("segment"))

    return array_min(
        array(
            *[
                build_candidate(index, centroid)
                for index, centroid in enumerate(centroids)
            ]
        )
    )
