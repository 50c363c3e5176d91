"""Detect accounts with anomalous trading behaviour."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    to_date,
    when,
    zeroifnull,
)

from starmart.models.fitting import linear_combination, mean_and_covariance
from starmart.operators.joins import lookup
from starmart.operators.ordered import add_surrogate_key
from starmart.plans.customers import CUSTOMER_KEY
from starmart.plans.mart import Mart
from starmart.sources.scratch import materialize

FEATURE_COLUMNS = (
    "size_spread",
    "size_spike",
    "busiest_day",
    "hour_spread",
    "symbol_variety",
    "symbol_rarity",
)

# The 99.9th percentile of a chi-squared distribution with one degree of freedom per feature.
MAX_INLIER_SQUARED_DISTANCE = 22.46


def account_behaviour_anomalies(mart: Mart) -> DataFrame:
    """Rank every account that has traded by anomaly score.

    Normal behaviour is modelled as a multivariate Gaussian over ``FEATURE_COLUMNS``, adjusted for the account's trade
    count. The model is refitted without the outliers of the first fit, which would otherwise mask each other.
    ``anomaly_score`` is the Mahalanobis distance, ``main_reason`` is the feature with the largest absolute z-score,
    and ``investigate`` flags distances above the 99.9th percentile under the fitted Gaussian.
    """
    account_features = materialize(account_traits(mart.trades), "account-traits")
    squared_distance, _ = _fit_gaussian(account_features)
    squared_distance, top_feature = _fit_gaussian(
        account_features.filter(squared_distance <= MAX_INLIER_SQUARED_DISTANCE)
    )

    scored = account_features.join(mart.named_accounts, "account_id").select(
        "account_id",
        CUSTOMER_KEY,
        "fact_count",
        *FEATURE_COLUMNS,
        sqrt(squared_distance).alias("anomaly_score"),
        top_feature.alias("main_reason"),
    )
    score = col("anomaly_score")
    ranked = add_surrogate_key(
        scored.withColumn("descending", -score),
        ["descending", "account_id"],
        "anomaly_rank",
    )
    return ranked.drop("descending").withColumn(
        "investigate", score * score > MAX_INLIER_SQUARED_DISTANCE
    )


def account_traits(trades: DataFrame) -> DataFrame:
    """Compute per-account features: two each for trade size, timing and symbol mix.

    ``size_spread`` is the standard deviation of the log amounts, and ``size_spike`` is their maximum minus their mean.
    ``busiest_day`` is the log of the peak daily trade count, and ``hour_spread`` is the standard deviation of the hour.
    ``symbol_variety`` is the entropy of the traded symbols, and ``symbol_rarity`` is their mean market-wide surprisal.
    """
    projected = trades.select(
        "account_id", "transaction_date", "symbol", log1p(F.abs("amount")).alias("size")
    )
    projected = materialize(projected.fillna("", "symbol"), "trades")
    # A timestamp of exactly midnight means the time of day was not recorded.
    timestamp = col("transaction_date")
    hour = when(timestamp > to_date(timestamp).cast("timestamp_ntz"), F.hour(timestamp))
    account_stats = projected.groupBy("account_id").agg(
        F.count("*").alias("fact_count"),
        stddev_pop("size").alias("size_spread"),
        (F.max("size") - avg("size")).alias("size_spike"),
        zeroifnull(stddev_pop(hour)).alias("hour_spread"),
    )
    daily_counts = projected.groupBy("account_id", to_date(timestamp)).count()
    daily_peaks = daily_counts.groupBy("account_id").agg(
        log(F.max("count")).alias("busiest_day")
    )

    count, total = col("count"), F.sum("count")
    symbol_surprisal = projected.groupBy("symbol").agg(
        log(projected.count() / F.count("*")).alias("surprisal")
    )
    symbol_counts = lookup(
        projected.groupBy("account_id", "symbol").count(),
        symbol_surprisal,
        ["symbol"],
        spread_by=["account_id"],
    )
    symbol_stats = symbol_counts.groupBy("account_id").agg(
        (log(total) - F.sum(count * log(count)) / total).alias("symbol_variety"),
        (F.sum(count * col("surprisal")) / total).alias("symbol_rarity"),
    )
    return account_stats.join(daily_peaks, "account_id").join(
        symbol_stats, "account_id"
    )


def _fit_gaussian(account_features: DataFrame) -> tuple[Column, Column]:
    """Fit a Gaussian and return expressions for the squared Mahalanobis distance and the most anomalous feature."""
    # Every feature has a small-sample bias that decays as 1 / sqrt(trade count).
    variables = [1 / sqrt("fact_count"), *map(col, FEATURE_COLUMNS)]
    means, covariance = mean_and_covariance(account_features, variables)

    # Condition on the first variable to get each feature's residual from the value its trade count predicts.
    slopes = covariance[0, 1:] / (covariance[0, 0] + 1e-9)
    residual_cov = (
        covariance[1:, 1:]
        - np.outer(slopes, covariance[0, 1:])
        + 1e-6 * np.eye(len(FEATURE_COLUMNS))
    )
    residual_transform = np.column_stack([-slopes, np.eye(len(FEATURE_COLUMNS))])

    def project_and_square(transform: np.ndarray) -> list[Column]:
        return [
            linear_combination(weights, variables, -weights @ means) ** 2
            for weights in transform
        ]

    squared_distance = sum(
        project_and_square(
            np.linalg.solve(np.linalg.cholesky(residual_cov), residual_transform)
        )
    )
    squared_z_scores = project_and_square(
        residual_transform / np.sqrt(np.diag(residual_cov))[:, None]
    )
    top_feature = greatest(
        *[
            struct(score.alias("by"), lit(name).alias("trait"))
            for score, name in zip(squared_z_scores, FEATURE_COLUMNS)
        ]
    )
    return squared_distance, top_feature["trait"]
