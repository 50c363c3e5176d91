"""Model jobs over raw tables or a stored warehouse. ``options`` are passed to the model function of the same name."""

from pyspark.sql import DataFrame, SparkSession

from starmart.models import anomalies, forecast, propensity, recommendations, segments
from starmart.plans.mart import open_mart


def customer_segments(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cluster the customers who have traded into four segments."""
    return segments.customer_segments(open_mart(spark, data_dir), **options)


def symbol_recommendations(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Recommend five new symbols to every buyer."""
    return recommendations.symbol_recommendations(open_mart(spark, data_dir), **options)


def inactivity_risk(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate each customer's risk of not trading in the coming year."""
    return propensity.inactivity_risk(open_mart(spark, data_dir), **options)


def gold_propensity(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score each customer's propensity for the Gold tier, to target upgrade offers."""
    return propensity.gold_propensity(open_mart(spark, data_dir), **options)


def volume_forecast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast each symbol's monthly trade counts a year ahead, alongside the actual counts."""
    return forecast.volume_forecast(
        open_mart(spark, data_dir).customer_trades, **options
    )


def account_behaviour_anomalies(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Rank accounts by how anomalous their trade sizes, timing and symbol mix are."""
    return anomalies.account_behaviour_anomalies(open_mart(spark, data_dir), **options)
