"""Fit MLlib models reproducibly and convert them to column expressions for scoring at scale."""

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    count_if,
    covar_pop,
    exp,
    from_json,
    least,
    lit,
    log1p,
    posexplode,
    when,
    zeroifnull,
)

from starmart.settings import get_shuffle_partitions

ROWS_PER_TRAINING_TASK = 20_000
NUM_PERCENTILES = 100
LARGEST_DOUBLE = 1.7e308


def features(columns: Sequence[Column | str]) -> Column:
    """Assemble ``columns`` into an MLlib feature vector."""
    return array_to_vector(array(*columns).cast("array<double>")).alias("features")


def linear_combination(
    weights: Sequence[float], columns: Sequence[Column], intercept: float = 0.0
) -> Column:
    """Return the weighted sum of ``columns`` plus ``intercept``."""
    return sum(
        (float(weight) * column for weight, column in zip(weights, columns)),
        lit(float(intercept)),
    )


def safe_log1p(value: Column) -> Column:
    """Return ``ln(1 + value)`` for a non-negative value, capped to stay finite even if a sum has overflowed."""
    return log1p(least(zeroifnull(value), lit(LARGEST_DOUBLE)))


@contextmanager
def training_set(
    rows: DataFrame, key: Sequence[str], count: int
) -> Iterator[DataFrame]:
    """Cache ``rows`` for an iterative fit, choosing the number of partitions from the approximate row ``count``.

    Rows are partitioned and sorted by ``key`` alone, so a seeded fit does not depend on the input file splits.
    """
    num_partitions = min(
        get_shuffle_partitions(rows.sparkSession),
        max(1, math.ceil(count / ROWS_PER_TRAINING_TASK)),
    )
    cached = rows.repartition(num_partitions, *key).sortWithinPartitions(*key).persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def fit_probability(
    examples: DataFrame, inputs: Sequence[Column], label: Column
) -> Column:
    """Fit a regularised logistic regression on ``inputs`` and return the probability of the boolean ``label``.

    Fall back to the smoothed base rate if ``examples`` does not contain both classes.
    """
    positives, total = examples.agg(count_if(label), F.count("*")).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    model = LogisticRegression(regParam=0.01, tol=1e-6).fit(
        examples.select(features(inputs), label.cast("double").alias("label"))
    )
    return 1 / (
        1
        + exp(
            -linear_combination(model.coefficients.toArray(), inputs, model.intercept)
        )
    )


def mean_and_covariance(
    rows: DataFrame, columns: Sequence[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean vector and covariance matrix of a few columns in one pass; return zeros for empty input."""
    num_columns = len(columns)
    vector = array(*columns)
    grouped = rows.select(
        vector.alias("point"), posexplode(vector).alias("place", "value")
    ).groupBy("place")
    moments = grouped.agg(
        avg("value"), *[covar_pop("value", col("point")[j]) for j in range(num_columns)]
    )
    matrix = np.zeros((num_columns, num_columns + 1))
    for i, *stats in moments.collect():
        matrix[i] = stats
    return matrix[:, 0], matrix[:, 1:]


def percentile_ranks(rows: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return an approximate percentile rank expression, from 0 to 1, for each column. Nulls map to 0.5.

    Limits and trade sizes span many orders of magnitude and have extreme outliers; ranks are robust to both.
    """
    probabilities = [(i + 0.5) / NUM_PERCENTILES for i in range(NUM_PERCENTILES)]
    column_quantiles = rows.approxQuantile(list(columns), probabilities, 1e-4)

    def compute_rank(name: str, quantiles: list[float]) -> Column:
        lower_quantiles = F.filter(
            from_json(lit(json.dumps(quantiles)), "array<double>"),
            lambda q: q < col(name),
        )
        return when(col(name).isNull(), 0.5).otherwise(
            array_size(lower_quantiles) / NUM_PERCENTILES
        )

    return {
        name: compute_rank(name, quantiles)
        for name, quantiles in zip(columns, column_quantiles)
    }
