"""Document quality scoring from text statistics, using calibrated kernel ridge regression on random Fourier features.

Random Fourier features of the statistics approximate a Gaussian kernel (Rahimi and Recht, "Random features for
large-scale kernel machines", 2007). Ridge regression on them needs only two sums over the labelled documents, which are
computed per partition and aggregated by Spark. Training therefore uses every label but solves a fixed-size system.

The sums are accumulated per cross-validation fold. This gives each labelled document an out-of-fold score, and isotonic
regression calibrates these scores into probabilities.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log1p
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, lit, pmod, xxhash64

from starmart.llm.words import byte_class
from starmart.llm.workers import (
    matrix_to_lists,
    map_texts,
    lists_to_matrix,
    ship_library,
)
from starmart.operators.joins import lookup
from starmart.sources.scratch import materialize

NUM_FOLDS = 4
# The regression targets are 0 and 1. For calibration, scores are clipped to this range and binned at this resolution.
SCORE_RANGE = (-1.0, 2.0)
SCORE_STEP = 0.001

# Lowercase or non-ASCII, uppercase, digits, spaces, line breaks, basic punctuation, "!" and "?", and other symbols.
_BYTE_CLASSES = (
    rb"[a-z\x80-\xFF]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[ \t]",
    rb"\n",
    rb"[.,;:'\"()-]",
    rb"[!?]",
    rb"[#-&*+/<=>@\[-`{-~]",
)
_CLASS_MEMBERS = np.array(
    [list(byte_class(pattern)) for pattern in _BYTE_CLASSES], float
)


def compute_text_statistics(text: bytes) -> list[float]:
    """Compute log-scaled sizes and square-root-scaled ratios. Empty text returns all zeros.

    The square root keeps small ratios distinguishable.
    """
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    class_counts = _CLASS_MEMBERS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    per_word = 1 / max(len(words), 1)
    per_line = 1 / max(len(lines), 1)
    ratios = [
        *class_counts / max(len(text), 1),
        (len(words) - len(word_counts)) * per_word,
        (max(word_counts.values(), default=1) - 1) * per_word,
        sum(map(eq, words, words[1:])) * per_word,
        (len(lines) - len(set(lines))) * per_line,
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) * per_line,
    ]
    return [
        log1p(len(words)),
        log1p(len(text) * per_word),
        log1p(len(words) * per_line),
        *np.sqrt(ratios),
    ]


def document_statistics(documents: DataFrame) -> DataFrame:
    """Materialize the ``doc_id`` and ``statistics`` of each row, so the text is read only once.

    Null text is treated as empty, and text is never truncated. Identical texts get identical statistics and therefore
    tied scores. Duplicate rows each get a result, other columns are ignored, and empty input returns no rows.
    """

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        return matrix_to_lists(
            np.array(
                [
                    compute_text_statistics(text)
                    for text in texts.cast(pa.large_binary()).to_pylist()
                ]
            )
        )

    statistics_col = map_texts(
        documents.sparkSession, compute_batch_statistics, col("text"), "array<double>"
    )
    return materialize(
        documents.select("doc_id", statistics_col.alias("statistics")), "statistics"
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map.

    At standardised distance d, the dot product of two feature vectors is about ``1 + exp(-d^2 / (2 * bandwidth^2))``.
    """

    means: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls,
        means: np.ndarray,
        stds: np.ndarray,
        num_features: int,
        bandwidth: float,
        seed: int,
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        # Floor the standard deviation so a statistic that is nearly constant in training cannot dominate at inference.
        scales = bandwidth * np.maximum(stds, 0.05)
        return cls(
            means,
            rng.normal(size=(len(means), num_features)) / scales[:, None],
            rng.uniform(0, 2 * np.pi, num_features),
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return the cosine features, followed by an intercept column of ones."""
        cosines = np.cos(
            (statistics - self.means) @ self.frequencies + self.phases
        ) * np.sqrt(2 / len(self.phases))
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """Calibrated ridge regression model for document quality.

    Calibration interpolates linearly between the (``knots``, ``probabilities``) points and is constant outside them.
    """

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for each row of :func:`document_statistics`."""
        ship_library(statistics.sparkSession)

        def predict_probability(values: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features(lists_to_matrix(values)) @ self.weights,
                    self.knots,
                    self.probabilities,
                )
            )

        return statistics.select(
            "doc_id",
            arrow_udf(predict_probability, "double")("statistics").alias("score"),
        )


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    features: int = 256,
    bandwidth: float = 5.0,
    reg_param: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on every row of :func:`document_statistics` that has a ``quality`` of 0 or 1 in ``labels``.

    Other label values, and labels with no matching document, are ignored. Multiple labels for a ``doc_id`` are
    averaged. If there are no usable labels, every document scores 0.5.
    """
    ship_library(statistics.sparkSession)
    quality = col("quality").cast("double")
    targets = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(quality).alias("target"))
    )
    examples = lookup(statistics, targets, ["doc_id"], spread_by=["statistics"])
    # Assign duplicates to the same fold to prevent leakage across folds.
    fold = pmod(xxhash64("statistics"), lit(NUM_FOLDS)).alias("fold")
    examples = materialize(examples.select("statistics", "target", fold), "examples")

    if examples.isEmpty():
        zero_stats = np.array(compute_text_statistics(b""))
        expand = FourierFeatures.draw(zero_stats, zero_stats, features, bandwidth, seed)
        return QualityModel(
            expand, np.zeros(features + 1), np.zeros(1), np.full(1, 0.5)
        )
    moments = examples.agg(
        Summarizer.metrics("mean", "std").summary(array_to_vector("statistics"))
    ).first()[0]
    expand = FourierFeatures.draw(
        moments.mean.toArray(), moments.std.toArray(), features, bandwidth, seed
    )

    fold_sums = np.zeros((NUM_FOLDS, features + 1, features + 2))
    partial_sums = examples.mapInArrow(
        partial(_normal_equations, expand), "row long, cells array<double>"
    )
    for row, cells in (
        partial_sums.groupBy("row")
        .agg(Summarizer.sum(array_to_vector("cells")))
        .collect()
    ):
        fold_sums[:, row] = cells.toArray().reshape(NUM_FOLDS, -1)
    total = fold_sums.sum(axis=0)
    out_of_fold_weights = np.array(
        [_solve(total - fold_sum, reg_param) for fold_sum in fold_sums]
    )
    return QualityModel(
        expand,
        _solve(total, reg_param),
        *_calibrate(examples, expand, out_of_fold_weights)
    )


def isotonic_fit(
    scores: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing isotonic regression with the pool adjacent violators algorithm.

    Inputs must be sorted by score. Return the weighted mean score and mean target of each block.
    """
    blocks: list[np.ndarray] = []
    for block in np.column_stack([scores * weights, targets * weights, weights]):
        while blocks and blocks[-1][1] / blocks[-1][2] > block[1] / block[2]:
            block = block + blocks.pop()
        blocks.append(block)
    score_sums, target_sums, weight_sums = np.array(blocks).T
    return score_sums / weight_sums, target_sums / weight_sums


def _normal_equations(
    expand: FourierFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial sums of [Z'Z | Z'y], one output row per matrix row, with the folds concatenated."""
    size = len(expand.phases) + 1
    sums = np.zeros((size, NUM_FOLDS, size + 1))
    for batch in batches:
        rows = np.column_stack(
            [expand(lists_to_matrix(batch["statistics"])), batch["target"]]
        )
        for fold in range(NUM_FOLDS):
            fold_rows = rows[batch["fold"].to_numpy() == fold]
            sums[:, fold] += fold_rows[:, :-1].T @ fold_rows
    if sums.any():
        yield pa.record_batch(
            {"row": np.arange(size), "cells": matrix_to_lists(sums.reshape(size, -1))}
        )


def _solve(equations: np.ndarray, reg_param: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + reg_param * np.eye(len(equations)), equations[:, -1]
    )


def _calibrate(
    examples: DataFrame, expand: FourierFeatures, out_of_fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    def predict_out_of_fold(values: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array(
            (expand(lists_to_matrix(values)) * out_of_fold_weights[folds.to_numpy()])
            .sum(axis=1)
            .clip(*SCORE_RANGE)
        )

    scored_df = examples.select(
        arrow_udf(predict_out_of_fold, "double")("statistics", "fold").alias("score"),
        "target",
    )
    score_bins = scored_df.groupBy(F.round(col("score") / SCORE_STEP).alias("step"))
    points = (
        score_bins.agg(avg("score"), avg("target"), count("*")).drop("step").collect()
    )
    knots, probabilities = isotonic_fit(*np.array(sorted(points)).T)
    return knots, probabilities.clip(0, 1)
