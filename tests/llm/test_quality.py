import random

import numpy as np
import pytest

from starmart.llm import quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate clean texts at even indices and deliberately corrupted texts at odd indices."""
    rng = random.Random(1)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: f"{text.split()[0]} " * 90,
    ]
    clean_texts = [generate_text(rng, rng.randrange(20, 300)) for _ in range(300)]
    return [
        rng.choice(corruptions)(text) if i % 2 else text
        for i, text in enumerate(clean_texts)
    ]


@pytest.fixture(scope="module")
def statistics(spark, texts):
    return quality.document_statistics(
        make_dataframe(spark, "documents", list(enumerate(texts)))
    )


@pytest.fixture(scope="module")
def model(spark, statistics) -> quality.QualityModel:
    ignored_labels = [(0, None), (1, 7), (None, 1), (9999, 0), (2, 1)]
    return quality.fit_quality(
        statistics,
        make_dataframe(
            spark, "labels", [(n, 1 - n % 2) for n in range(200)] + ignored_labels
        ),
    )


def test_classifies_held_out_documents_correctly(model, statistics):
    held_out = [row for row in model.score(statistics).collect() if row.doc_id >= 200]
    assert len(held_out) == 100 and all(
        (row.score > 0.5) == (row.doc_id % 2 == 0) for row in held_out
    )


def test_aggregated_normal_equations_match_direct_ridge_solution(model, texts):
    features = model.features(
        np.array(
            [quality.compute_text_statistics(text.encode()) for text in texts[:200]]
        )
    )
    expected = np.linalg.solve(
        features.T @ features + 0.05 * np.eye(257),
        features.T @ (1 - np.arange(200) % 2),
    )
    np.testing.assert_allclose(model.weights, expected, atol=1e-8)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 4))
    features = quality.FourierFeatures.draw(
        np.zeros(4), np.ones(4), 20_000, bandwidth=2.0, seed=0
    )(points)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        features @ features.T - 1, np.exp(-squared_distances / 8), atol=0.03
    )


def test_isotonic_calibration_pools_only_adjacent_violators():
    knots, values = quality.isotonic_fit(
        np.arange(4.0), np.array([0.0, 0.8, 0.4, 1.0]), np.array([1.0, 1.0, 3.0, 1.0])
    )
    np.testing.assert_allclose([knots, values], [[0, 1.75, 3], [0, 0.5, 1]])


def test_scores_edge_case_and_duplicate_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "word " * 200_000)] * 2]
    scores = model.score(
        quality.document_statistics(make_dataframe(spark, "documents", rows))
    ).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert dict(scores)[0] == pytest.approx(dict(scores)[1])


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(4, 1)], 1.0), ([(4, 1), (4, 0), (4, 0), (4, 0)], 0.25)],
)
def test_predicts_mean_label_when_training_data_is_degenerate(
    spark, statistics, labels, score
):
    scored_df = quality.fit_quality(
        statistics, make_dataframe(spark, "labels", labels), features=8
    ).score(statistics)
    assert collect_sorted_rows(scored_df.select("score")) == [(score,)] * 300
