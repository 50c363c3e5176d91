"""Tests for PII detection and masking. All addresses, numbers, names and credentials are synthetic."""

import random
import re

import numpy as np
import pytest

from starmart.llm import pii
from starmart.llm.label_model import estimate_reliabilities, fit_logistic, sigmoid
from tests.compare import get_query_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    collect_sorted_rows,
)

MASKING_CASES = {
    "😀 mail kim.lee+x@post.example.org, or 10.0.0.255.": "😀 mail <EMAIL>, or <IP>.",
    "4111 1111 1111 1111 then +1 (028) 555-0100": "<CARD> then <PHONE>",
    "root@10.1.2.3 +4111111111111111 end": "<EMAIL> +<CARD> end",
    "Write to kim [at] example [dot] com today": "Write to <MAILBOX> today",
    "Please call (415) 555-0142 now": "Please call <TELEPHONE> now",
    "My card number is 4111 1111 1111 1112.": "My card number is <ACCOUNT>.",
    "IBAN: DE89 3704 0044 0532 0130 00, thanks": "IBAN: <IBAN>, thanks",
    "SSN 123-45-6789, born on 1980-02-03.": "SSN <SSN>, born on <BIRTHDATE>.",
    "client address 2001:db8::8a2e:370:7334 left": "client address <DEVICE> left",
    'token = "0f3a9c1d7e5b2468ace013579bdf2468"': 'token = "<SECRET>"',
    "Dear Maria Garcia, ship to 12 Maple Street.": "Dear <NAME>, ship to <ADDRESS>.",
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "The Thomas Institute opened on 2020-05-17 in Grand Harbour.",
    "commit 0f3a9c1d7e5b2468ace013579bdf2468ace01357",
    "order 415-555-0142 and part 123-45-6789 cost 1,250.00 at 12:30:45",
    "999.1.1.1 and 4111 1111 1111 1112 and +12 34",
    "Der Der Der Der Der",
]


@pytest.fixture(scope="module")
def classifier(spark) -> pii.SpanClassifier:
    return pii.fit_span_classifier(
        make_dataframe(
            spark, "documents", list(enumerate([*MASKING_CASES, *NON_PII_TEXTS] * 20))
        )
    )


def test_high_confidence_spans_match_reference_regex_search(spark, classifier):
    rng = random.Random(1)
    fragments = [
        "a",
        "b.c",
        "@",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        "1",
        "25",
        "256",
        "007",
        "4111111111111111",
        "é😀",
        "\n",
    ]
    fragments += ["1.2.3.4", "x@y.z", "+49 30 123456"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0" * 30 + "1.1.1.1",
        "0" * 13,
        "+123456789-",
        *EDGE_CASE_TEXTS[:-1],
    ]
    spans_by_doc = dict(
        pii.find_personal_data(
            make_dataframe(spark, "documents", list(enumerate(texts))), classifier
        ).collect()
    )
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in spans_by_doc[doc_id] if span.certain
        ] == brute_force.find_high_confidence_spans(text), text


def test_masks_pii_and_leaves_other_text_unchanged(spark, classifier):
    clean_texts = [
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(2), 500),
    ]
    texts = [*MASKING_CASES, *clean_texts, *MASKING_CASES]
    masked_df = pii.mask_personal_data(
        make_dataframe(spark, "documents", [(None, text) for text in texts]), classifier
    )
    expected = make_dataframe(
        spark, "documents", [(None, MASKING_CASES.get(text, text)) for text in texts]
    )
    assert collect_sorted_rows(masked_df.select("text")) == collect_sorted_rows(
        expected.select("text")
    )
    assert collect_sorted_rows(masked_df) == collect_sorted_rows(expected)


def test_long_runs_and_many_spans_do_not_overflow_or_hang(spark, classifier):
    texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a@" + "b." * 50_000 + "c",
        "+" + "( " * 50_000,
        "é kim@example.org " * 5000,
    ]
    masked_df = pii.mask_personal_data(
        make_dataframe(spark, "documents", list(enumerate(texts))), classifier
    )
    expected = [texts[0], texts[1], "<EMAIL>", texts[3], "é <EMAIL> " * 5000]
    assert [row.text == expected[row.doc_id] for row in masked_df.collect()] == [
        True
    ] * 5


def test_frequent_non_pii_pattern_does_not_suppress_other_spans(spark):
    texts = ["so Grand Harbour and " * 3000, *MASKING_CASES]
    documents = make_dataframe(spark, "documents", list(enumerate(texts)))
    masked_df = pii.mask_personal_data(
        documents, pii.fit_span_classifier(documents)
    ).select("doc_id", "text")
    assert [text for _, text in sorted(masked_df.collect())][1:] == list(
        MASKING_CASES.values()
    )


def test_masking_plan_has_no_python_udf_or_shuffle(spark, classifier):
    masked_df = pii.mask_personal_data(
        spark.range(3).selectExpr("string(id) AS text"), classifier
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_query_plan(masked_df, "simple")
    )


def test_label_model_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6, 0.6])
    true_labels = np.where(rng.random(30_000) < 0.4, 1, -1)
    is_correct = rng.random((30_000, 5)) < reliabilities
    has_vote = rng.random((30_000, 5)) < 0.7
    votes = true_labels[:, None] * np.where(is_correct, 1, -1) * has_vote
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = estimate_reliabilities(
        np.ones((len(counts), 1)), patterns, np.zeros(len(counts), bool), counts
    )
    np.testing.assert_allclose(
        [*model.reliabilities, *model.priors], [*reliabilities, 0.4], atol=0.02
    )
    accuracy = np.mean(
        (model.posterior(np.ones((len(votes), 1)), votes) > 0.5) == (true_labels > 0)
    )
    assert accuracy > np.mean((votes.sum(axis=1) > 0) == (true_labels > 0)) + 0.04


def test_logistic_regression_recovers_weights_from_soft_labels():
    features = np.random.default_rng(0).normal(size=(200, 3))
    weights = np.array([2.0, -1.0, 0.0])
    fitted_weights = fit_logistic(
        features, sigmoid(features @ weights), np.full(200, 1e4), np.zeros(3), penalty=1
    )
    np.testing.assert_allclose(fitted_weights, weights, atol=1e-3)
