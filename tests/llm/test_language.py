import random
import time
import unicodedata

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import language
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_dataframe,
    generate_text,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def filters(spark) -> language.LanguageFilters:
    rng = random.Random(1)
    rows = [
        (None, generate_text(rng, 80, lang), lang)
        for lang in SYLLABLES
        for _ in range(30)
    ]
    invalid_rows = [
        (1, None, "no text"),
        (2, "123", "no letter"),
        (3, "unlabelled", None),
    ]
    return language.fit_filters(
        make_dataframe(spark, "documents", rows + invalid_rows),
        documents_per_language=20,
    )


def test_identifies_language_of_unseen_documents_from_full_text(spark, filters):
    rng = random.Random(2)
    texts = [
        (generate_text(rng, num_words, lang).upper(), lang)
        for lang in SYLLABLES
        for num_words in (3, 10, 200)
    ]
    texts.append(
        (
            generate_text(rng, 20_000, "aa") + " " + generate_text(rng, 60_000, "cc"),
            "cc",
        )
    )
    rows = [(doc_id, text, "misleading") for doc_id, (text, _) in enumerate(texts)]
    predictions = sorted(
        language.identify_languages(
            make_dataframe(spark, "documents", rows), filters
        ).collect()
    )
    assert filters.languages == tuple(SYLLABLES)
    assert [row.lang_pred for row in predictions] == [lang for _, lang in texts]
    assert all(0.6 < row.score <= 1 for row in predictions)


def test_only_texts_without_letters_are_undetermined(spark, filters):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "kalo"), (None, "kalo")]
    predictions = language.identify_languages(
        make_dataframe(spark, "documents", rows), filters
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert collect_sorted_rows(
        row for row in predictions if row.lang_pred == "und"
    ) == [(doc_id, "und", 0) for doc_id in (0, 1, 2, 5)]


def test_saturated_bloom_filter_false_positives_do_not_change_prediction(filters):
    saturated_mask = (
        np.random.default_rng(0).random(filters.masks.shape[1]) < 0.95
    ).astype(np.uint8) * 0b1111
    rates = np.concatenate(
        [filters.false_positive_rates, [0.95**language.NUM_HASHES] * 4]
    )
    noisy_filters = language.LanguageFilters(
        (*filters.languages, "noise"), np.vstack([filters.masks, saturated_mask]), rates
    )
    rng = random.Random(3)
    mixed_text = generate_text(rng, 300, "bb") + "".join(
        rng.choices("αβγδεζηθικλμ ", k=2000)
    )
    assert (
        noisy_filters.identify(pa.array([mixed_text]))[0]["lang_pred"].as_py() == "bb"
    )


def test_decomposed_accents_do_not_change_prediction(filters):
    text = generate_text(random.Random(5), 40, "cc")
    composed, decomposed = filters.identify(
        pa.array([text, unicodedata.normalize("NFD", text)])
    ).to_pylist()
    assert composed == decomposed


def test_long_run_of_combining_marks_does_not_stall_task(filters):
    # Synthetic, deliberately corrupted text that would take minutes to normalise without chunking.
    start_time = time.process_time()
    [prediction] = filters.identify(
        pa.array(["kalo" + "\u0301\u0316" * 200_000])
    ).to_pylist()
    assert (
        prediction["lang_pred"] in filters.languages
        and time.process_time() - start_time < 20
    )


def test_vowel_signs_distinguish_languages_but_are_not_standalone_letters(spark):
    # Two synthetic languages with the same consonants and different vowel signs.
    labelled_df = make_dataframe(
        spark, "documents", [(1, "किमिं रिति", "aa"), (2, "कुमुं रुतु", "bb")]
    )
    predictions = language.fit_filters(labelled_df).identify(
        pa.array(["रुतु", "किमिं", "\u093f\u0902", "1\ufe0f\u20e3 ❤\ufe0f"])
    )
    assert [tuple(row.values()) for row in predictions.to_pylist()] == [
        ("bb", 1),
        ("aa", 1),
        ("und", 0),
        ("und", 0),
    ]


def test_heavily_duplicated_document_does_not_exclude_its_language_from_sample(spark):
    rng = random.Random(6)
    rows = [
        (None, generate_text(rng, 20, lang), lang)
        for lang in ("aa", "bb")
        for _ in range(30)
    ]
    baseline, with_duplicates = (
        language.fit_filters(
            make_dataframe(spark, "documents", rows + rows[-1:] * num_copies),
            documents_per_language=20,
        )
        for num_copies in (0, 20_000)
    )
    assert with_duplicates.languages == ("aa", "bb") and np.array_equal(
        with_duplicates.masks, baseline.masks
    )


def test_breaks_ties_alphabetically(spark):
    documents = make_dataframe(
        spark, "documents", [(1, "same words", "zz"), (2, "same words", "yy")]
    )
    assert collect_sorted_rows(
        language.identify_languages(documents, language.fit_filters(documents))
    ) == [(1, "yy", 1), (2, "yy", 1)]


def test_drops_rejected_documents_and_leaves_others_unchanged(spark, filters):
    rng = random.Random(4)
    texts = [
        generate_text(rng, 30, "aa"),
        generate_text(rng, 30, "bb"),
        "καλημέρα κόσμε",
        "123",
        None,
    ]
    documents = make_dataframe(spark, "documents", list(enumerate(texts)))
    assert collect_sorted_rows(
        language.keep_languages(documents, filters)
    ) == collect_sorted_rows(documents.filter("doc_id < 2"))
    assert [
        row.doc_id
        for row in language.keep_languages(documents, filters, wanted=["bb"]).collect()
    ] == [1]


def test_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    documents = make_dataframe(spark, "documents", [(1, "words"), (2, "42")])
    empty_filters = language.fit_filters(documents)
    assert collect_sorted_rows(
        language.identify_languages(documents, empty_filters)
    ) == [(1, "und", 0), (2, "und", 0)]
    assert [
        row.doc_id
        for row in language.keep_languages(documents, empty_filters).collect()
    ] == [1]
