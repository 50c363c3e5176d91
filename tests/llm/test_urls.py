"""Tests for URL filtering. All URLs are synthetic."""

import random

import pytest

from starmart.llm import urls
from starmart.llm.jobs import URL_RULES
from tests.llm.corpora import make_dataframe

URL_RULE_CASES = {
    "https://A.Example.COM/en/x?q=/#f": (
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    "http://www.example.com/en/": (
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.www.example.com/en/1": (
        "m.www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "x://net/fr/a\nb://c": ("net", "/fr/a\nb://c", "net/fr/", "block"),
    "http://example.com?to=/en/": ("example.com", "", None, None),
    "http://É.com:80/": ("É.com:80", "/", None, None),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


@pytest.fixture(scope="module")
def labelled() -> list[tuple[str, bool]]:
    rng = random.Random(1)

    def make_word(letters: str = "aeiolnrst") -> str:
        return "".join(rng.choices(letters, k=rng.randrange(4, 10)))

    factories = [
        lambda: (f"https://{make_word()}.org/{make_word()}/{make_word()}.html", False),
        lambda: (
            f"https://{make_word()}.com/{make_word()}?page={rng.randrange(9)}",
            False,
        ),
        lambda: (f"https://{make_word()}.top/{make_word()}/{make_word()}.html", True),
        lambda: (
            f"https://{make_word('xz0123456789')}.com/{make_word('qk0123456789')}?a=1&b={make_word()}&c=3",
            True,
        ),
    ]
    return [rng.choice(factories)() for _ in range(600)]


@pytest.fixture(scope="module")
def model(spark, labelled) -> urls.UrlModel:
    rows = [*labelled[:400], (None, False), ("https://unlabelled.org/", None)]
    return urls.fit_url_model(
        spark.createDataFrame(rows, "url string, blocked boolean"),
        trees=5,
        max_examples=300,
    )


def test_longest_matching_rule_takes_precedence(spark):
    result_df = urls.apply_rules(
        make_dataframe(spark, "pages", list(enumerate(URL_RULE_CASES))), URL_RULES
    )
    assert {row.url: tuple(row[2:]) for row in result_df.collect()} == URL_RULE_CASES


def test_extracts_lexical_features(spark):
    parsed_df = urls.apply_rules(
        make_dataframe(spark, "pages", [(1, "a://1-1.a/a/?a&a")]), []
    )
    features_df = parsed_df.select(
        [value.alias(name) for name, value in urls.lexical_features().items()]
    )
    assert features_df.first().asDict() == {
        "length": 16,
        "host_length": 5,
        "path_length": 3,
        "host_depth": 1,
        "path_depth": 1,
        "digit_ratio": 0.125,
        "host_digit_ratio": 0.4,
        "host_hyphens": 1,
        "entropy": pytest.approx(2.6493975),
        "parameters": 2,
        "query_length": 3,
        "escapes": 0,
    }


def test_classifies_held_out_urls_by_lexical_features_and_suffix(
    spark, cluster_plans, model, labelled
):
    pages_df = make_dataframe(
        spark,
        "pages",
        [(page_id, url) for page_id, (url, _) in enumerate(labelled)][400:],
    )
    verdicts = urls.filter_urls(pages_df, [], model).collect()
    assert (
        sum((row.verdict == "block") == labelled[row.page_id][1] for row in verdicts)
        >= 196
    )


def test_rules_override_model_and_edge_case_rows_get_verdicts(spark, model):
    rows = [*enumerate(URL_RULE_CASES), *[(None, "http://a.org/" + "é.%" * 50_000)] * 2]
    verdicts = urls.filter_urls(
        make_dataframe(spark, "pages", rows), URL_RULES, model
    ).collect()
    verdict_by_rule = {rule: verdict for *_, rule, verdict in URL_RULE_CASES.values()}
    assert len(verdicts) == len(rows)
    assert all(
        row.verdict
        == (
            verdict_by_rule[row.rule] or ["allow", "block"][row.block_probability > 0.5]
        )
        for row in verdicts
    )


def test_weak_labels_use_rules_then_fall_back_to_whole_word_matches(spark):
    expected = {
        "http://casino.com/": False,
        "http://big-casino7.org/": True,
        "http://roads.org/casino": False,
        "http://a.net/es/": True,
    }
    assert (
        dict(
            urls.weak_labels(
                make_dataframe(spark, "pages", list(enumerate(expected))), URL_RULES
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([("http://a.net/", True)], "block")]
)
def test_empty_or_single_class_labels_give_constant_verdict(spark, labels, verdict):
    model = urls.fit_url_model(
        spark.createDataFrame(labels, "url string, blocked boolean")
    )
    [page] = urls.filter_urls(
        make_dataframe(spark, "pages", [(1, "http://b.org/")]), [], model
    ).collect()
    assert page.verdict == verdict
