"""URL filtering with allow/block rules, falling back to gradient-boosted trees on lexical features.

A URL's host runs from its first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and its path from
there to ``?`` or ``#``. Nothing else is normalised. A URL that is null or has no ``://`` has an empty host and path.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    exists,
    get,
    greatest,
    length,
    lit,
    log1p,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from starmart.llm.corpus import lottery
from starmart.llm.workers import null_to_empty
from starmart.operators.joins import star_join
from starmart.sources.scratch import materialize

NUM_FOLDS = 5
# Pseudo-count that smooths each suffix's block rate towards the global rate.
SMOOTHING = 5.0
# Minimum examples per leaf, so that the trees do not overfit to a single mislabelled URL.
MIN_LEAF_EXAMPLES = 10
EXAMPLES_PER_TASK = 25_000

# Hostname keywords that indicate gambling, pharmacy spam, pornography and ad tracking.
SPAM_WORDS = """
    ads adserver adult bet bets betting casino escort jackpot lottery pills poker porn slots tracker viagra xxx
""".split()


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is allow or block, not {self.verdict!r}.")

    def __str__(self) -> str:
        return self.host + self.path


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path`` and the longest matching ``rule`` with its ``verdict`` per row.

    The last two are null if no rule matches. Ties in length go to the first rule. The rules are inlined in the query
    plan, so this is intended for a small, manually curated list.
    """
    decision = when(lit(False), lit(None).cast("struct<rule: string, verdict: string>"))
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        outcome = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        decision = decision.when(
            host_matches & col("path").startswith(rule.path), outcome
        )
    _, host, path = _parse_url()
    parsed = pages.select("page_id", "url", host, path)
    return parsed.withColumn("decision", decision).select(*parsed.columns, "decision.*")


@dataclass(frozen=True)
class UrlModel:
    """URL classifier. ``suffixes`` counts labelled and blocked URLs per suffix; ``trees`` is None for a single class."""

    suffixes: DataFrame
    block_rate: float
    trees: GBTClassificationModel | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add or replace the ``block_probability`` column, predicted from ``url``."""
        if self.trees is None:
            return df.withColumn("block_probability", lit(self.block_rate))
        passthrough = struct(
            *(df[name] for name in df.columns if name != "block_probability")
        ).alias("row")
        scored = self.trees.transform(
            self._with_features(df.select(passthrough, *_parse_url()))
        )
        return scored.select(
            "row.*", vector_to_array("probability")[1].alias("block_probability")
        )

    def _with_features(self, urls: DataFrame) -> DataFrame:
        """Add the ``features`` vector. Suffixes are target-encoded with out-of-fold counts to avoid label leakage."""

        def get_suffix_counts(name: str) -> DataFrame:
            counts = self.suffixes.filter(col("kind") == name).select(
                "key", "seen", "blocked"
            )
            return counts.toDF(name, f"{name}_seen", f"{name}_blocked")

        keys = _suffix_keys()
        lookup_tables = {name: get_suffix_counts(name) for name in keys}
        joined = star_join(
            urls.withColumns(keys | {"fold": _assign_fold()}),
            lookup_tables,
            spread_by=urls.columns,
        )
        suffix_features = []
        for name in keys:
            seen, blocked = (
                zeroifnull(get(f"{name}_{metric}", "fold"))
                for metric in ("seen", "blocked")
            )
            suffix_features += [
                (blocked + SMOOTHING * self.block_rate) / (seen + SMOOTHING),
                log1p(seen),
            ]
        features = [
            feature.cast("double")
            for feature in (*lexical_features().values(), *suffix_features)
        ]
        return joined.select(
            *urls.columns, array_to_vector(array(*features)).alias("features")
        )


def fit_url_model(
    labelled: DataFrame,
    trees: int = 20,
    max_depth: int = 4,
    max_examples: int = 200_000,
) -> UrlModel:
    """Train a model on ``url`` and the boolean label ``blocked``, ignoring unlabelled rows.

    Suffix counts use all rows. The trees are also trained on all rows, or on a sample of about ``max_examples`` if
    there are more. Duplicate rows are weighted by their count. If there are no labels, the model blocks nothing.
    """
    label = col("blocked").cast("boolean").cast("int").alias("label")
    urls = labelled.select(label, *_parse_url()).dropna(subset="label")
    urls = materialize(
        urls.groupBy(urls.columns).agg(F.count("*").alias("weight")), "urls"
    )
    positives = col("weight") * col("label")
    count, block_rate = urls.agg(
        F.count("*"), zeroifnull(try_divide(F.sum(positives), F.sum("weight")))
    ).first()

    def sum_out_of_fold(value: Column) -> Column:
        return array(
            *(
                F.sum(when(col("fold") != fold, value).otherwise(0))
                for fold in range(NUM_FOLDS)
            )
        )

    keys = _suffix_keys()
    unpivoted = urls.withColumns(keys | {"fold": _assign_fold()}).unpivot(
        ["fold", "label", "weight"], list(keys), "kind", "key"
    )
    counts = sum_out_of_fold(col("weight")).alias("seen"), sum_out_of_fold(
        positives
    ).alias("blocked")
    model = UrlModel(
        materialize(unpivoted.groupBy("kind", "key").agg(*counts), "suffixes"),
        block_rate,
    )
    if block_rate in (0, 1):
        return model

    sample = model._with_features(urls.filter(lottery("url") * count < max_examples))
    # The sample size is bounded. A deterministic layout makes the trees independent of the input partitioning.
    num_tasks = 1 + min(count, max_examples) // EXAMPLES_PER_TASK
    train_df = (
        materialize(sample, "examples")
        .repartition(1)
        .sortWithinPartitions("url", "label")
        .repartition(num_tasks)
    )
    classifier = GBTClassifier(
        weightCol="weight",
        maxIter=trees,
        maxDepth=max_depth,
        minInstancesPerNode=MIN_LEAF_EXAMPLES,
        stepSize=0.2,
        seed=0,
    )
    return UrlModel(model.suffixes, block_rate, classifier.fit(train_df))


def weak_labels(
    pages: DataFrame, rules: Sequence[Rule], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return ``url`` and a heuristic ``blocked`` label for an unlabelled crawl.

    A matching rule's verdict is the label. Other URLs are labelled blocked if their host contains one of ``spam_words``
    and allowed otherwise. Neither rules nor keywords are features, so the trees must generalise from URL structure.
    """
    is_spam = exists(split("host", "[^a-z]+"), lambda word: word.isin(list(spam_words)))
    return apply_rules(pages, rules).select(
        "url", coalesce(col("verdict") == "block", is_spam).alias("blocked")
    )


def filter_urls(pages: DataFrame, rules: Sequence[Rule], model: UrlModel) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_probability`` per row.

    If no rule matches, a URL is blocked when that probability exceeds 0.5. Null URLs are treated as empty strings.
    URLs are never truncated, and duplicate rows each get a verdict. Other columns are ignored, and empty input
    produces empty output.
    """
    prediction = when(col("block_probability") > 0.5, "block").otherwise("allow")
    verdict = coalesce("verdict", prediction).alias("verdict")
    scored = model.score(apply_rules(pages, rules))
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "block_probability"
    )


def lexical_features() -> dict[str, Column]:
    """Return named feature expressions derived only from the ``url``, ``host`` and ``path`` columns."""
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)

    def count_chars(text: Column, chars: str) -> Column:
        return length(text) - length(translate(text, chars, ""))

    def digit_ratio(text: Column) -> Column:
        return count_chars(text, digits) / greatest(length(text), lit(1))

    distinct_chars = array_distinct(regexp_extract_all(url, lit("(?s)."), 0))
    char_probs = transform(
        distinct_chars, lambda char: 1 - length(replace(url, char)) / length(url)
    )
    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": count_chars(host, "."),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "host_hyphens": count_chars(host, "-"),
        "entropy": aggregate(char_probs, lit(0.0), lambda acc, p: acc - p * log2(p)),
        "parameters": regexp_count(query, lit("[^&;]+")),
        "query_length": length(query),
        "escapes": count_chars(url, "%"),
    }


def _parse_url() -> list[Column]:
    url = null_to_empty("url")
    host, path = (
        regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return [
        url.alias("url"),
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _suffix_keys() -> dict[str, Column]:
    """Return the hashed suffixes used as grouping keys for label counts. A section is a domain plus first directory."""
    domain = substring_index("host", ".", -2)
    return {
        "top_level": xxhash64(substring_index("host", ".", -1)),
        "domain": xxhash64(domain),
        "site": xxhash64(substring_index("host", ".", -3)),
        "section": xxhash64(domain, regexp_extract("path", "^/[^/]*+/", 0)),
        "extension": xxhash64(regexp_extract("path", r"\.[A-Za-z0-9]{1,8}$", 0)),
    }


def _assign_fold() -> Column:
    return pmod(xxhash64("url"), lit(NUM_FOLDS)).cast("int")
