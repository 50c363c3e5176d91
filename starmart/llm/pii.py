"""PII detection and masking with weak supervision, using only built-in Spark functions.

Regex patterns generate candidate spans, and regex, gazetteer and context labelers vote on each one. A single pass
counts the vote patterns across the corpus. Expectation-maximisation estimates each labeler's reliability from these
counts, and the resulting probabilistic labels train a logistic span classifier. The classifier is a column expression,
so detection and masking run row by row, with no shuffle and no Python on the executors.

Valid email addresses, IPv4 addresses, card numbers and international phone numbers are always treated as PII; the
classifier only adds further spans. Offsets are zero-based code point positions, and end offsets are exclusive.
"""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    flatten,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from starmart.llm.arrays import bind, in_blocks, exclusive_scan
from starmart.llm.label_model import estimate_reliabilities, fit_logistic
from starmart.llm.pii_labelers import CONTEXT_CHARACTERS, PII_KINDS, LABELERS, by_kind
from starmart.sources.scratch import materialize

# Binary classifier features, used alongside a span's kind and votes. Each is a span field and a regex to match on it.
SPAN_FEATURES = {
    "long": ("value", "^.{20}"),
    "grouped": ("value", "[ .-]"),
    "mixed_case": ("value", r"\p{Ll}\p{Lu}"),
    "assigned": ("before", r"""[:=] ?["']?\z"""),
    "opens_sentence": ("before", r"(?:^|[.!?] |\n)\z"),
}


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic classifier for candidate spans.

    ``weights`` has one entry per kind, then per labeler, then per span feature. ``reliabilities`` is for inspection.
    """

    reliabilities: dict[str, float]
    weights: tuple[float, ...]
    threshold: float = 0.6

    def accept(self, candidates: Column) -> Column:
        """Filter :func:`label_candidate_spans` output to PII spans, sorted by start, then by descending confidence."""
        kind_weights = lit(list(self.weights[: len(PII_KINDS)]))
        weights = lit(list(self.weights[len(PII_KINDS) :]))

        def score_span(span: Column) -> Column:
            terms = zip_with(
                concat(span["votes"], span["traits"]),
                weights,
                lambda value, weight: value * weight,
            )
            log_odds = aggregate(
                terms, kind_weights[span["kind"]], lambda acc, term: acc + term
            )
            non_pii_prob = when(span["certain"], 0.0).when(
                array_max(span["votes"]) > 0, 1 / (1 + exp(log_odds))
            )
            return _to_struct(
                start=span["start"],
                added=~span["certain"],
                doubt=non_pii_prob,
                end=span["end"],
                kind=span["kind"],
            )

        return sort_array(
            F.filter(
                transform(candidates, score_span),
                lambda span: span["doubt"] <= 1 - self.threshold,
            )
        )


def fit_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Fit a classifier on the labeler votes for all candidate spans in the ``text`` column.

    With few spans, every labeler is assumed to be reasonably reliable.
    """
    return _fit_to_votes(documents.select(inline(label_candidate_spans(col("text")))))


def _fit_to_votes(spans: DataFrame) -> SpanClassifier:
    # Votes and span features have low cardinality, so this collects roughly ten thousand patterns at most.
    patterns = sorted(
        spans.groupBy("kind", "votes", "traits", "certain").count().collect()
    )
    kinds = np.eye(len(PII_KINDS))[[pattern.kind for pattern in patterns]]
    votes = np.array([pattern.votes for pattern in patterns], float).reshape(
        -1, len(LABELERS)
    )
    span_features = np.array([pattern.traits for pattern in patterns], float).reshape(
        -1, len(SPAN_FEATURES)
    )
    is_certain = np.array([pattern.certain for pattern in patterns], bool)
    counts = np.array([pattern["count"] for pattern in patterns], float)
    label_model = estimate_reliabilities(kinds, votes, is_certain, counts)

    # Augment each pattern by masking one vote at a time, so span features learn to compensate when a labeler abstains.
    vote_masks = np.vstack([np.ones(len(LABELERS)), 1 - np.eye(len(LABELERS))])
    features = np.vstack(
        [np.hstack([kinds, votes * mask, span_features]) for mask in vote_masks]
    )
    sample_weights = np.tile(counts * ~is_certain, len(vote_masks)) / len(vote_masks)
    targets = np.tile(label_model.posterior(kinds, votes), len(vote_masks))
    initial_weights = np.concatenate(
        [label_model.log_odds, np.zeros(len(SPAN_FEATURES))]
    )
    # Scale regularisation with corpus size; otherwise one very common kind would set the weights for all rare kinds.
    weights = fit_logistic(
        features,
        targets,
        sample_weights,
        initial_weights,
        penalty=1 + sample_weights.sum() / 20,
    )
    return SpanClassifier(
        dict(zip(LABELERS, label_model.reliabilities.tolist())), tuple(weights.tolist())
    )


def find_personal_data(
    documents: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Detect PII and return ``doc_id`` and ``spans`` for each input row.

    Each span has ``kind``, ``start``, ``end``, ``certain`` and ``probability``. Spans are sorted in ``PII_KINDS`` order
    and then by start, and spans of the same kind never overlap. A span added by the classifier needs at least one
    positive vote, and is dropped if it starts inside another span. Null or empty text has no spans. Text is never
    truncated, and duplicate rows each get a result. Other columns are ignored, and empty input returns no rows.

    If ``classifier`` is omitted, one is fitted on these documents. The votes are then materialized, without any text,
    and reused for both training and inference, so the text is scanned only once.
    """
    candidates_df = documents.select(
        "doc_id", label_candidate_spans(col("text")).alias("spans")
    )
    if classifier is None:
        candidates_df = materialize(candidates_df, "votes", "zstd")
        classifier = _fit_to_votes(candidates_df.select(inline("spans")))
    return _filter_pii_spans(candidates_df, classifier)


def mask_personal_data(
    documents: DataFrame, classifier: SpanClassifier, length_column: str | None = None
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and use the kind of the first. If ``length_column`` is given, it is updated with the
    length of each masked text. Rows with null text or no spans are unchanged. All other columns are preserved,
    regardless of their names.
    """
    text, spans = col("text"), col("spans")
    df = _filter_pii_spans(
        documents.select(
            "text", struct("*").alias("row"), label_candidate_spans(text).alias("spans")
        ),
        classifier,
    )
    df = df.withColumn("masked", when(size(spans) > 0, _mask_spans(text, spans)))
    replacements = {"text": col("masked"), length_column: length("masked")}
    original_cols = {name: col("row")[name] for name in documents.columns}
    updated_cols = {
        name: coalesce(replacements[name], value)
        for name, value in original_cols.items()
        if name in replacements
    }
    return df.select(
        [value.alias(name) for name, value in (original_cols | updated_cols).items()]
    )


def _filter_pii_spans(
    candidates_df: DataFrame, classifier: SpanClassifier
) -> DataFrame:
    """Filter each row's ``spans`` array, from :func:`label_candidate_spans`, to the spans classified as PII."""
    kind_names = lit([kind.name for kind in PII_KINDS])

    def drop_overlapping_added_spans(spans: Column) -> Column:
        prev_max_ends = exclusive_scan(spans["end"], lambda a, b: greatest(a, b))
        nullable_spans = zip_with(
            spans,
            prev_max_ends,
            lambda span, end: when(~span["added"] | (span["start"] >= end), span),
        )
        return F.filter(nullable_spans, isnotnull)

    def to_output_span(span: Column) -> Column:
        fields = {name: span[name] for name in ("kind", "start", "end")}
        return _to_struct(
            **fields, certain=~span["added"], probability=1 - span["doubt"]
        )

    # Spark resolves nested lambdas one level at a time and fails on deep nesting, so each step is its own projection.
    return (
        candidates_df.withColumn("spans", classifier.accept(col("spans")))
        .withColumn(
            "spans",
            sort_array(
                transform(
                    bind(col("spans"), drop_overlapping_added_spans), to_output_span
                )
            ),
        )
        .withColumn(
            "spans",
            transform(
                "spans", lambda span: span.withField("kind", kind_names[span["kind"]])
            ),
        )
    )


def label_candidate_spans(text: Column) -> Column:
    """Extract candidate spans and apply every labeler to them.

    Each span has ``kind`` (an index into ``PII_KINDS``), ``start``, ``end``, ``certain``, ``votes`` and ``traits``
    (the ``SPAN_FEATURES`` values).
    """
    is_certain = lit([kind.certain for kind in PII_KINDS])

    def validate_span(span: Column) -> Column:
        return span.withField(
            "passes",
            by_kind(span, lambda kind: kind.check and kind.check(span["value"])),
        )

    def label_span(span: Column) -> Column:
        return _to_struct(
            **{name: span[name] for name in ("kind", "start", "end")},
            certain=is_certain[span["kind"]],
            votes=array(
                *(
                    coalesce(2 * labeler(span).cast("int") - 1, lit(0))
                    for labeler in LABELERS.values()
                )
            ),
            traits=array(
                *(
                    span[field].rlike(pattern).cast("int")
                    for field, pattern in SPAN_FEATURES.values()
                )
            ),
        )

    spans = transform(
        flatten(transform(_find_matches(text), _locate_spans)), validate_span
    )
    candidates = F.filter(
        spans,
        lambda span: ~(is_certain[span["kind"]] & span["passes"].eqNullSafe(False)),
    )
    return transform(candidates, label_span)


def _find_matches(text: Column) -> Column:
    """For each kind with matches, return the matched ``values`` and the ``gaps`` before, between and after them."""

    def match_kind(kind_index: int) -> Column:
        pattern = PII_KINDS[kind_index].pattern
        return bind(
            regexp_extract_all(text, lit(pattern), 0),
            lambda values: when(
                size(values) > 0,
                _to_struct(
                    kind=lit(kind_index), values=values, gaps=split(text, pattern)
                ),
            ),
        )

    def get_hint(kind_index: int) -> str:
        return PII_KINDS[kind_index].hint

    by_hint = groupby(sorted(range(len(PII_KINDS)), key=get_hint), get_hint)
    matches = [
        when(text.rlike(hint), array(*map(match_kind, indices))).otherwise(array())
        for hint, indices in by_hint
    ]
    return F.filter(concat(*matches), isnotnull)


def _locate_spans(match: Column) -> Column:
    """Compute span offsets from cumulative lengths, since Spark returns regex matches without their positions."""
    values, gaps = match["values"], match["gaps"]

    def build_span(value: Column, index: Column, gap_offset: Column) -> Column:
        start = gap_offset + length(gaps[index])
        before = substring(gaps[index], -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS)
        after = substring(gaps[index + 1], 1, 2)
        return _to_struct(
            kind=match["kind"],
            start=start,
            end=start + length(value),
            value=value,
            before=before,
            after=after,
        )

    lengths = transform(
        values, lambda value, index: length(gaps[index]) + length(value)
    )
    return bind(
        exclusive_scan(lengths, lambda a, b: a + b),
        lambda gap_offsets: transform(
            values, lambda value, index: build_span(value, index, gap_offsets[index])
        ),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders.

    Each edit copies the text from the end of the preceding spans (``resume``) to its own start, then appends its mask.
    """

    def build_edits(ordered_spans: Column) -> Column:
        prev_max_ends = exclusive_scan(
            ordered_spans["end"], lambda a, b: greatest(a, b)
        )
        edits = zip_with(
            ordered_spans,
            prev_max_ends,
            lambda span, end: span.withField("resume", end),
        )
        return F.filter(edits, lambda edit: edit["start"] >= edit["resume"])

    def mask_block(block: Column) -> Column:
        # substring scans from the start of the string, so each block of edits operates on its own excerpt.
        block_start = block[0]["resume"]

        def apply_edit(excerpt: Column, edit: Column) -> Column:
            prefix = substring(
                excerpt,
                edit["resume"] - block_start + 1,
                edit["start"] - edit["resume"],
            )
            return concat(prefix, lit("<"), upper(edit["kind"]), lit(">"))

        excerpt = substring(
            text, block_start + 1, element_at(block, -1)["start"] - block_start
        )
        return bind(
            excerpt,
            lambda excerpt: array_join(
                transform(block, lambda edit: apply_edit(excerpt, edit)), ""
            ),
        )

    sorted_spans = sort_array(
        transform(
            spans,
            lambda span: _to_struct(
                start=span["start"], end=span["end"], kind=span["kind"]
            ),
        )
    )
    blocks = bind(bind(sorted_spans, build_edits), in_blocks)
    return concat(
        array_join(transform(blocks, mask_block), ""),
        substr(text, array_max(spans["end"]) + 1),
    )


def _to_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
