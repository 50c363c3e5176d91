"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. All filters share the same hash functions and are stored bit-sliced:
each slot holds one bit per filter, so the AND of an n-gram's slots is a bitmask of the languages that contain it.
Summing each bit over a text gives the hit count per language, which is then corrected for expected false positives.

Related languages share n-grams but use them at different frequencies. Each language therefore has one filter per
frequency level, and a frequent n-gram counts once for each level it reaches (following Talbot and Osborne, "Randomised
language modelling for statistical machine translation", 2007).
"""

import re
import sys
import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit, map_from_arrays

from starmart.llm.corpus import lottery
from starmart.llm.words import hash_ngrams
from starmart.llm.workers import (
    map_texts,
    sizes_to_offsets,
    ship_library,
    iter_text_chunks,
)
from starmart.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
NGRAM_LENGTHS = (3, 5)
# Minimum relative frequency of an n-gram within its language, per level. This caps each filter at 200,000 n-grams.
FREQUENCY_THRESHOLDS = (5e-6, 3e-5, 2e-4, 1e-3)
SLOT_BITS = 20
NUM_HASHES = 2

_SPACE = ord(" ")
_CHUNK_BYTES = 128 * 1024
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters for all trained languages, using 0.5 MB per language.

    Filter ``f = language * len(FREQUENCY_THRESHOLDS) + level`` is stored in bit ``f % 8`` of ``masks[f // 8]``.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        ngram_counts = np.zeros(len(texts))
        hits = np.zeros((len(texts), len(self.masks), 8))
        for text_indices, hashes in _iter_ngram_hashes(texts):
            ngram_counts += np.bincount(text_indices, minlength=len(texts))
            slots = _hash_to_slots(hashes)
            for byte_idx, masks in enumerate(self.masks):
                match_masks = np.bitwise_and.reduce(masks.take(slots))
                histogram = np.bincount(
                    text_indices * 256 + match_masks, minlength=len(texts) * 256
                )
                hits[:, byte_idx] += histogram.reshape(-1, 256) @ _BYTE_TO_BITS

        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        scorable = np.flatnonzero(ngram_counts)
        if self.languages:
            fp_rates = self.false_positive_rates
            hit_rates = (
                hits.reshape(len(texts), -1)[scorable, : len(fp_rates)]
                / ngram_counts[scorable, None]
            )
            corrected = ((hit_rates - fp_rates) / (1 - fp_rates)).reshape(
                len(scorable), len(self.languages), len(FREQUENCY_THRESHOLDS)
            )
            best = corrected.sum(axis=2).argmax(axis=1)
            predictions[scorable] = np.array(self.languages, object)[best]
            scores[scorable] = corrected[np.arange(len(scorable)), best, 0].clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
        )


def fit_filters(
    labelled: DataFrame, documents_per_language: int = 5000
) -> LanguageFilters:
    """Fit language filters on the ``text`` and ``lang`` columns, ignoring rows where either is null.

    A language with more than ``documents_per_language`` distinct texts is downsampled to roughly that many, without
    truncating any text. Duplicates count once, so they do not shrink the sample. Raises ``ValueError`` for more than
    ``MAX_LANGUAGES`` labels, which bounds the size of the filters broadcast to each executor.
    """
    ship_library(labelled.sparkSession)
    labelled = labelled.select(col("lang").cast("string"), "text").dropna()
    doc_counts = dict(
        labelled.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    bits_by_lang = {}
    if doc_counts:
        sample = labelled.filter(
            lottery("text") * _lookup_by_language(doc_counts) < documents_per_language
        ).distinct()
        partial_counts = sample.mapInArrow(
            _count_ngrams, "lang string, gram long, uses long"
        )
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses")),
            "ngrams",
        )
        totals = dict.fromkeys(doc_counts, 1) | dict(
            counts.groupBy("lang").agg(F.sum("uses")).collect()
        )
        frequent = counts.withColumn(
            "share", col("uses") / _lookup_by_language(totals)
        ).filter(col("share") >= FREQUENCY_THRESHOLDS[0])
        bits_by_lang = dict(
            frequent.groupBy("lang")
            .applyInArrow(_build_bloom_filters, "lang string, bits binary")
            .collect()
        )

    languages = tuple(sorted(bits_by_lang))
    filters = [
        bits
        for lang in languages
        for bits in np.frombuffer(bits_by_lang[lang], np.uint8).reshape(
            len(FREQUENCY_THRESHOLDS), -1
        )
    ]
    masks = np.zeros((-(-len(filters) // 8), 2**SLOT_BITS), np.uint8)
    for filter_idx, bits in enumerate(filters):
        masks[filter_idx // 8] |= np.unpackbits(bits) << (filter_idx % 8)
    fill_ratios = np.array(
        [np.bitwise_count(bits).sum() / 2**SLOT_BITS for bits in filters]
    )
    return LanguageFilters(languages, masks, fill_ratios**NUM_HASHES)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict the language of each row, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the fraction of the text's n-grams found in the predicted language. Null texts and texts without
    letters get ``und`` with score 0, as do all texts if no language was trained. Ties are broken by language name.
    Texts are never truncated, and duplicate rows each get a result. Composed and decomposed accents are equivalent.
    Other columns are ignored, and empty input returns no rows.
    """
    predictions = documents.select(
        "doc_id", _predict_language(documents.sparkSession, filters).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def keep_languages(
    documents: DataFrame,
    filters: LanguageFilters,
    wanted: Collection[str] | None = None,
    min_score: float = 0.05,
) -> DataFrame:
    """Filter to rows in a ``wanted`` language (default: any trained language) that score at least ``min_score``.

    Rows are returned unchanged. The default threshold only rejects texts with almost no overlap with any trained
    language, such as those in another script. Texts without letters are always dropped; if no language was trained,
    that is the only check applied.
    """
    if not filters.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    prediction = _predict_language(documents.sparkSession, filters)
    allowed = sorted(
        set(filters.languages if wanted is None else wanted) - {UNDETERMINED}
    )
    return documents.filter(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )


def _predict_language(spark: SparkSession, filters: LanguageFilters) -> Column:
    filters_bc = spark.sparkContext.broadcast(filters)
    return_type = "struct<lang_pred: string, score: double>"
    return map_texts(
        spark,
        lambda texts: filters_bc.value.identify(texts),
        col("text"),
        return_type,
        _CHUNK_BYTES,
    )


def _lookup_by_language(counts: dict[str, int]) -> Column:
    return map_from_arrays(
        lit(list(counts)), lit([float(count) for count in counts.values()])
    )[col("lang")]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        for lang in chunk["lang"].unique():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], lang))
            grams, counts = np.unique(
                np.concatenate([hashes for _, hashes in _iter_ngram_hashes(texts)]),
                return_counts=True,
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(grams)),
                    "gram": grams.view(np.int64),
                    "uses": counts,
                }
            )


def _build_bloom_filters(grams: pa.Table) -> pa.Table:
    slots = _hash_to_slots(grams["gram"].to_numpy().view(np.uint64))
    frequencies = grams["share"].to_numpy()
    bits = np.zeros((len(FREQUENCY_THRESHOLDS), 2**SLOT_BITS), bool)
    for level, threshold in enumerate(FREQUENCY_THRESHOLDS):
        bits[level, slots[:, frequencies >= threshold]] = True
    return pa.table({"lang": grams["lang"][:1], "bits": [np.packbits(bits).tobytes()]})


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to Bloom filter slots, with one row per hash function."""
    shifts = 64 - SLOT_BITS * np.arange(1, NUM_HASHES + 1)
    return (hashes.view(np.int64) >> shifts[:, None]) & (2**SLOT_BITS - 1)


def _iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash of every n-gram, in chunks.

    Texts are first normalized to lowercase words delimited by single spaces.
    """
    padded = [
        f" {_normalize_nfc(text.decode(errors='replace'))} "
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    offsets = sizes_to_offsets([len(text) for text in padded])
    chars = _normalize_code_points(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    keep_mask = chars != _SPACE
    keep_mask[1:] |= chars[:-1] != _SPACE
    keep_mask[offsets[:-1]] = True
    offsets = sizes_to_offsets(np.add.reduceat(keep_mask, offsets[:-1]))
    chars = chars[keep_mask]
    # Hashing uses far more memory than the text itself, so process very long texts in overlapping chunks.
    for start, length in product(range(0, len(chars), 2 * _CHUNK_BYTES), NGRAM_LENGTHS):
        stop = start + 2 * _CHUNK_BYTES + length - 1
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, stop))
        )
        hashes = hash_ngrams(chars[start:stop].astype(np.uint64), length)
        in_same_text = text_indices[: len(hashes)] == text_indices[length - 1 :]
        yield text_indices[: len(hashes)][in_same_text], hashes[in_same_text]


def _normalize_nfc(text: str) -> str:
    """Normalize text to Unicode NFC. Very long words are chunked because reordering combining marks is quadratic."""
    if unicodedata.is_normalized("NFC", text):
        return text
    return re.sub(
        r"\S{1,256}", lambda match: unicodedata.normalize("NFC", match[0]), text
    )


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters, keep their combining marks (e.g. Indic vowel signs) and replace everything else with spaces.

    The first code point must not be a combining mark.
    """
    chars = _lowercase_letter_table().take(code_points)
    mark_indices = np.flatnonzero(
        _combining_mark_table().take(code_points, mode="clip")
    )
    base_indices = np.maximum.accumulate(
        np.where(np.diff(mark_indices, prepend=-1) > 1, mark_indices - 1, 0)
    )
    letter_mark_indices = mark_indices[chars[base_indices] != _SPACE]
    chars[letter_mark_indices] = code_points[letter_mark_indices]
    return chars


@cache
def _combining_mark_table() -> np.ndarray:
    """Build a lookup table flagging combining marks in the first two Unicode planes, which hold all scripts' marks."""
    return np.array(
        [
            unicodedata.category(chr(code_point)).startswith("M")
            for code_point in range(0x20000)
        ]
    )


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Build a lookup table mapping letters to lowercase and all other code points to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    uppercase = np.flatnonzero(is_letter & np.strings.isupper(code_points.view("U1")))
    code_points[uppercase] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase
    ]
    return np.where(is_letter, code_points, _SPACE)
