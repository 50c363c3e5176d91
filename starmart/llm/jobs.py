"""Jobs that apply each operator to a directory of Parquet tables, called with ``(spark, data_dir)``.

The directory holds ``documents``, ``benchmark``, ``labels``, ``embeddings`` and ``pages``, each as ``<name>.parquet``;
a job requires only the tables it reads. Jobs return counts and digests that are cheap to store and compare across
runs. To get the cleaned texts, spans or token ids, call the operators directly or use the functions in ``stages``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from starmart.llm import (
    decontamination,
    language,
    neighbours,
    packing,
    pii,
    quality,
    simhash,
    substrings,
    urls,
)
from starmart.llm.corpus import read_table
from starmart.llm.pii_labelers import PII_KINDS
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.tokens import count_token_ids, broadcast_tokenizer
from starmart.llm.workers import null_to_empty
from starmart.sources.scratch import new_scratch_path

URL_RULES = (
    urls.Rule("allow", "com"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. One third is ``held_out`` from training to measure accuracy."""
    documents_df = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions_df = language.identify_languages(
        documents_df, language.fit_filters(documents_df.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Count the words in each document that match benchmark passages, with a digest of the matching item ids."""
    index = decontamination.PositionalIndex.build(
        read_table(spark, data_dir, "documents")
    )
    hits_df = index.contamination(
        read_table(spark, data_dir, "benchmark"),
        decontamination.SearchConfig(window_words, slop),
    )
    return hits_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest of those marked ``certain``."""
    pii_df = pii.find_personal_data(read_table(spark, data_dir, "documents"))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii_df.select(
        "doc_id",
        *(count_spans(kind.name) for kind in PII_KINDS if kind.certain),
        sha2(format_spans(F.filter("spans", lambda span: span.certain)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's probability of being labelled good. A fifth of labels are ``held_out`` from training."""
    stats_df = quality.document_statistics(read_table(spark, data_dir, "documents"))
    held_out = _in_fold(0, of=5)
    scored_df = quality.fit_quality(
        stats_df, read_table(spark, data_dir, "labels").filter(~held_out)
    ).score(stats_df)
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is divisible by ``query_every``."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    index = neighbours.NeighbourIndex.build(embeddings_df, k)
    return index.search(embeddings_df.filter(col("vec_id") % query_every == 0), k)


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[urls.Rule] = URL_RULES
) -> DataFrame:
    """Allow or block each page by rule, falling back to a tree model trained on weak labels from the same pages."""
    pages_df = read_table(spark, data_dir, "pages")
    return urls.filter_urls(
        pages_df, rules, urls.fit_url_model(urls.weak_labels(pages_df, rules))
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words, radius
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window_words: int = 20
) -> DataFrame:
    """Count each document's words that duplicate an earlier passage, and hash the whitespace-normalized remainder."""
    deduplicated_df = substrings.deduplicate_substrings(
        read_table(spark, data_dir, "documents"), window_words
    )
    normalized_text = trim(
        regexp_replace(null_to_empty("text"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_file_listing(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    tokenizer: str = "word_bpe_49k.json",
    end_id: int = 2,
) -> DataFrame:
    """Write binary token files, then read them back to list each document's offset, token count and checksum."""
    location = location or new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        location,
        broadcast_tokenizer(spark, tokenizer),
        end_id,
    )
    df = read_token_files(spark, location)
    return df.select(
        "doc_id",
        "start",
        count_token_ids("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    end_id: int = 0,
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    df = packing.pack_examples(
        read_table(spark, data_dir, "documents"),
        broadcast_tokenizer(spark, tokenizer),
        end_id,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a document is in ``fold``, based on the CRC-32 of its id as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
