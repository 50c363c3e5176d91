"""Pipeline stages that wrap operators in the common signature ``(spark, documents, data_dir)``.

Stages that filter or transform documents preserve all input columns, regardless of their names.
Every stage processes texts without truncation, accepts nulls in any column, and returns no rows for empty input.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from starmart.llm import decontamination, language, packing, pii, simhash
from starmart.llm.corpus import read_table
from starmart.llm.tokens import broadcast_tokenizer
from starmart.sources.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Fit language filters on the ``lang`` column, then drop texts that have no letters or match no known language.

    Null and empty texts are dropped. Unlabeled and duplicate rows are evaluated like any other row.
    """
    return language.keep_languages(documents, language.fit_filters(documents))


def drop_near_duplicates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents using SimHash with 3-word shingles and a maximum Hamming distance of 2.

    Each group keeps its smallest id, nulls last. Identical rows collapse to one. Texts without words share a group.
    """
    return simhash.drop_near_duplicates(documents, shingle_words=3, radius=2)


def drop_contaminated(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with an item in the ``benchmark`` table, or contain a shorter item.

    Each row is checked independently, even if its id is null or duplicated. Texts without words are kept.
    """
    return decontamination.drop_contaminated(
        documents, read_table(spark, data_dir, "benchmark")
    )


def mask_personal_data(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and adjust the ``n_chars`` column by the change in length.

    All rows are kept, including duplicates. Rows with null, empty or PII-free text are unchanged.
    """
    return pii.mask_personal_data(
        documents, pii.fit_span_classifier(documents), length_column="n_chars"
    )


def pack_sequences(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each chunk's position, token ``ids`` and checksum.

    A null or empty text encodes to just the EOS token. Duplicate rows are packed separately, and ties between chunks
    are broken by ascending id.
    """
    packed_df = packing.pack_examples(
        documents, broadcast_tokenizer(spark, "byte_bpe_50k.json"), end_id=0
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the named stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    documents = read_table(spark, data_dir, "documents")
    for name, stage in stages:
        documents = materialize(stage(spark, documents, data_dir), name, "zstd")
    return documents
