"""Read a folder of delivered JSON files into the files table consumed by ``exports``.

Every file under the folder produces at least one row, except Hadoop hidden files (names starting with ``_`` or ``.``).
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    length,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    substr,
    when,
    zeroifnull,
)

from starmart import settings
from starmart.operators.ordered import WindowFrame, prepare_ordered_groups, running_sum
from starmart.schemas import COLLECTIONS
from starmart.sources.files import FileSystem
from starmart.sources.scratch import materialize

# Assumed ratio of uncompressed to compressed file size.
COMPRESSION_RATIO = 20

_COMPRESSION_SUFFIX_PATTERN = r"\.(?:gz|bz2)"
_JSON_FILE_PATTERN = rf"(?i:\.json)(?:{_COMPRESSION_SUFFIX_PATTERN})?$"
_JSONL_FILE_PATTERN = rf"(?i:\.jsonl|\.ndjson)(?:{_COMPRESSION_SUFFIX_PATTERN})?$"
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_POSITION_COLUMNS = ["path", "block", "line"]


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under ``folder`` into a files table for a single delivery, with file IDs ordered by path.

    A file's collection is the last collection name in its path relative to ``folder``, matched case-insensitively,
    e.g. ``bank.accounts.json`` or ``Transactions/part-7.jsonl.gz``. If none matches, the collection name is empty.
    A ``.json`` file contains one array, and a ``.jsonl`` or ``.ndjson`` file contains one object per line. Files with
    any other extension are treated as unreadable.

    Each JSON line and each document in a large array is treated as a separate file, so both can be split across tasks.
    """
    file_system = FileSystem(spark, folder)
    if not file_system.exists(folder):
        raise FileNotFoundError(folder)
    file_name = col("_metadata.file_name")
    file_size = col("_metadata.file_size")
    estimated_text_size = file_size * when(
        file_name.rlike(f"{_COMPRESSION_SUFFIX_PATTERN}$"), COMPRESSION_RATIO
    ).otherwise(1)
    is_json_array = file_name.rlike(_JSON_FILE_PATTERN)
    is_jsonl = file_name.rlike(_JSONL_FILE_PATTERN)
    is_large_array = is_json_array & (
        estimated_text_size > settings.get_whole_file_bytes(spark)
    )

    # Filters on file name and size are pushed down, so excluded files are never opened.
    def text(file_filter: Column, **options) -> DataFrame:
        return _with_source_position(
            spark.read.text(folder, recursiveFileLookup=True, **options).filter(
                file_filter
            ),
            "value",
            file_size,
        )

    listing_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    non_empty_file_count, large_array_count = listing_df.agg(
        count(file_name), count_if(is_large_array)
    ).first()
    lines_df = text(is_jsonl).filter(col("value").rlike(r"\S"))
    files_df = (
        text(is_json_array & ~is_large_array, wholetext=True)
        .select(*_POSITION_COLUMNS, col("value").alias("body"))
        .union(lines_df.select(*_POSITION_COLUMNS, _wrap_in_json_array(col("value"))))
        .union(
            _with_null_body(
                listing_df.filter(~is_json_array & ~is_jsonl).select(
                    "_metadata.file_path"
                )
            )
        )
    )
    if large_array_count:
        files_df = files_df.union(_split_arrays(text(is_large_array, lineSep="}")))
    if non_empty_file_count < len(listing_df._jdf.inputFiles()):
        files_df = files_df.union(
            _with_null_body(
                _find_empty_files(listing_df).filter(
                    ~col("path").rlike(_JSONL_FILE_PATTERN)
                )
            )
        )
    return files_df.withColumn(
        "path", substr("path", lit(len(file_system.url(folder)) + 2))
    ).select(
        struct(*_POSITION_COLUMNS).alias("file_id"),
        lit(1).cast("bigint").alias("export_id"),
        regexp_extract(lower("path"), f".*({'|'.join(COLLECTIONS)})", 1).alias(
            "collection_name"
        ),
        "body",
    )


def _split_arrays(fragments_df: DataFrame) -> DataFrame:
    """Split JSON arrays into one ``body`` per document, given text fragments delimited by closing braces.

    Tasks never need to hold more than one document at a time. Whether a brace ends a document depends on all preceding
    quotes and braces, which are tracked with running sums. Any separator other than a comma between objects produces
    an unreadable row, as does an unterminated array.
    """
    fragments_df = materialize(fragments_df, "pieces")
    # Only opening braces and unescaped quotes in each fragment affect document boundaries.
    structural_chars = regexp_replace("value", r'(?s)\\.|[^"{\\]++', "")
    quote_count = regexp_count("marks", lit('"'))
    chars_with_quote_prefix = concat(
        when(col("quotes_before") % 2 == 1, '"').otherwise(""), "marks"
    )
    opening_brace_count = length(
        regexp_replace(chars_with_quote_prefix, '"[^"]*+"?', "")
    )
    closes_object = (zeroifnull("quotes_before") + quote_count) % 2 == 0
    document_ids_df = (
        prepare_ordered_groups(
            fragments_df.select(*_POSITION_COLUMNS, structural_chars.alias("marks")),
            ["path"],
            ["block", "line"],
            stored=True,
        )
        .running(quotes_before=running_sum(quote_count, WindowFrame.BEFORE))
        .running(depth=running_sum(opening_brace_count - closes_object.cast("int")))
        .running(
            document=running_sum(
                (closes_object & (col("depth") == 0)).cast("int"), WindowFrame.BEFORE
            )
        )
        .rows.select(*_POSITION_COLUMNS, zeroifnull("document").alias("document"))
    )
    sorted_fragments = sort_array(collect_list(struct("block", "line", "value")))[
        "value"
    ]
    document_texts_df = (
        fragments_df.join(document_ids_df, _POSITION_COLUMNS)
        .groupBy("path", "document")
        .agg(array_join(sorted_fragments, "}").alias("text"))
    )

    is_first_document = col("document") == 0
    text = col("text")
    prefix_pattern = when(is_first_document, rf"^{_WHITESPACE_PATTERN}\[").otherwise(
        f"^{_WHITESPACE_PATTERN},"
    )
    array_end_pattern = when(
        is_first_document,
        rf"^{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}\]{_WHITESPACE_PATTERN}\z",
    ).otherwise(rf"^{_WHITESPACE_PATTERN}\]{_WHITESPACE_PATTERN}\z")
    wrapped_document = _wrap_in_json_array(
        concat(regexp_replace(text, prefix_pattern, lit("")), lit("}"))
    )
    body = when(regexp(text, array_end_pattern), "[]").when(
        regexp(text, prefix_pattern), wrapped_document
    )
    documents_df = document_texts_df.select(
        "path", lit(0).alias("block"), "document", body
    )

    # The reader drops a closing brace at the end of a file. This is only detectable from an uncompressed file's size.
    file_checks_df = fragments_df.groupBy("path").agg(
        max_by("value", struct("block", "line"))
        .rlike(
            rf"^{_WHITESPACE_PATTERN}\[?{_WHITESPACE_PATTERN}\]{_WHITESPACE_PATTERN}\z"
        )
        .alias("is_closed"),
        (F.sum(octet_length("value") + 1) > F.max("file_size")).alias("is_whole"),
    )
    truncated_files_df = file_checks_df.filter(
        ~col("is_closed")
        | ~(col("is_whole") | col("path").rlike(f"{_COMPRESSION_SUFFIX_PATTERN}$"))
    )
    return documents_df.union(_with_null_body(truncated_files_df.select("path")))


def _with_source_position(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each row's source position (``path``, ``block``, ``line``) along with ``columns``.

    A task reads its block sequentially, so the generated IDs increase with file position on every task attempt.
    """
    return df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        *columns,
    )


def _find_empty_files(listing_df: DataFrame) -> DataFrame:
    """Return the ``path`` of each zero-byte file. Spark lists these files but silently skips them when reading."""
    paths_df = listing_df.sparkSession.createDataFrame(
        pa.table({"path": pa.array(listing_df.inputFiles(), pa.string())})
    )
    normalized_paths_df = paths_df.select(
        regexp_replace("path", ":///", ":/").alias("path")
    )
    return normalized_paths_df.subtract(listing_df.select("_metadata.file_path"))


def _with_null_body(paths_df: DataFrame) -> DataFrame:
    return paths_df.select(
        "*", lit(0).alias("block"), lit(-1).alias("line"), lit(None).cast("string")
    )


def _wrap_in_json_array(document: Column) -> Column:
    return concat(lit("["), document, lit("]"))
