"""Parse delivered JSON files and validate deliveries before loading.

A files table has the columns ``file_id`` (sort key), ``export_id`` (delivery id), ``collection_name``
and ``body``. A body is readable only if it is exactly one well-formed JSON array of objects, so a truncated
file is reported as unreadable instead of being partially loaded.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    forall,
    from_json,
    inline,
    least,
    lit,
    map_keys,
    posexplode,
    posexplode_outer,
    struct,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
    zeroifnull,
)

from starmart.functions.json_values import (
    JSON_OPTIONS,
    allow_duplicate_json_keys,
    as_boolean,
    as_integer,
    as_string,
    json_type,
    parse_object_array,
    cast_variant,
)
from starmart.functions.scalars import sum_or_zero
from starmart.operators.joins import lookup
from starmart.schemas import COLLECTIONS
from starmart.sources.scratch import materialize
from starmart.sources.tables import Collections, ensure_parallelism

# Up to this many rejected deliveries are excluded with a filter, which avoids an anti join on every later pass.
MAX_LISTED_REFUSALS = 256

# Document schemas. Leaf fields are variants, so a type mismatch yields null instead of an error and a
# missing field can be distinguished from an explicit null.
CUSTOMER_SCHEMA = (
    "struct<username variant, name variant, birthdate variant, accounts array<variant>,"
    " tier_and_details map<string, struct<tier variant, active variant, benefits array<variant>>>>"
)
ACCOUNT_SCHEMA = "struct<account_id variant, limit variant, products array<variant>>"
BUCKET_SCHEMA = (
    "struct<account_id variant, transaction_count variant, transactions array<struct<date variant,"
    " amount string, price string, total string, transaction_code variant, symbol variant, quantity string>>>"
)


@dataclass(frozen=True)
class ParsedFiles:
    """Parsed files: one row per document, plus one row for each file with no documents."""

    rows: DataFrame

    @property
    def files(self) -> DataFrame:
        """One row per file, matching the output of :func:`count_documents`."""
        file_rows = self.rows.filter(zeroifnull("doc_pos") == 0)
        return file_rows.select(
            "file_id", "export_id", "collection_name", "document_count"
        )

    @property
    def unreadable_files(self) -> DataFrame:
        return self.files.filter(
            _is_known_collection() & col("document_count").isNull()
        ).drop("document_count")

    @property
    def ignored_files(self) -> DataFrame:
        """Files that do not belong to any of the three known collections."""
        return self.files.filter(~_is_known_collection()).drop("document_count")

    def collection(self, name: str) -> DataFrame:
        """Return a collection in its raw table layout, with ``src_ord`` as a struct of ``file_id`` and ``doc_pos``."""
        documents = self.rows.filter(
            (col("collection_name") == name) & col("doc_pos").isNotNull()
        )
        return documents.select(
            struct("file_id", "doc_pos").alias("src_ord"), f"{name}.*"
        )

    def collections(self) -> Collections:
        return Collections(*map(self.collection, COLLECTIONS))

    def accepted(self) -> Collections:
        """Return the three collections from all deliveries that :func:`input_guard` accepts."""
        rows = self.rows.dropna(subset="export_id")
        rejected = (
            export_status(ParsedFiles(rows).files)
            .filter(col("status") != "ready")
            .select("export_id")
        )
        rejected_ids = [
            export_id
            for (export_id,) in rejected.limit(MAX_LISTED_REFUSALS + 1).collect()
        ]
        if len(rejected_ids) <= MAX_LISTED_REFUSALS:
            return ParsedFiles(
                rows.filter(~col("export_id").isin(rejected_ids))
            ).collections()
        rejected = materialize(rejected, "refused")
        return ParsedFiles(
            lookup(
                rows, rejected, ["export_id"], "anti", spread_by=["file_id", "doc_pos"]
            )
        ).collections()


def scan_files(files: DataFrame) -> ParsedFiles:
    """Parse each file of a known collection once with its declared schema, and materialize to scratch space."""
    allow_duplicate_json_keys(files.sparkSession)
    collection = col("collection_name")
    parsed = files.select(
        "file_id",
        "export_id",
        "collection_name",
        when(_is_known_collection(), parse_object_array(col("body"))).alias("document"),
        when(collection == "customers", _extract_tier_keys(col("body"))).alias(
            "tier_keys"
        ),
    )
    documents = parsed.select(
        "file_id",
        "export_id",
        "collection_name",
        array_size("document").alias("document_count"),
        arrays_zip("document", coalesce("tier_keys", array()).alias("tier_keys")).alias(
            "documents"
        ),
    )
    entries = documents.select(
        "*", posexplode_outer("documents").alias("doc_pos", "entry")
    ).drop("documents")

    schemas = dict(zip(COLLECTIONS, (CUSTOMER_SCHEMA, ACCOUNT_SCHEMA, BUCKET_SCHEMA)))
    structured = ensure_parallelism(entries, "file_id", "doc_pos").withColumns(
        {
            name: when(
                collection == name, cast_variant(col("entry.document"), schemas[name])
            )
            for name in COLLECTIONS
        }
    )
    typed = structured.withColumns(
        {
            "customers": _parse_customer(col("customers"), col("entry.tier_keys")),
            "accounts": _parse_account(col("accounts")),
            "transactions": _parse_bucket(col("transactions")),
        }
    )
    return ParsedFiles(materialize(typed.drop("entry"), "documents"))


def count_documents(files: DataFrame) -> DataFrame:
    """Return each file's ``document_count``, which is null if the file is unreadable."""
    allow_duplicate_json_keys(files.sparkSession)
    count = array_size(parse_object_array(col("body")))
    return files.select(
        "file_id", "export_id", "collection_name", count.alias("document_count")
    )


def export_status(file_counts: DataFrame) -> DataFrame:
    """Return each delivery's counts and status: ``broken``, ``ready`` or still ``waiting`` for a collection.

    This is a plain aggregation, so it also works on a streaming DataFrame.
    """
    document_totals = {
        f"{name.removesuffix('s')}_documents": _sum_document_counts(name)
        for name in COLLECTIONS
    }
    known_files = file_counts.filter(_is_known_collection())
    counts = known_files.groupBy("export_id").agg(
        F.count("*").alias("file_count"),
        count_if(col("document_count").isNull()).alias("unreadable_files"),
        *[total.alias(name) for name, total in document_totals.items()],
    )
    status = when(col("unreadable_files") > 0, "broken").when(
        least(*document_totals) > 0, "ready"
    )
    return counts.withColumn("status", status.otherwise("waiting"))


def input_guard(file_counts: DataFrame) -> DataFrame:
    """Validate deliveries, returning one row per delivery and collection.

    A delivery is ``accepted`` if all three collections have rows and no unreadable files. Files of unknown
    collections are not counted, so a delivery containing only such files is reported as rejected.
    """

    def summarize_collection(name: str) -> Column:
        in_collection = col("collection_name") == name
        return struct(
            lit(name).alias("collection_name"),
            count_if(in_collection).alias("file_count"),
            count_if(in_collection & col("document_count").isNull()).alias(
                "unreadable_files"
            ),
            _sum_document_counts(name).alias("document_count"),
            (_sum_document_counts(name) > 0).alias("has_rows"),
        )

    deliveries = file_counts.groupBy("export_id").agg(
        array(*map(summarize_collection, COLLECTIONS)).alias("lines")
    )
    is_accepted = forall(
        "lines",
        lambda summary: summary["has_rows"] & (summary["unreadable_files"] == 0),
    )
    return deliveries.select(
        "export_id", inline("lines"), is_accepted.alias("accepted")
    )


def profile_fields(files: DataFrame) -> DataFrame:
    """Count the occurrences of each top-level field and nested transaction field by JSON type."""
    allow_duplicate_json_keys(files.sparkSession)
    map_type = "map<string, variant>"
    document = col("document")
    nested = coalesce(
        try_variant_get(document, "$.transactions", f"array<{map_type}>"), array()
    )
    objects = files.select(
        "collection_name", explode(parse_object_array(col("body"))).alias("document")
    ).select(
        "collection_name",
        posexplode(array_prepend(nested, cast_variant(document, map_type))).alias(
            "place", "members"
        ),
    )
    field = concat(when(col("place") > 0, "transactions.").otherwise(""), "key")
    return (
        objects.select("collection_name", "place", explode("members"))
        .groupBy(
            "collection_name",
            field.alias("field"),
            json_type(col("value")).alias("json_type"),
        )
        .agg(F.count("*").alias("occurrences"))
    )


def _is_known_collection() -> Column:
    return col("collection_name").isin(*COLLECTIONS)


def _sum_document_counts(collection: str) -> Column:
    return sum_or_zero(
        when(col("collection_name") == collection, col("document_count"))
    )


def _extract_tier_keys(body: Column) -> Column:
    """Extract each customer's tier keys in source order, which determines the tier. A variant would sort them."""
    documents = from_json(
        body, "array<struct<tier_and_details map<string, variant>>>", JSON_OPTIONS
    )
    return transform(
        documents["tier_and_details"], lambda entries: array_distinct(map_keys(entries))
    )


def _parse_customer(document: Column, tier_keys: Column) -> Column:
    details = document["tier_and_details"]

    def parse_tier_entry(key: Column) -> Column:
        raw_entry = try_element_at(details, key)
        return struct(
            key.alias("entry_key"),
            as_string(raw_entry["tier"]).alias("tier"),
            as_boolean(raw_entry["active"]).alias("active"),
            transform(raw_entry["benefits"], as_string).alias("benefits"),
        )

    return struct(
        as_string(document["username"]).alias("username"),
        as_string(document["name"]).alias("name"),
        to_json(document["birthdate"]).alias("birthdate_json"),
        transform(document["accounts"], as_integer).alias("accounts"),
        when(details.isNotNull(), transform(tier_keys, parse_tier_entry)).alias(
            "tier_and_details"
        ),
    )


def _parse_account(document: Column) -> Column:
    return struct(
        as_integer(document["account_id"]).alias("account_id"),
        to_json(document["limit"]).alias("limit_json"),
        transform(document["products"], as_string).alias("products"),
    )


def _parse_bucket(document: Column) -> Column:
    def parse_transaction(element: Column) -> Column:
        return struct(
            to_json(element["date"]).alias("date_json"),
            *[
                element[measure].alias(measure)
                for measure in ("amount", "price", "total")
            ],
            as_string(element["transaction_code"]).alias("transaction_code"),
            as_string(element["symbol"]).alias("symbol"),
            element["quantity"].alias("quantity"),
        )

    return struct(
        as_integer(document["account_id"]).alias("account_id"),
        as_integer(document["transaction_count"]).alias("transaction_count"),
        transform(document["transactions"], parse_transaction).alias("transactions"),
    )
