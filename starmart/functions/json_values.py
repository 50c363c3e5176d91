"""Strict JSON parsing and typed accessors for the parsed values.

Spark's parsers stop after the first complete value and ignore whatever follows it. To detect trailing
content, the text is wrapped in an array with its own hash appended as a sentinel: the sentinel is only
parsed as the second element if the text was exactly one value.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from starmart.functions.scalars import to_number

# Standard JSON, without the parser's length limits on numbers and strings. Spark builds variants recursively, so
# nesting depth stays capped to avoid a stack overflow. The 50,000-character limit on keys is not configurable.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
    "maxNestingDepth": "2000",
}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects, keeping the last value. Spark only exposes this as a session config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_value(text: Column) -> Column:
    """Parse ``text`` into a variant, or return null unless it is exactly one well-formed JSON value."""
    sentinel = xxhash64(text)
    parsed = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    return when(
        try_variant_get(parsed, "$[1]", "bigint") == sentinel,
        try_variant_get(parsed, "$[0]", "variant"),
    )


def parse_object_array(text: Column) -> Column:
    """Return one variant per object, or null unless ``text`` is exactly one well-formed JSON array of objects."""
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(",["), sentinel.cast("string"), lit("]]"))

    def extract_objects(parsed: Column) -> Column:
        is_fully_parsed = cast_variant(get(get(parsed, 1), 0), "bigint") == sentinel
        return when(is_fully_parsed & forall(get(parsed, 0), is_object), get(parsed, 0))

    # Transforming a one-element array binds the parsed value to a lambda variable, so the text is parsed only once.
    return transform(
        array(from_json(wrapped, "array<array<variant>>", JSON_OPTIONS)),
        extract_objects,
    )[0]


def cast_variant(value: Column, schema: str) -> Column:
    """Cast a variant to ``schema``; any part that cannot be cast becomes null."""
    return try_variant_get(value, "$", schema)


def is_object(value: Column) -> Column:
    return cast_variant(value, "struct<>").isNotNull()


def as_string(value: Column) -> Column:
    """Return the decoded JSON string, or null for any other type."""
    return _only(value, "string")


def as_integer(value: Column) -> Column:
    """Return a JSON integer that fits in 64 bits, or null for anything else, such as ``1.0`` or ``"1"``."""
    return _only(value, "bigint")


def as_boolean(value: Column) -> Column:
    """Return the JSON boolean, or null for any other type."""
    return _only(value, "boolean")


def as_number(value: Column) -> Column:
    """Return a JSON number or numeric string as a double, or null for anything else."""
    return to_number(cast_variant(value, "string"))


def json_type(value: Column) -> Column:
    """Return the name of a variant's JSON type."""
    spark_type = schema_of_variant(value)
    return (
        when(is_object(value), "object")
        .when(cast_variant(value, "array<struct<>>").isNotNull(), "array")
        .when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(is_variant_null(value), "null")
        .otherwise("number")
    )


def _only(value: Column, spark_type: str) -> Column:
    return when(
        schema_of_variant(value) == spark_type.upper(), cast_variant(value, spark_type)
    )
