"""Report the customer and account documents that a load rejects, with the reason for each."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from starmart.operators.cleaning import first_violation, normalize_dates
from starmart.operators.joins import lookup
from starmart.plans.customers import (
    CUSTOMER_KEY,
    explode_accounts,
    customer_key,
    build_provisional_key_map,
)
from starmart.sources.tables import RawData

# JSON values treated as a missing birthdate rather than an invalid one: empty text, null, false, zero, "", [] and {}.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_EMPTY_VALUE_PATTERN = rf'^(?:{_WHITESPACE_PATTERN}(?:null|false|-?0(?:\.0+)?(?:[eE][+-]?\d+)?|""|\[{_WHITESPACE_PATTERN}\]|\{{{_WHITESPACE_PATTERN}\}}){_WHITESPACE_PATTERN})?\z'


def rejected_documents(raw: RawData) -> DataFrame:
    """Return skipped documents with their first rejection reason, plus loaded customers with unparseable birthdates.

    For a duplicate, ``kept_src_ord`` identifies the document that was loaded instead.
    """
    first_occurrences = build_provisional_key_map(raw.customers).withColumnRenamed(
        "customer_id", "first"
    )
    keyed_customers = raw.customers.select(
        "src_ord",
        "username",
        "name",
        "birthdate_json",
        customer_key().alias(CUSTOMER_KEY),
    )
    parsed_customers = normalize_dates(
        lookup(
            keyed_customers,
            first_occurrences,
            [CUSTOMER_KEY],
            "left",
            spread_by=["src_ord"],
        ),
        "birthdate_json",
        "born",
    )
    violation_rules = {
        "missing_identity": col(CUSTOMER_KEY).isNull(),
        "duplicate": col("first") != col("src_ord"),
        "bad_birthdate": col("born").isNull()
        & ~col("birthdate_json").rlike(_EMPTY_VALUE_PATTERN),
    }
    flagged_customers = parsed_customers.withColumns(
        {
            "collection_name": lit("customers"),
            "reason": first_violation(violation_rules),
            "kept_src_ord": when(violation_rules["duplicate"], col("first")),
        }
    )

    owned_account_ids = explode_accounts(raw.customers).select("account_id").distinct()
    orphan_accounts = lookup(
        raw.accounts.select("src_ord", "account_id"),
        owned_account_ids,
        ["account_id"],
        "anti",
        spread_by=["src_ord"],
    )
    rejected_accounts = orphan_accounts.withColumns(
        {"collection_name": lit("accounts"), "reason": lit("no_owner")}
    )

    violations = flagged_customers.dropna(subset="reason").unionByName(
        rejected_accounts, allowMissingColumns=True
    )
    is_skipped = (col("reason") != "bad_birthdate").alias("skipped")
    raw_columns = "username", "name", "birthdate_json", "account_id"
    return violations.select(
        "collection_name", "src_ord", "reason", is_skipped, *raw_columns, "kept_src_ord"
    )
