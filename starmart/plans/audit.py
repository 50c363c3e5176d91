"""Load audit that reconciles every input row, reported as ``table_name``, ``outcome`` and ``row_count``."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from starmart.functions.scalars import sum_or_zero
from starmart.operators.reshape import build_summary_rows
from starmart.plans.customers import customer_key
from starmart.plans.transactions import REJECTION_REASONS
from starmart.schemas import (
    DIM_ACCOUNTS,
    DIM_CUSTOMERS,
    DIM_DATES,
    FACT_TRANSACTIONS,
    Table,
)
from starmart.sources.scratch import materialize
from starmart.sources.store import Draft

log = logging.getLogger(__name__)

AUDIT_TABLE = "load_audit"


def count_customer_outcomes(customers_df: DataFrame) -> DataFrame:
    """Count the customer documents that have no natural key, are duplicates, or are loaded."""
    key = col("key")
    key_counts_df = customers_df.groupBy(customer_key().alias("key")).count()
    row_specs = _build_audit_rows(
        DIM_CUSTOMERS,
        missing_identity=_sum_counts_where(key.isNull()),
        duplicate=_sum_counts_where(key.isNotNull()) - F.count(key),
        loaded=F.count(key),
    )
    return build_summary_rows(key_counts_df, row_specs)


def count_account_outcomes(accounts_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Count the loaded account documents and report the rest as having no owner."""
    is_loaded = col("kept")
    flags_df = accounts_df.select(lit(False).alias("kept")).union(
        loaded_df.select(lit(True))
    )
    row_specs = _build_audit_rows(
        DIM_ACCOUNTS,
        no_owner=count_if(~is_loaded) - count_if(is_loaded),
        loaded=count_if(is_loaded),
    )
    return build_summary_rows(flags_df, row_specs)


def count_date_outcomes(daily_counts_df: DataFrame) -> DataFrame:
    """Count loaded and invalid dates from the transaction ``count`` per ``transaction_date`` (a day or null)."""
    day = col("transaction_date")
    return build_summary_rows(
        daily_counts_df,
        _build_audit_rows(
            DIM_DATES, loaded=F.count(day), bad_date=_sum_counts_where(day.isNull())
        ),
    )


def count_fact_outcomes(reason_counts_df: DataFrame) -> DataFrame:
    """Sum partial transaction ``count`` values by rejection ``reason``; a null reason counts as loaded."""
    reason = col("reason")
    rejected_counts = {
        name: _sum_counts_where(reason == name) for name in REJECTION_REASONS
    }
    return build_summary_rows(
        reason_counts_df,
        _build_audit_rows(
            FACT_TRANSACTIONS,
            loaded=_sum_counts_where(reason.isNull()),
            **rejected_counts
        ),
    )


def record_outcomes(draft: Draft, outcomes_df: DataFrame) -> None:
    """Upsert the outcomes into the draft's audit table and log them. Outcomes for other tables are preserved."""
    if AUDIT_TABLE in draft.tables:
        outcomes_df = materialize(outcomes_df, "audit")
        outcomes_df = outcomes_df.unionByName(
            draft.read(AUDIT_TABLE).join(outcomes_df, "table_name", "left_anti")
        )
    for row in draft.replace(AUDIT_TABLE, outcomes_df).collect():
        log.info("%s: %s %d", *row)


def _sum_counts_where(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("count")))


def _build_audit_rows(table: Table, **counts: Column) -> list[dict[str, Column | str]]:
    return [
        {"table_name": table.name, "outcome": outcome, "row_count": count}
        for outcome, count in counts.items()
    ]
