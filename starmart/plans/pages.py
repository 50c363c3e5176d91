"""Assign account keys and gapless ids to transactions without a global sort.

Transactions are grouped into pages of up to 64 consecutive rows of a source bucket, represented as bitmasks. The
account lookup, which may be skewed, and the running count of facts in source order both run on the much smaller
page table. The transactions themselves are joined once, on a key shared by at most 64 rows. Large inputs are
bucketed by that join key, so the transaction side of the join needs no shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, expr, lit, zeroifnull

from starmart import settings
from starmart.operators.joins import broadcast_if_small, measure_bytes
from starmart.operators.ordered import WindowFrame, prepare_ordered_groups, running_sum
from starmart.plans.accounts import AccountDirectory
from starmart.plans.transactions import is_loadable, rejection_reason
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize, materialize_bucketed

PAGE_KEY = ["src_ord", "page"]
# Every task writes one file per hash bucket. Above this limit, the small files cost more than the shuffle they avoid.
MAX_HASH_BUCKETS = 256


def materialize_by_page(typed_df: DataFrame, estimated_rows: int) -> DataFrame:
    """Add a ``page`` column to the typed transactions and write them to scratch space for the functions below."""
    spark = typed_df.sparkSession
    paged_df = typed_df.withColumn("page", expr("txn_pos DIV 64"))
    # A task only sorts its bucket, which takes about half the memory of aggregating it.
    num_buckets = settings.estimate_task_count(spark, estimated_rows // 2)
    if (
        estimated_rows > settings.get_rows_per_task(spark)
        and num_buckets <= MAX_HASH_BUCKETS
    ):
        return materialize_bucketed(paged_df, "transactions", num_buckets, PAGE_KEY)
    return materialize(paged_df, "transactions", "zstd")


def classify_pages(typed_df: DataFrame, directory: AccountDirectory) -> DataFrame:
    """Build a ``members`` bitmask per page and rejection ``reason`` (null for facts), with the account's keys."""
    grouped = typed_df.groupBy(*PAGE_KEY, "account_id", "defect", "is_coded")
    pages_df = grouped.agg(expr("bit_or(shiftleft(1L, txn_pos % 64))").alias("members"))
    key_weights_df = typed_df.filter("txn_pos % 64 = 0").select(
        "account_id", lit(1).alias("weight")
    )
    resolved_df = directory.resolve(pages_df, PAGE_KEY, key_weights_df)
    return materialize(
        resolved_df.select(
            *PAGE_KEY, "members", "customer_id", "account_key", rejection_reason()
        ),
        "pages",
    )


def count_by_reason(pages_df: DataFrame) -> DataFrame:
    """Return the ``reason`` and transaction ``count`` of each classified page."""
    return pages_df.select("reason", bit_count("members").alias("count"))


def number_facts(typed_df: DataFrame, pages_df: DataFrame, id_col: str) -> DataFrame:
    """Return the facts in ``typed_df`` with their account's keys and sequential ids from 1 in source order."""
    valid_pages_df = pages_df.filter(col("reason").isNull()).drop("reason")
    ordered_pages, size_bytes = run_concurrently(
        typed_df.sparkSession,
        [
            lambda: prepare_ordered_groups(valid_pages_df, (), PAGE_KEY, stored=True),
            lambda: measure_bytes(valid_pages_df.withColumn("earlier_facts", lit(0))),
        ],
    )
    page_offsets_df = ordered_pages.running(
        earlier_facts=running_sum(bit_count("members"), WindowFrame.BEFORE)
    ).rows

    loadable_df = typed_df.filter(is_loadable())
    # Shifting a fact's bit to the most significant position discards the bits of later facts in the page.
    rank_in_page = expr("bit_count(shiftleft(members, 63 - txn_pos % 64))")
    facts_df = loadable_df.join(
        broadcast_if_small(page_offsets_df, size_bytes), PAGE_KEY
    )
    return facts_df.withColumn(id_col, zeroifnull("earlier_facts") + rank_in_page)
