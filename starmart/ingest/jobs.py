"""Ingestion jobs for the ``export_files`` table, which holds one delivered JSON file per row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from starmart.functions.scalars import array_size_or_zero, to_number
from starmart.ingest.etl import run_etl
from starmart.operators.cleaning import flatten, normalize_dates
from starmart.operators.reshape import CELL_SCHEMA, unpivot_tables, union_all
from starmart.plans.accounts import limit_budget
from starmart.plans.customers import with_attributes
from starmart.plans.warehouse import return_empty_on_abort, read_star_tables
from starmart.session import run_concurrently
from starmart.sources import exports
from starmart.sources.store import Store
from starmart.sources.tables import DataFolder, ensure_parallelism


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file is readable and how many documents it contains."""
    counts_df = exports.count_documents(_files(spark, data_dir))
    return counts_df.withColumn("readable", col("document_count").isNotNull())


def json_scan_customers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Parse the customer files into typed rows; record unreadable files in a table at ``location``."""
    return with_attributes(
        _scan_collection(spark, data_dir, "customers", location)
    ).select(
        "src_ord.*",
        "username",
        "name",
        "birthdate",
        to_json("accounts").alias("accounts"),
        array_size_or_zero("tier_and_details").alias("tier_entries"),
        "tier",
        to_json("benefits").alias("benefits"),
    )


def json_scan_accounts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Parse the account files into typed rows; record unreadable files in a table at ``location``."""
    return _scan_collection(spark, data_dir, "accounts", location).select(
        "src_ord.*",
        "account_id",
        limit_budget().alias("limit_budget"),
        to_json("products").alias("products"),
    )


def json_scan_transactions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Parse the transaction files into one typed row per transaction; record unreadable files at ``location``."""
    buckets_df = _scan_collection(spark, data_dir, "transactions", location)
    transactions_df = flatten(
        buckets_df,
        "transactions",
        "txn_pos",
        ["src_ord", "account_id", "transaction_count"],
    )
    return normalize_dates(transactions_df, "date_json", "transaction_date").select(
        "src_ord.*",
        "txn_pos",
        "account_id",
        "transaction_count",
        "transaction_date",
        *[
            to_number(col(measure)).alias(measure)
            for measure in ("amount", "price", "total", "quantity")
        ],
        "transaction_code",
        "symbol",
    )


def input_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each delivery has all three collections, readable and non-empty, without writing anything."""
    return exports.input_guard(exports.count_documents(_files(spark, data_dir)))


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields and JSON types found in the files to detect schema drift before a load."""
    return exports.profile_fields(_files(spark, data_dir))


@return_empty_on_abort(f"report string, {CELL_SCHEMA}")
def etl_run(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load all complete deliveries into the warehouse; return the reports and table row counts in long format."""
    warehouse, reports = run_etl(
        DataFolder(spark, data_dir).read("export_files"), Store(spark, location)
    )
    reports.raise_failures()

    def count_table_rows() -> DataFrame:
        counts = {
            name: df.selectExpr("count(*) AS row_count")
            for name, df in read_star_tables(warehouse).items()
        }
        return unpivot_tables(counts, "report", at_most=len(counts))

    return union_all(run_concurrently(spark, [reports.cells, count_table_rows]))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        DataFolder(spark, data_dir).read("export_files"), "file_id"
    )


def _scan_collection(
    spark: SparkSession, data_dir: str, collection: str, location: str | None
) -> DataFrame:
    files_df = DataFolder(spark, data_dir).read("export_files")
    scan = exports.scan_files(files_df.filter(col("collection_name") == collection))
    Store(spark, location).replace(f"unreadable_{collection}", scan.unreadable_files)
    return scan.collection(collection)
