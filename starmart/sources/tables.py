"""Access the raw collections as DataFrames or from a directory of Parquet tables."""

from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from starmart.schemas import RAW_TABLE_SCHEMAS
from starmart.sources.files import FileSystem


class Collections(NamedTuple):
    """The three input DataFrames of a load, following the raw table schemas.

    ``src_ord`` may be of any orderable type, as long as it is unique and preserves source order.
    """

    customers: DataFrame
    accounts: DataFrame
    transactions: DataFrame


class DataFolder:
    """A directory with one ``<table>.parquet`` file or subdirectory per raw table.

    Tables are loaded lazily, so only those that a job reads need to exist.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def customers(self) -> DataFrame:
        return self.read("customer_docs")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.read("account_docs")

    @cached_property
    def transactions(self) -> DataFrame:
        return self.read("transaction_docs")

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema. Raises ``FileNotFoundError`` if it does not exist."""
        path = f"{self.path}/{table}.parquet"
        try:
            return self.spark.read.schema(RAW_TABLE_SCHEMAS[table]).parquet(path)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise FileNotFoundError(path) from error
            raise

    def stream(self, table: str, max_bytes_per_batch: int = 64 * 1024**3) -> DataFrame:
        """Read a table as a stream of its existing and newly added files."""
        reader = self.spark.readStream.schema(RAW_TABLE_SCHEMAS[table]).option(
            "maxBytesPerTrigger", max_bytes_per_batch
        )
        # Load files regardless of age. Use a glob because, unlike a plain path, it can also match a single file.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{self.path}/{{{table}.parquet}}"
        )


RawData = Collections | DataFolder


def ensure_parallelism(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition input that is expensive to parse if its files yield too few splits to use the whole cluster.

    Large inputs already have enough splits and are returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if not 0 < len(files) <= parallelism // 2:
        return df
    num_splits = sum(
        FileSystem(spark, path).max_splits(path) for path in map(unquote, files)
    )
    return (
        df.repartition(parallelism, *partition_cols)
        if num_splits <= parallelism // 2
        else df
    )
