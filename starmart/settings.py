"""Size thresholds for choosing physical execution strategies. They do not affect results."""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.starmart.broadcastBytes"
MIN_SLICE_ROWS = "spark.starmart.minSliceRows"
TASK_ROWS = "spark.starmart.taskRows"
WHOLE_FILE_BYTES = "spark.starmart.wholeFileBytes"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured table size a lookup may broadcast, or -1 if the session disables broadcasts."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which sorting a group in one task is cheaper than splitting it."""
    return int(spark.conf.get(MIN_SLICE_ROWS, "50000"))


def get_whole_file_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a JSON array parsed in one task. Parsing needs up to 20 times that in memory."""
    return int(spark.conf.get(WHOLE_FILE_BYTES, str(32 * 1024 * 1024)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle parallelism, which is also the useful number of splits for a hot key."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a task should hold in memory during an aggregation."""
    return int(spark.conf.get(TASK_ROWS, "1000000"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to utilize the cluster without exceeding :func:`get_rows_per_task`."""
    return max(
        spark.sparkContext.defaultParallelism, -(-row_count // get_rows_per_task(spark))
    )
