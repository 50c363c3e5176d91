"""Test that the partition count scales with the rows generated by carrying holdings forward across quarters."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from starmart import settings
from starmart.analytics.statements import account_statements
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_statement_rows_per_task_are_bounded(spark, session_conf, broadcast_bytes):
    session_conf(settings.BROADCAST_BYTES, broadcast_bytes)
    session_conf("spark.starmart.taskRows", "500")
    trades_df = spark.range(600).selectExpr(
        "id AS src_ord",
        "0 AS txn_pos",
        "id DIV 2 AS account_id",
        "IF(id % 2 = 0, 'up', 'down') AS symbol",
        "IF(id % 2 = 0, 'buy', 'sell') AS transaction_code",
        "TIMESTAMP_NTZ '2016-02-01 00:00:00' AS transaction_date",
        "2D AS amount",
        "3D + id % 2 AS price",
    )
    statements = (
        account_statements(trades_df, date(2025, 12, 31))
        .withColumn("task", spark_partition_id())
        .toArrow()
    )

    first_quarter, *later_quarters = (
        date(year, month, 1) for year in range(2016, 2026) for month in (1, 4, 7, 10)
    )
    expected_rows = [
        (first_quarter, 2, 6.0, 8.0, 6.0, 8.0),
        *((quarter, 0, 0.0, 0.0, 6.0, 8.0) for quarter in later_quarters),
    ]
    assert_same_rows(
        collect_sorted_rows(statements.drop("task")),
        [(account_id, *row) for account_id in range(300) for row in expected_rows],
    )
    assert max(statements["task"].value_counts().field("counts").to_pylist()) <= 1000
