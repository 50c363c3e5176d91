"""Tests that warehouse builds and diffs minimize fact shuffles and writes while still matching facts exactly."""

import pytest
from pyspark.sql.functions import array_repeat, flatten

from starmart import settings
from starmart.maintenance.diff import compare_warehouses
from starmart.plans.warehouse import build_warehouse
from starmart.sources.store import Store
from starmart.sources.tables import Collections, DataFolder
from tests.compare import assert_same_table, run_reference_query, collect_sorted_rows
from tests.stages import collect_stage_metrics

FACT_COUNT = 20_000


def write_star_schema(
    spark, root, key_offset: int, account_values: str, account_key_expr: str
) -> Store:
    """Write two customers, ``account_values`` (key, business id, owner) and ``FACT_COUNT`` facts, with offset keys."""
    tables = {
        "dim_dates": "20200101 id_date, DATE '2020-01-01' full_date, 1 day, 1 month, 2020 year",
        "dim_symbol": f"{key_offset}L id_symbol, 'abc' name_symbol",
        "dim_type_transactions": f"{key_offset}L id_type_transaction, 'buy' name_type_transacion",
        "dim_customers": f"""id + {key_offset} id_customer, 'N' name_customer, 'u' || id username,
            'u' || id || '_N' customer_natural_key, date(NULL) birthdate, 'Gold' tier, array('x') benefits
            FROM range(2)""",
        "dim_accounts": f"""key + {key_offset}L id_account_unique, bigint(id) id_account, owner + {key_offset}L customer_id,
            1D limit_budget, array('p') products FROM VALUES {account_values} AS listed(key, id, owner)""",
        "fact_transactions": f"""id + {key_offset} id_transaction, 20200101 date_id, {key_offset}L customer_id,
            {account_key_expr} + {key_offset}L account_id, {key_offset}L type_transaction_id,
            IF(id % 3 = 0, NULL, {key_offset}L) symbol_id, double(id) amount, double(NULL) price, 1D total,
            'buy' transaction_code, TIMESTAMP_NTZ '2020-01-01 00:00:00' transaction_date FROM range({FACT_COUNT})""",
    }
    store = Store(spark, root)
    with store.update() as draft:
        for name, columns in tables.items():
            draft.replace(name, spark.sql(f"SELECT {columns}"))
    return store


@pytest.mark.parametrize(
    ("broadcast_bytes", "shift"), [("1000000", 1), ("86", 1), ("1000000", 2**40)]
)
def test_diff_does_not_write_unchanged_facts(
    spark, session_conf, tmp_path, broadcast_bytes, shift
):
    session_conf(settings.BROADCAST_BYTES, broadcast_bytes)
    # Facts reference either of account 7's two documents. Account 8 (five facts) is deleted; 9 (three) is inserted.
    old = write_star_schema(
        spark,
        tmp_path / "old",
        0,
        "(1,7,0), (2,7,0), (3,8,0)",
        "IF(id < 5, 3, IF(id < 50, 1, 2))",
    )
    new = write_star_schema(
        spark,
        tmp_path / "new",
        shift,
        "(1,7,0), (2,7,0), (3,9,0)",
        "IF(id < 3, 3, IF(id < 90, 1, 2))",
    )
    diff_store = Store(spark, tmp_path / "diff")
    rows = []
    stages = collect_stage_metrics(
        spark,
        lambda: rows.extend(
            collect_sorted_rows(
                compare_warehouses(old.snapshot(), new.snapshot(), diff_store)
            )
        ),
    )

    assert rows == [
        ("dim_accounts", "8", "deleted", 1, 0, 0),
        ("dim_accounts", "9", "inserted", 0, 1, 0),
        ("fact_transactions", "7", "updated", 0, 2, FACT_COUNT - 5),
        ("fact_transactions", "8", "deleted", 5, 0, 0),
        ("fact_transactions", "9", "inserted", 0, 3, 0),
    ]
    added_df = diff_store.read("fact_transactions_changes").filter("account_id = 7")
    assert collect_sorted_rows(
        added_df.select("customer_id", "symbol_id", "amount")
    ) == [("u0_N", "abc", 4.0), ("u0_N", None, 3.0)]
    assert 0 < sum(stage.written_rows for stage in stages) < FACT_COUNT / 10


def test_large_load_assigns_fact_ids_without_shuffling_facts(
    spark, session_conf, awkward_dir
):
    # Symbols and types fit under the broadcast threshold, as they do at any scale, but the pages do not.
    session_conf("spark.sql.autoBroadcastJoinThreshold", "1")
    session_conf(settings.BROADCAST_BYTES, "5000")
    session_conf("spark.starmart.taskRows", "1000")
    raw = DataFolder(spark, awkward_dir)
    store = Store(spark)
    buckets_df = raw.transactions.withColumn(
        "transactions", flatten(array_repeat("transactions", 100))
    )
    scaled = Collections(
        raw.customers,
        raw.accounts,
        spark.createDataFrame(buckets_df.toArrow(), buckets_df.schema),
    )
    stages = collect_stage_metrics(spark, lambda: build_warehouse(store, scaled))

    fact_count = 100 * len(run_reference_query("fact_transactions", awkward_dir))
    assert sorted(
        store.read("fact_transactions").toArrow()["id_transaction"].to_pylist()
    ) == list(range(1, fact_count + 1))
    assert 0 < max(stage.shuffled_rows for stage in stages) < fact_count / 2


def test_bucketed_transactions_match_reference_facts(
    spark, cluster_plans, session_conf, awkward_dir
):
    session_conf("spark.starmart.taskRows", "10")
    warehouse = build_warehouse(Store(spark), DataFolder(spark, awkward_dir))
    assert_same_table(
        warehouse.read("fact_transactions"),
        run_reference_query("fact_transactions", awkward_dir),
    )
    assert spark.catalog.listTables(pattern="starmart_*") == []
