"""Tests for warehouse maintenance under failures, replays and late-arriving data."""

import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, dayofmonth, when

from starmart.maintenance import jobs
from starmart.maintenance.append import append_messages
from starmart.maintenance.customers import restate_ownership, upsert_customers
from starmart.maintenance.diff import compare_warehouses
from starmart.plans import warehouse
from starmart.sources.files import FileSystem
from starmart.sources.store import Store
from starmart.sources.tables import DataFolder
from tests.compare import assert_same_table, run_reference_query, collect_sorted_rows
from tests.samples import make_dirty_tables, bucket, update, write_tables


@pytest.fixture(scope="module")
def original(spark, awkward_dir, tmp_path_factory) -> Store:
    store = Store(spark, tmp_path_factory.mktemp("original"))
    warehouse.build_warehouse(store, DataFolder(spark, awkward_dir))
    return store


@pytest.fixture
def store(spark, original, tmp_path) -> Store:
    return Store(spark, shutil.copytree(original.root, tmp_path / "warehouse"))


def collect_star_rows(store: Store) -> dict[str, list[tuple]]:
    return {
        name: collect_sorted_rows(df)
        for name, df in warehouse.read_star_tables(store.snapshot()).items()
    }


def run_with_publish_failure(job) -> None:
    def fail_write(*_):
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystem, "create_text", fail_write)
        job()


def test_append_is_exactly_once_and_preserves_existing_rows(spark, awkward_dir, store):
    before = collect_star_rows(store)
    feed_df = DataFolder(spark, awkward_dir).read("trade_feed")
    run_with_publish_failure(lambda: append_messages(store, feed_df))
    assert collect_star_rows(store) == before

    overlapping_df = feed_df.filter(col("message_id").between(100, 400))
    assert sum(append_messages(store, overlapping_df).values()) == 100
    appended_df = jobs.incremental_fact_append(
        spark, awkward_dir, store.root, batches=2
    )
    assert_same_table(
        appended_df.drop("id_transaction"),
        run_reference_query("appended_facts", awkward_dir),
    )
    assert append_messages(store, feed_df) == {}

    after = collect_star_rows(store)
    assert all(
        set(map(repr, before[table])) <= set(map(repr, after[table]))
        for table in before
    )
    expected_count = len(before["fact_transactions"]) + appended_df.count()
    assert sorted(fact[0] for fact in after["fact_transactions"]) == list(
        range(1, expected_count + 1)
    )
    assert (len(before["dim_symbol"]) + 1, "fresh") in after["dim_symbol"]
    warehouse.verify_constraints(warehouse.read_star_tables(store.snapshot()))


def test_upsert_ignores_stale_customer_versions(spark, awkward_dir, store):
    updates_df = DataFolder(spark, awkward_dir).read("customer_updates")
    upsert_customers(store, updates_df)
    merged_rows = collect_sorted_rows(store.read("dim_customers"))
    for replay_df in (updates_df.filter(dayofmonth("changed_at") < 12), updates_df):
        assert (
            upsert_customers(store, replay_df)
            .filter("merge_outcome != 'unchanged'")
            .isEmpty()
        )
    assert collect_sorted_rows(store.read("dim_customers")) == merged_rows


def test_restate_ownership_updates_facts_and_ignores_stale_updates(
    spark, awkward_dir, store, original
):
    updates_df = DataFolder(spark, awkward_dir).read("customer_updates")
    run_with_publish_failure(lambda: restate_ownership(store, updates_df))
    transfers = {
        row.account_id: row.new_owner_key
        for row in restate_ownership(store, updates_df).collect()
    }

    restated = collect_star_rows(store)
    natural_keys = {row[0]: row[3] for row in restated["dim_customers"]}
    owner_by_account = {row[0]: row[2] for row in restated["dim_accounts"]}
    assert transfers and all(
        natural_keys[row[2]] == transfers[row[1]]
        for row in restated["dim_accounts"]
        if row[1] in transfers
    )
    assert all(
        fact[2] == owner_by_account[fact[3]] for fact in restated["fact_transactions"]
    )
    for table in ("dim_accounts", "fact_transactions"):
        assert collect_sorted_rows(
            store.read(table).drop("customer_id")
        ) == collect_sorted_rows(original.read(table).drop("customer_id"))

    assert restate_ownership(
        store, updates_df.filter(dayofmonth("changed_at") < 12)
    ).isEmpty()
    assert collect_star_rows(store) == restated


def test_failed_refresh_preserves_tables_and_retry_matches_full_rebuild(
    spark, awkward_dir, store, tmp_path
):
    before = collect_star_rows(store)
    run_with_publish_failure(
        lambda: jobs.warehouse_refresh(spark, awkward_dir, store.root)
    )
    assert collect_star_rows(store) == before
    jobs.warehouse_refresh(spark, awkward_dir, store.root)

    tables = make_dirty_tables()
    updates = {row["update_id"]: row for row in tables["customer_updates"]}
    messages = {
        row["message_id"]: bucket(row["account_id"], row)
        for row in tables["trade_feed"]
    }
    combined_dir = write_tables(
        tmp_path / "grown",
        customer_docs=tables["customer_docs"]
        + [updates[update_id] for update_id in sorted(updates)],
        account_docs=tables["account_docs"],
        transaction_docs=tables["transaction_docs"]
        + [messages[message_id] for message_id in sorted(messages)],
    )
    for table in ("fact_transactions", "dim_symbol", "dim_dates"):
        assert_same_table(store.read(table), run_reference_query(table, combined_dir))


def test_refresh_deletes_obsolete_data_and_preserves_unmanaged_paths(
    spark, awkward_dir, tmp_path
):
    unmanaged_dir = tmp_path / "fact_transactions" / ("0" * 32)
    unmanaged_dir.mkdir(parents=True)
    jobs.warehouse_refresh(spark, awkward_dir, tmp_path)
    snapshot = Store(spark, tmp_path).snapshot()
    active_paths = {
        Path(path) for table in snapshot.tables for path in snapshot.paths(table)
    }
    assert set(tmp_path.glob("[a-z]*/*")) == active_paths | {unmanaged_dir}


def test_account_transfer_rewrites_only_affected_fact_files(spark, store, tmp_path):
    store.replace(
        "fact_transactions",
        store.read("fact_transactions").repartitionByRange(6, "account_id"),
    )
    [folder], before = store.snapshot().paths("fact_transactions"), collect_sorted_rows(
        store.read("fact_transactions")
    )
    updates_dir = write_tables(
        tmp_path / "raw", customer_updates=[update(1, "2025-06-01", "new", "Nia", [2])]
    )
    [transfer] = restate_ownership(
        store, DataFolder(spark, updates_dir).read("customer_updates")
    ).collect()

    facts_df = store.read("fact_transactions")
    files = {path for (path,) in facts_df.select("_metadata.file_path").collect()}
    assert (
        sum(folder in path for path in files)
        == len(list(Path(folder).glob("*.parquet"))) - 1
        > 2
    )
    assert (
        facts_df.count() == len(before)
        and len(set(collect_sorted_rows(facts_df)) - set(before))
        == transfer.fact_rows
        > 0
    )


def test_quarantine_replay_is_exactly_once_and_preserves_existing_rows(
    spark, store, tmp_path
):
    updates = [
        update(1, "2025-06-02", "new", "Nia", [99, 555, 1]),
        update(2, "2025-06-01", "old", "Olga", [99]),
    ]
    data_dir = write_tables(
        tmp_path / "raw", **make_dirty_tables() | {"customer_updates": updates}
    )
    before = collect_star_rows(store)
    outcomes_df = jobs.quarantine_replay(spark, data_dir, store.root)
    assert_same_table(outcomes_df, run_reference_query("quarantine_replay", data_dir))

    outcome_by_key = {
        (row.src_ord, row.txn_pos): row.outcome for row in outcomes_df.collect()
    }
    assert {"loaded", "no_owner", "no_account"} <= set(outcome_by_key.values())
    rejected_rows = [
        (*row[:3], outcome_by_key.get(row[:2], row[3]), *row[4:])
        for row in collect_sorted_rows(
            run_reference_query("rejected_transactions", data_dir)
        )
    ]
    assert collect_sorted_rows(store.read("rejected_transactions")) == [
        row for row in rejected_rows if row[3] != "loaded"
    ]
    after = collect_star_rows(store)
    assert all(
        set(map(repr, before[table])) <= set(map(repr, after[table]))
        for table in before
    )
    warehouse.verify_constraints(warehouse.read_star_tables(store.snapshot()))

    assert collect_sorted_rows(
        jobs.quarantine_replay(spark, data_dir, store.root)
    ) == collect_sorted_rows(outcomes_df)
    assert collect_star_rows(store) == after


def test_diff_matches_rows_by_content_and_ignores_surrogate_key_changes(
    spark, store, original, tmp_path
):
    facts = collect_sorted_rows(
        original.read("fact_transactions").select("id_transaction", "account_id")
    )
    business_ids = dict(
        collect_sorted_rows(
            original.read("dim_accounts").select("id_account_unique", "id_account")
        )
    )
    rekeyed_df = store.read("fact_transactions").withColumn(
        "symbol_id", -col("symbol_id")
    )
    tier = when(col("username") == "young", "Jade").otherwise(col("tier"))
    with store.update() as txn:
        txn.replace(
            "dim_symbol",
            txn.read("dim_symbol").withColumn("id_symbol", -col("id_symbol")),
        )
        txn.append(
            "dim_symbol", spark.sql("SELECT 5L AS id_symbol, 'fresh' AS name_symbol")
        )
        txn.replace("dim_dates", txn.read("dim_dates").filter("id_date != 20010101"))
        txn.replace("dim_customers", txn.read("dim_customers").withColumn("tier", tier))
        txn.replace(
            "fact_transactions",
            rekeyed_df.union(rekeyed_df.filter("id_transaction = 1")),
        )

    diff_store = Store(spark, tmp_path / "diff")
    account_id = dict(facts)[1]
    assert collect_sorted_rows(
        compare_warehouses(original.snapshot(), store.snapshot(), diff_store)
    ) == [
        ("dim_customers", "young_Yan", "updated", 1, 1, 0),
        ("dim_dates", "20010101", "deleted", 1, 0, 0),
        ("dim_symbol", "fresh", "inserted", 0, 1, 0),
        (
            "fact_transactions",
            str(business_ids[account_id]),
            "updated",
            0,
            1,
            Counter(key for _, key in facts)[account_id],
        ),
    ]
    assert collect_sorted_rows(
        diff_store.read("dim_customers_changes").select("tier", "added_rows")
    ) == [("Jade", 1), (None, 0)]
