"""Test that streaming results are independent of input order, batch boundaries and restarts."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starmart.sources.feed import read_logged_ids_in_range
from starmart.sources.files import FileSystem
from starmart.sources.store import Store
from starmart.sources.tables import DataFolder
from starmart.streaming import jobs
from starmart.streaming.feed import live_hourly_volume
from tests.compare import assert_same_table, run_reference_query, collect_sorted_rows
from tests.samples import (
    account,
    add_rows,
    make_dirty_tables,
    customer,
    make_message,
    write_tables,
)

SOURCE_TABLE_BY_JOB = {
    "stream_fact_load": "transaction_docs",
    "stream_export_ingest": "export_files",
    "stream_hourly_volume": "trade_feed",
    "stream_positions": "trade_feed",
    "stream_trading_sessions": "trade_feed",
    "stream_limit_alerts": "trade_feed",
}


def remove_last_batch_commit(location: Path) -> None:
    """Simulate a crash after a batch is published but before it is committed to the checkpoint."""
    [commits_dir] = location.glob("_streams/*/commits")
    last_batch_id = max(
        (path.name for path in commits_dir.iterdir() if path.name.isdigit()), key=int
    )
    (commits_dir / last_batch_id).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_out_of_order_batches_match_reference_after_failure_and_replay(
    spark, tmp_path, name
):
    job = getattr(jobs, name)
    table = SOURCE_TABLE_BY_JOB[name]
    tables = make_dirty_tables()
    incoming_rows = tables.pop(table)
    random.Random(5).shuffle(incoming_rows)
    data_dir = write_tables(tmp_path / "raw", **tables)
    location = tmp_path / "live"

    add_rows(data_dir, table, incoming_rows[0::3])
    job(spark, data_dir, location)

    def fail_write(*_):
        raise OSError("stopped")

    add_rows(data_dir, table, incoming_rows[1::3])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(FileSystem, "create_text", fail_write)
        job(spark, data_dir, location)
    job(spark, data_dir, location)

    remove_last_batch_commit(location)
    add_rows(data_dir, table, incoming_rows[2::3])
    assert_same_table(
        job(spark, data_dir, location), run_reference_query(name, data_dir)
    )
    if name == "stream_fact_load":
        quarantine_df = Store(spark, location).read("rejected_transactions")
        assert_same_table(
            quarantine_df, run_reference_query("rejected_transactions", data_dir)
        )


@pytest.mark.parametrize(
    "name",
    [name for name, table in SOURCE_TABLE_BY_JOB.items() if table == "trade_feed"],
)
def test_small_batch_io_is_bounded_with_large_state(spark, tmp_path, name):
    history = [
        make_message(
            2000 * n, n % 500, f"2025-05-{20 + n // 500}T10:00", symbol=f"s{n}"
        )
        for n in range(3000)
    ]
    static_tables = {
        "customer_docs": [customer("kit", "Kit", range(500))],
        "account_docs": [account(n, "5") for n in range(500)],
    }
    data_dir = write_tables(tmp_path / "raw", trade_feed=history, **static_tables)
    location = tmp_path / "live"
    assert getattr(jobs, name)(spark, data_dir, location).count() == 3000

    incoming_rows = [
        history[1],
        *(make_message(6_000_000 + n, n, "2025-05-25T10:10") for n in range(3)),
    ]
    snapshot = Store(spark, location).snapshot()
    files_before = set(location.rglob("*.parquet"))
    [message_log] = [
        table
        for table in snapshot.tables
        if table.endswith("_messages") and "mistimed" not in table
    ]
    batch_df = DataFolder(
        spark, write_tables(tmp_path / "batch", trade_feed=incoming_rows)
    ).read("trade_feed")
    logged_ids_df = read_logged_ids_in_range(snapshot, message_log, batch_df)
    assert (
        logged_ids_df.count() == 1
        and sum(pq.read_metadata(path).num_rows for path in logged_ids_df.inputFiles())
        == 500
    )

    add_rows(data_dir, "trade_feed", incoming_rows)
    assert_same_table(
        getattr(jobs, name)(spark, data_dir, location),
        run_reference_query(name, data_dir),
    )
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in set(location.rglob("*.parquet")) - files_before
        )
        <= 9
    )


def test_long_running_stream_compacts_changes_and_deletes_obsolete_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("starmart.sources.store.FOLDERS_PER_MERGE", 2)
    monkeypatch.setattr("starmart.streaming.sink.VERSIONS_KEPT", 1)
    data_dir = write_tables(tmp_path / "raw")
    store = Store(spark, tmp_path / "live")
    for message_id, has_obsolete in enumerate([False, True, False]):
        add_rows(
            data_dir, "trade_feed", [make_message(message_id, 7, "2025-05-20T10:00")]
        )
        hourly_df = jobs.stream_hourly_volume(spark, data_dir, store.root)
        assert bool(store.obsolete_paths()) == has_obsolete
    assert (
        collect_sorted_rows(hourly_df.select("trade_count")) == [(3,)]
        and store.read("hourly_volume_changes").count() == 2
    )


def test_late_message_merges_sessions_across_partitions(spark, tmp_path):
    event_times = ["2025-05-21T23:40", "2025-05-22T00:40", "2025-05-22T01:10:00.001"]
    first_batch = [
        make_message(message_id, 7, event_time)
        for message_id, event_time in enumerate(event_times)
    ]
    data_dir = write_tables(tmp_path / "raw", trade_feed=first_batch)
    location = tmp_path / "live"
    assert jobs.stream_trading_sessions(spark, data_dir, location).count() == 3

    add_rows(
        data_dir,
        "trade_feed",
        [make_message(4, 7, "2025-05-22T00:10", received="2025-05-23T00:10")],
    )
    isolated_trade_time = datetime(2025, 5, 22, 1, 10, 0, 1000)
    assert collect_sorted_rows(
        jobs.stream_trading_sessions(spark, data_dir, location)
    ) == [
        (7, datetime(2025, 5, 21, 23, 40), datetime(2025, 5, 22, 0, 40), 3),
        (7, isolated_trade_time, isolated_trade_time, 1),
    ]


def test_late_purchase_updates_limit_alert(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "raw",
        customer_docs=[customer("kit", "Kit", [7])],
        account_docs=[account(7, "100")],
        trade_feed=[
            make_message(1, 7, "2025-05-20T10:00", total="100"),
            make_message(2, 7, "2025-05-20T15:00", total="5"),
        ],
    )
    location = tmp_path / "live"
    assert collect_sorted_rows(
        jobs.stream_limit_alerts(spark, data_dir, location).select(
            "message_id", "spent"
        )
    ) == [(2, 105)]
    add_rows(
        data_dir,
        "trade_feed",
        [make_message(3, 7, "2025-05-20T09:00", received="2025-09-01", total="1")],
    )
    assert collect_sorted_rows(
        jobs.stream_limit_alerts(spark, data_dir, location).select(
            "message_id", "spent"
        )
    ) == [(1, 101)]


def test_late_and_future_dated_messages_are_quarantined_once(spark, tmp_path):
    on_time = make_message(1, 7, "2025-05-20T10:59", received="2025-05-21T10:59")
    late = make_message(2, 7, "2025-05-20T10:00", received="2025-05-21T10:00:01")
    future_dated = make_message(3, 7, "2052-05-20T10:00", received="2025-05-21T11:00")
    data_dir = write_tables(
        tmp_path / "raw", trade_feed=[on_time, late, future_dated, late]
    )
    location = tmp_path / "live"
    hourly_df = jobs.stream_hourly_volume(spark, data_dir, location)
    assert collect_sorted_rows(hourly_df) == [
        ("amzn", datetime(2025, 5, 20, 10), 1, 10, 0)
    ]
    assert collect_sorted_rows(
        Store(spark, location).read("mistimed_messages").select("message_id")
    ) == [(2,), (3,)]


def test_stream_starts_on_empty_source_and_stays_active(spark, tmp_path):
    (tmp_path / "trade_feed.parquet").mkdir()
    volume_stream = live_hourly_volume(
        DataFolder(spark, tmp_path).stream("trade_feed"),
        Store(spark, tmp_path / "live"),
    )
    assert volume_stream.run().collect() == []
    add_rows(tmp_path, "trade_feed", [make_message(1, 7, "2025-05-20T10:00")])
    query = volume_stream.start(every="1 second")
    query.processAllAvailable()
    assert query.isActive and volume_stream.store.read(volume_stream.name).count() == 1
    query.stop()
