"""Tests that every delivered file is read or reported. The documents are synthetic, and some are deliberately corrupt."""

import gzip
import json
import subprocess
import sys
from pathlib import Path

from starmart import settings
from starmart.ingest import jobs
from starmart.sources import exports
from starmart.sources.delivery import read_delivery
from starmart.sources.exports import count_documents, scan_files
from starmart.sources.store import Store
from tests.compare import run_reference_query, collect_sorted_rows
from tests.samples import make_export_file, write_tables

SMALL_HEAP_SCRIPT = """
import sys
from starmart.session import build_session
from starmart.sources.delivery import read_delivery
from starmart.sources.exports import scan_files

small = {"spark.driver.memory": "512m", "spark.sql.shuffle.partitions": "8", "spark.sql.files.maxPartitionBytes": "8m"}
spark = build_session("local[2]", small | {"spark.ui.enabled": "false"})
accounts = scan_files(read_delivery(spark, sys.argv[1])).collection("accounts")
print(accounts.where("account_id = src_ord.file_id.line").count())
"""


def get_readability_by_path(spark, directory: Path) -> dict[str, bool]:
    counts_df = count_documents(read_delivery(spark, str(directory))).selectExpr(
        "file_id.path", "document_count"
    )
    counts = counts_df.collect()
    return {
        path: all(count is not None for row_path, count in counts if row_path == path)
        for path, _ in counts
    }


def test_extreme_values_in_unknown_fields_leave_a_file_readable(spark, tmp_path):
    extremes = [
        "9" * 5000,
        '"' + "x" * 21_000_000 + '"',
        "[" * 1500 + "]" * 1500,
        '1, "memo": 2',
    ]
    tiers = '{"z": {"tier": "Jade", "active": true, "memo": %s}, "a": {"tier": "Gold", "active": true}}'
    bodies = [
        f'[{{"username": "kim", "name": "Kim", "tier_and_details": {tiers % value}}}]'
        for value in extremes
    ]
    data_dir = write_tables(
        tmp_path,
        export_files=[make_export_file(1, "customers", body) for body in bodies],
    )
    assert (
        collect_sorted_rows(
            jobs.json_scan_customers(spark, data_dir).select("tier_entries", "tier")
        )
        == [(2, "Gold")] * 4
    )


def test_every_file_in_directory_is_read_or_reported(spark, tmp_path):
    readable = {
        "transactions-2.ndjson": "{}\n{}",
        "transactions-3.JSON": "[{}]",
        "Transactions-4.json": "[{}]",
    }
    skipped = {
        "transactions-5.json.bak": "[{}]",
        "transactions-6.json": "",
        "notes.json": "[{}]",
    }
    for name, text in (readable | skipped).items():
        (tmp_path / name).write_text(text)
    scan = scan_files(read_delivery(spark, str(tmp_path)))
    assert scan.collection("transactions").count() == 4
    assert collect_sorted_rows(scan.unreadable_files.select("file_id.path")) == [
        (name,) for name in list(skipped)[:2]
    ]
    assert collect_sorted_rows(scan.ignored_files.select("file_id.path")) == [
        ("notes.json",)
    ]


def test_etl_run_records_rejected_deliveries_and_skipped_files(
    spark, awkward_dir, tmp_path
):
    jobs.etl_run(spark, awkward_dir, tmp_path)
    store = Store(spark, tmp_path)
    rejected = [
        row[:-1]
        for row in collect_sorted_rows(run_reference_query("input_guard", awkward_dir))
        if not row[-1]
    ]
    assert collect_sorted_rows(store.read("refused_deliveries")) == rejected
    assert (
        store.read("unreadable_files").count(),
        store.read("ignored_files").count(),
    ) == (13, 2)


def test_rejected_deliveries_are_excluded_regardless_of_list_threshold(
    spark, monkeypatch
):
    bodies = {1: "[{}]", 2: "[{}", 3: "[]", 4: "[{}, {}]", None: "[{}"}
    files = [
        (10 * export_index + collection_index, export_id, name, body)
        for export_index, (export_id, body) in enumerate(bodies.items())
        for collection_index, name in enumerate(
            ["customers", "accounts", "transactions"]
        )
    ]
    scan = scan_files(
        spark.createDataFrame(
            files, "file_id long, export_id long, collection_name string, body string"
        )
    )
    for threshold in (2, 1):
        monkeypatch.setattr(exports, "MAX_LISTED_REFUSALS", threshold)
        assert collect_sorted_rows(scan.accepted().accounts.select("src_ord.*")) == [
            (1, 0),
            (31, 0),
            (31, 1),
        ]


def test_split_array_preserves_documents_and_order(
    spark, session_conf, cluster_plans, tmp_path
):
    names = ['},{"', "\\", '\\"}', "{{{", "}]", "é😀\n"]
    tiers = {key: {"tier": key, "active": True} for key in ("z}", "a{", 'm"')}
    customers = [
        {
            "username": f"u{n}",
            "name": names[n % 6],
            "tier_and_details": tiers,
            "x": [{}],
        }
        for n in range(60)
    ]
    (tmp_path / "customers-1.json").write_text(json.dumps([{}, *customers], indent=1))
    (tmp_path / "customers-2.json.gz").write_bytes(
        gzip.compress(json.dumps(customers, ensure_ascii=False).encode())
    )

    def read_documents() -> list:
        scan = scan_files(read_delivery(spark, str(tmp_path)))
        assert scan.unreadable_files.isEmpty()
        return scan.collection("customers").orderBy("src_ord").drop("src_ord").collect()

    unsplit_documents = read_documents()
    session_conf(settings.WHOLE_FILE_BYTES, "0")
    session_conf("spark.sql.files.maxPartitionBytes", "3000")
    assert len(unsplit_documents) == 121 and read_documents() == unsplit_documents


def test_split_array_is_rejected_iff_malformed(spark, session_conf, tmp_path):
    valid = ["[]", " [ ]\n", "[{}]", '[{"a": {"b": "}"}} , {}]\r\n']
    malformed = [
        "[{}",
        "[{},",
        '[{}, {"a": 1',
        '[{}, {"a": "}]',
        "[{},]",
        "[{}{}]",
        "[{}]}",
        "[{}] x",
        "[{}][{}]",
        "[{}[]",
    ]
    malformed += [
        "[{}, 5]",
        "[5, {}]",
        "[[{}]]",
        "{}",
        "{}]",
        "]",
        "[,{}]",
        "[{}]}]",
        '[{"a" 1}]',
    ]
    for index, text in enumerate(valid + malformed):
        (tmp_path / f"accounts-{index}.json").write_text(text)
    session_conf(settings.WHOLE_FILE_BYTES, "0")
    assert get_readability_by_path(spark, tmp_path) == {
        f"accounts-{n}.json": n < len(valid) for n in range(len(valid + malformed))
    }


def test_reads_large_array_with_small_heap(tmp_path):
    with (tmp_path / "accounts.json").open("w") as file:
        file.writelines(
            f'{"," if n else "["}{{"account_id": {n}, "memo": "{"x" * 1500}"}}'
            for n in range(100_000)
        )
        file.write("]")
    command = [sys.executable, "-c", SMALL_HEAP_SCRIPT, str(tmp_path)]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.stdout.split()[-1:] == ["100000"], result.stderr[-3000:]
