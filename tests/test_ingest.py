"""Tests comparing JSON ingestion with a reference implementation that uses Python's json module."""

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from starmart.ingest import jobs
from starmart.sources.store import Store
from tests.compare import assert_same_rows, run_reference_query, collect_sorted_rows
from tests.samples import write_tables

DOCUMENTS_PER_FILE = 1_000_000


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


def parse_readable_files(data_dir: str) -> list[tuple[dict, list[dict]]]:
    parsed_files = []
    for file in pq.read_table(f"{data_dir}/export_files.parquet").to_pylist():
        try:
            documents = json.loads(file["body"])
        except (TypeError, ValueError):
            continue
        if isinstance(documents, list) and all(
            isinstance(document, dict) for document in documents
        ):
            parsed_files.append((file, documents))
    return parsed_files


def only(expected_type: type, value):
    is_valid = type(value) is expected_type and (
        expected_type is not int or -(2**63) <= value < 2**63
    )
    return value if is_valid else None


def coerce_list(element_type: type, value):
    return (
        [only(element_type, item) for item in value]
        if isinstance(value, list)
        else None
    )


def field_to_json(document: dict, field: str):
    return json.dumps(document[field]) if field in document else None


def to_compact_json(items):
    return (
        None
        if items is None
        else json.dumps(items, separators=(",", ":"), ensure_ascii=False)
    )


def raw_customer(document: dict) -> dict:
    entries = [
        only(dict, entry) or {}
        for entry in (only(dict, document.get("tier_and_details")) or {}).values()
    ]
    return {
        "username": only(str, document.get("username")),
        "name": only(str, document.get("name")),
        "birthdate_json": field_to_json(document, "birthdate"),
        "accounts": coerce_list(int, document.get("accounts")),
        "tier_and_details": [
            {
                "tier": only(str, entry.get("tier")),
                "active": only(bool, entry.get("active")),
                "benefits": coerce_list(str, entry.get("benefits")),
            }
            for entry in entries
        ],
    }


def raw_account(document: dict) -> dict:
    return {
        "account_id": only(int, document.get("account_id")),
        "limit_json": field_to_json(document, "limit"),
        "products": coerce_list(str, document.get("products")),
    }


def raw_bucket(document: dict) -> dict:
    def parse_transaction(element: dict) -> dict:
        measures = {
            field: (
                value
                if isinstance(value := element.get(field), str | None)
                else json.dumps(value)
            )
            for field in ("amount", "price", "total", "quantity")
        }
        labels = {
            field: only(str, element.get(field))
            for field in ("transaction_code", "symbol")
        }
        return {"date_json": field_to_json(element, "date")} | measures | labels

    return {
        "account_id": only(int, document.get("account_id")),
        "transaction_count": only(int, document.get("transaction_count")),
        "transactions": [
            parse_transaction(element or {})
            for element in coerce_list(dict, document.get("transactions")) or []
        ],
    }


def build_raw_tables(
    data_dir: str, export_ids: set | None = None
) -> dict[str, list[dict]]:
    parsers = {
        "customers": raw_customer,
        "accounts": raw_account,
        "transactions": raw_bucket,
    }
    tables = defaultdict(list)
    for file, documents in parse_readable_files(data_dir):
        collection = file["collection_name"]
        if collection in parsers and (
            export_ids is None or file["export_id"] in export_ids
        ):
            for index, document in enumerate(documents):
                source_order = {"src_ord": file["file_id"] * DOCUMENTS_PER_FILE + index}
                tables[f"{collection[:-1]}_docs"].append(
                    source_order | parsers[collection](document)
                )
    return tables


def test_customer_files(spark, data_dir, tmp_path):
    tables = build_raw_tables(data_dir)
    write_tables(tmp_path, **tables)
    dates = {
        text: timestamp.date()
        for text, _, timestamp in collect_sorted_rows(
            run_reference_query("parsed_dates", tmp_path)
        )
    }
    tiers = {
        src_ord: rest
        for src_ord, _, *rest in collect_sorted_rows(
            run_reference_query("active_tier", tmp_path)
        )
    }
    expected = [
        (
            *divmod(row["src_ord"], DOCUMENTS_PER_FILE),
            *(
                row["username"],
                row["name"],
                dates.get(row["birthdate_json"]),
                to_compact_json(row["accounts"]),
            ),
            *(len(row["tier_and_details"]), *tiers[row["src_ord"]]),
        )
        for row in tables["customer_docs"]
    ]
    assert_same_rows(
        collect_sorted_rows(jobs.json_scan_customers(spark, data_dir)), expected
    )


def test_account_files(spark, data_dir, tmp_path):
    tables = build_raw_tables(data_dir)
    numbers = dict(
        collect_sorted_rows(
            run_reference_query("parsed_numbers", write_tables(tmp_path, **tables))
        )
    )
    expected = [
        (
            *divmod(row["src_ord"], DOCUMENTS_PER_FILE),
            row["account_id"],
            numbers.get(row["limit_json"].strip('"')) if row["limit_json"] else 0.0,
            to_compact_json(row["products"]),
        )
        for row in tables["account_docs"]
    ]
    assert_same_rows(
        collect_sorted_rows(
            jobs.json_scan_accounts(spark, data_dir, tmp_path / "store")
        ),
        expected,
    )

    files = run_reference_query("json_scan", data_dir).to_pylist()
    unreadable_ids = [
        file["file_id"]
        for file in files
        if file["collection_name"] == "accounts" and not file["readable"]
    ]
    reported_files = (
        Store(spark, tmp_path / "store").read("unreadable_accounts").collect()
    )
    assert sorted(file.file_id for file in reported_files) == sorted(unreadable_ids)


def test_transaction_files(spark, data_dir, tmp_path):
    tables = build_raw_tables(data_dir)
    numbers = dict(
        collect_sorted_rows(
            run_reference_query("parsed_numbers", write_tables(tmp_path, **tables))
        )
    )
    timestamps = {
        text: timestamp
        for text, _, timestamp in collect_sorted_rows(
            run_reference_query("parsed_dates", tmp_path)
        )
    }
    expected = [
        (
            *divmod(row["src_ord"], DOCUMENTS_PER_FILE),
            *(
                index,
                row["account_id"],
                row["transaction_count"],
                timestamps.get(element["date_json"]),
            ),
            *[
                numbers.get(element[field])
                for field in ("amount", "price", "total", "quantity")
            ],
            *(element["transaction_code"], element["symbol"]),
        )
        for row in tables["transaction_docs"]
        for index, element in enumerate(row["transactions"])
    ]
    assert_same_rows(
        collect_sorted_rows(jobs.json_scan_transactions(spark, data_dir)), expected
    )


def test_field_profile(spark, data_dir):
    json_types = {
        type(None): "null",
        bool: "boolean",
        int: "number",
        float: "number",
        str: "string",
        list: "array",
    }
    counts = Counter()
    for file, documents in parse_readable_files(data_dir):
        for document in documents:
            nested = [
                ("transactions.", element)
                for element in coerce_list(dict, document.get("transactions")) or []
            ]
            for prefix, members in [("", document), *nested]:
                for field, value in (members or {}).items():
                    counts[
                        file["collection_name"],
                        prefix + field,
                        json_types.get(type(value), "object"),
                    ] += 1
    expected = [(*key, count) for key, count in counts.items()]
    assert_same_rows(
        collect_sorted_rows(jobs.json_field_profile(spark, data_dir)), expected
    )


def test_end_to_end_run_loads_only_accepted_deliveries(spark, data_dir, tmp_path):
    accepted_ids = {
        row["export_id"]
        for row in run_reference_query("input_guard", data_dir).to_pylist()
        if row["accepted"]
    }
    write_tables(tmp_path, **build_raw_tables(data_dir, accepted_ids))
    tables = collect_sorted_rows(run_reference_query("build_warehouse", tmp_path))
    row_counts = [
        (name, 1, "row_count", None, row_count, None) for name, row_count, *_ in tables
    ]
    assert len(row_counts) == 6
    assert_same_rows(
        collect_sorted_rows(jobs.etl_run(spark, data_dir)),
        collect_sorted_rows(run_reference_query("warehouse_sql", tmp_path))
        + row_counts,
    )
