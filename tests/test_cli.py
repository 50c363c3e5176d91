"""End-to-end CLI tests against files on disk. All customers and trades are synthetic."""

import gzip
import json

import pytest

from starmart.catalog import get_all_jobs
from starmart.cli import main
from starmart.sources.store import Store
from tests.compare import collect_sorted_rows


@pytest.fixture
def delivery(tmp_path):
    export_dir = tmp_path / "customers of may"
    (export_dir / "transactions").mkdir(parents=True)
    birthdate = {"$date": {"$numberLong": "0"}}
    customers = [
        {
            "username": "ana",
            "name": "Ana Ríos",
            "birthdate": birthdate,
            "accounts": [1, 2],
        }
    ]
    (export_dir / "bank.customers.json").write_text(
        json.dumps(customers, indent=2, ensure_ascii=False), encoding="utf-8"
    )
    accounts = [{"account_id": 1, "limit": 10}, {"account_id": 2}]
    (export_dir / "bank.accounts.json.gz").write_bytes(
        gzip.compress(json.dumps(accounts).encode())
    )
    trade = {
        "date": {"$date": "2020-06-01T00:00:00.000Z"},
        "transaction_code": "buy",
        "symbol": "amzn",
    }
    lines = [
        json.dumps({"account_id": 1, "transactions": [trade | {"amount": n}]})
        for n in range(1, 301)
    ]
    (export_dir / "transactions" / "part-1.jsonl").write_text(
        "\n".join(lines[:200]) + "\n\n"
    )
    (export_dir / "transactions" / "part-2.jsonl").write_text("\n".join(lines[200:]))
    (export_dir / "manifest.json").write_text("belongs to no collection")
    return export_dir


def test_loads_and_queries_json_directory(
    spark, session_conf, delivery, tmp_path, capsys
):
    session_conf("spark.sql.files.maxPartitionBytes", "4000")
    warehouse = str(tmp_path / "warehouse")
    assert main(["etl", str(delivery), warehouse]) == 0
    assert "[50-59]" in capsys.readouterr().out
    facts_df = Store(spark, warehouse).read("fact_transactions")
    assert dict(collect_sorted_rows(facts_df.select("id_transaction", "amount"))) == {
        n: n for n in range(1, 301)
    }

    output = str(tmp_path / "output")
    assert (
        main(
            [
                "run",
                "buyers_by_age_band",
                warehouse,
                "as_of=1990-01-01",
                "symbol=amzn",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{output}/buyers_by_age_band")) == [
        ("[20-29]", 1)
    ]

    (tmp_path / "own.sql").write_text(
        "SELECT * FROM nowhere; SELECT name_customer FROM DIM_CUSTOMERS"
    )
    assert main(["sql", warehouse, "--script", str(tmp_path / "own.sql")]) == 1
    assert "Ana Ríos" in capsys.readouterr().out


def test_profiles_json_directory(spark, delivery, capsys):
    assert main(["profile", str(delivery)]) == 0
    assert "150.5" in capsys.readouterr().out


@pytest.mark.parametrize("content", ['[{"account_id": 3}, {"acc', ""])
def test_truncated_file_aborts_load_before_any_write(
    spark, delivery, tmp_path, content
):
    (delivery / "more.accounts.json").write_text(content)
    assert main(["etl", str(delivery), str(tmp_path / "warehouse")]) == 1
    assert not (tmp_path / "warehouse").exists()


def test_missing_inputs_fail_the_command(spark, tmp_path):
    assert main(["etl", str(tmp_path / "nowhere"), str(tmp_path / "warehouse")]) == 1
    assert main(["run", "build_warehouse", str(tmp_path / "nowhere")]) == 1


def test_every_job_is_listed(capsys):
    assert main(["jobs"]) == 0
    listing = capsys.readouterr().out
    assert all(f"  {name} " in listing for name in get_all_jobs())
