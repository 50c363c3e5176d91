"""Test that published tables are readable by name without this library and that republishing preserves other files."""

import duckdb
import pytest
from pyspark.sql.functions import raise_error

from starmart.plans import jobs
from starmart.plans.publish import data_dictionary
from starmart.schemas import STAR_TABLES
from starmart.sources import publication
from starmart.sources.files import FileSystem
from starmart.sources.publication import publish_tables
from tests.compare import assert_same_rows, run_reference_query, collect_sorted_rows
from tests.stages import collect_stage_metrics


def test_published_tables_are_externally_readable_and_match_data_dictionary(
    spark, awkward_dir, tmp_path
):
    dictionary_df = jobs.warehouse_publish(spark, awkward_dir, tmp_path)
    expected_stats = []
    for name in [*(table.name for table in STAR_TABLES), "wide_fact_export"]:
        published = duckdb.read_parquet(f"{tmp_path}/{name}/*.parquet").to_arrow_table()
        expected = run_reference_query(name, awkward_dir)
        assert published.schema.names == expected.schema.names and spark.table(
            name
        ).count() == len(expected)
        assert_same_rows(collect_sorted_rows(published), collect_sorted_rows(expected))
        for position, (column, values) in enumerate(
            expected.to_pydict().items(), start=1
        ):
            expected_stats.append(
                (
                    name,
                    column,
                    position,
                    len(values),
                    values.count(None),
                    len(set(values) - {None}),
                )
            )
    assert_same_rows(collect_sorted_rows(dictionary_df), expected_stats)


def test_republish_deletes_only_files_written_by_current_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    for row_count in (3, 0):
        publish_tables(spark, str(tmp_path), {"numbers": spark.range(row_count)})
    assert sorted(path.name for path in tmp_path.iterdir()) == ["notes.txt", "numbers"]
    assert spark.read.parquet(f"{tmp_path}/numbers").collect() == []

    publication._files_written_this_run.clear()
    publish_tables(spark, str(tmp_path), {"numbers": spark.range(2)})
    assert spark.read.parquet(f"{tmp_path}/numbers").count() == 2 and any(
        tmp_path.glob("_replaced/*/numbers")
    )
    with pytest.raises(FileExistsError, match="not a published table"):
        publish_tables(spark, str(tmp_path), {"notes.txt": spark.range(1)})


def test_failed_write_or_rename_preserves_existing_tables(spark, tmp_path, monkeypatch):
    publish_tables(
        spark, str(tmp_path), {"left": spark.range(1), "right": spark.range(1)}
    )
    paths_before = sorted(tmp_path.rglob("*"))
    original_rename = FileSystem.rename
    failing_df = spark.range(0, 3, numPartitions=1).filter(
        raise_error("disk full").isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        publish_tables(
            spark, str(tmp_path), {"left": spark.range(5), "right": failing_df}
        )

    def fail_last_rename(fs: FileSystem, source: str, target: str) -> None:
        if source.endswith("new/right"):
            raise OSError("stopped")
        original_rename(fs, source, target)

    monkeypatch.setattr(FileSystem, "rename", fail_last_rename)
    with pytest.raises(OSError, match="stopped"):
        publish_tables(
            spark, str(tmp_path), {"left": spark.range(5), "right": spark.range(5)}
        )
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_data_dictionary_counts_are_exact_without_shuffling_one_row_per_key(spark):
    df = spark.range(-32_000, 32_000).selectExpr(
        "id",
        "CASE id % 4 WHEN 0 THEN 0D WHEN 1 THEN double('-0.0') WHEN 2 THEN double('NaN') END AS measure",
        "int(id % 100) AS small",
        "string(NULL) AS nothing",
    )
    column_stats = []
    stages = collect_stage_metrics(
        spark,
        lambda: column_stats.extend(
            collect_sorted_rows(data_dictionary({"numbers": df}))
        ),
    )
    assert column_stats == [
        ("numbers", "id", 1, 64_000, 0, 64_000),
        ("numbers", "measure", 2, 64_000, 32_000, 2),
        ("numbers", "nothing", 4, 64_000, 64_000, 0),
        ("numbers", "small", 3, 64_000, 0, 199),
    ]
    assert 0 < sum(stage.shuffled_rows for stage in stages) < 6400
