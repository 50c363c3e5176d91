from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, raise_error

from starmart.session import run_concurrently
from starmart.sources import scratch
from starmart.sources.files import FileSystem
from starmart.sources.store import Store
from starmart.sources.tables import ensure_parallelism
from tests.compare import collect_sorted_rows


def test_update_is_atomic_with_snapshot_isolation(spark, tmp_path):
    store = Store(spark, tmp_path)
    original_df = store.replace("left", spark.range(2))
    with store.update() as txn:
        txn.replace("left", spark.range(5))
        txn.append("right", spark.range(1))
        txn.append("right", spark.range(1))
        assert store.snapshot().tables == ["left"] and store.read("left").count() == 2
    assert (
        original_df.count(),
        store.read("left").count(),
        store.read("right").count(),
    ) == (2, 5, 2)


def test_failed_update_rolls_back_and_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    store = Store(spark, tmp_path)
    store.replace("numbers", spark.range(2))
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="disk full"), store.update() as txn:
        txn.append("numbers", spark.range(3))
        txn.replace("numbers", spark.range(3).filter(raise_error("disk full").isNull()))
    assert sorted(tmp_path.rglob("*.parquet")) == [
        path for path in paths_before if path.suffix == ".parquet"
    ]
    assert (
        all(path.exists() for path in paths_before)
        and store.read("numbers").count() == 2
    )


def test_concurrent_write_conflict_fails_second_commit(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(FileExistsError), store.update() as stale_txn:
        stale_txn.replace("numbers", spark.range(1))
        store.replace("numbers", spark.range(2))
    assert store.read("numbers").count() == 2


def test_replace_partitions_overwrites_only_specified_partitions(spark, tmp_path):
    store = Store(spark, tmp_path)
    partition_expr = floor(col("id") / 10)
    with store.update() as txn:
        txn.replace_partitions(
            "numbers", spark.range(-10, 30, 5), partition_expr, replaced=[]
        )
    unchanged_paths = store.snapshot().paths("numbers", [-1, 0])
    with store.update() as txn:
        txn.replace_partitions(
            "numbers", spark.range(11, 12), partition_expr, replaced=[1, 2]
        )
    assert sorted(collect_sorted_rows(store.read("numbers"))) == [
        (-10,),
        (-5,),
        (0,),
        (5,),
        (11,),
    ]
    assert store.snapshot().paths("numbers", [-1, 0]) == unchanged_paths
    assert store.snapshot().read("numbers", [2]).count() == 0


def test_appended_folders_are_compacted_and_marked_obsolete(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("starmart.sources.store.FOLDERS_PER_MERGE", 3)
    store = Store(spark, tmp_path)
    store.replace("numbers", spark.range(10))
    [base_path] = store.snapshot().paths("numbers")
    for number in range(10, 17):
        with store.update() as txn:
            txn.append("numbers", spark.range(number, number + 1))
            txn.merge_small_folders()
    active_paths = store.snapshot().paths("numbers")
    assert sorted(collect_sorted_rows(store.read("numbers"))) == [
        (number,) for number in range(17)
    ]
    assert len(active_paths) == 4 and base_path in active_paths
    assert len(store.obsolete_paths()) == 6 and not set(store.obsolete_paths()) & set(
        active_paths
    )


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    retained_df = scratch.materialize(spark.range(3), "kept")
    with scratch.released_afterwards(spark):
        [scoped_df] = run_concurrently(
            spark, [lambda: scratch.materialize(spark.range(3), "passing")]
        )
        path = scoped_df.inputFiles()[0]
        assert Path(scratch.get_shared_folder(spark)).name in path
    assert not FileSystem(spark, path).exists(path)
    assert retained_df.count() == 3


@pytest.mark.parametrize(
    ("rows_per_group", "is_dealt_out"), [(10_000, True), (20, False)]
)
def test_ensure_parallelism_repartitions_only_unsplittable_files(
    spark, tmp_path, monkeypatch, rows_per_group, is_dealt_out
):
    monkeypatch.setattr("starmart.sources.files.SMALLEST_SPLIT_BYTES", 100)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 8)
    pq.write_table(
        pa.table({"id": range(10_000)}),
        tmp_path / "ids.parquet",
        row_group_size=rows_per_group,
    )
    df = spark.read.parquet(str(tmp_path / "ids.parquet"))
    assert (ensure_parallelism(df, "id") is not df) == is_dealt_out


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
