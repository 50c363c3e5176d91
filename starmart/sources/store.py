"""A versioned Parquet store with atomic multi-table commits.

Every write goes to a new directory. A small versioned manifest then lists the directories of each
table, and readers use the latest manifest. Failed or interrupted loads are therefore never visible,
readers never see a partially updated star schema, and running queries keep their original snapshot::

    <root>/_versions/0000000007.json
    <root>/fact_transactions/<id>/part-*.parquet

A store supports only one writer at a time, and all of its manifests must be retained.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starmart.sources import scratch
from starmart.sources.files import FileSystem

_PARTITION_COLUMN = "part"
_FILE_NAME_COLUMN = "_metadata.file_name"

FOLDERS_PER_MERGE = 24


class _FolderMetadata(NamedTuple):
    """A data directory's partition, compaction level and retired files (those superseded by a rewrite).

    ``merges`` is ``None`` for a directory written by a full table overwrite.
    """

    partition: int = 0
    merges: int | None = 0
    retired: tuple[str, ...] = ()


class Snapshot:
    """A read-only view of a store's tables at one version, isolated from later writes."""

    def __init__(self, store: "Store", version: int, manifest: dict):
        self.spark = store.spark
        self.version = version
        self.marks: dict[str, int] = manifest["marks"]
        self._root = store.root
        self._tables: dict[str, dict] = manifest["tables"]

    @property
    def tables(self) -> list[str]:
        return sorted(self._tables)

    def partitions(self, table: str) -> set[int]:
        """Return the partitions that contain data for ``table``."""
        return {metadata.partition for metadata in self._folders(table).values()}

    def paths(self, table: str, partitions: Iterable[int] | None = None) -> list[str]:
        """Return a table's directories, optionally filtered by partition. :meth:`read` skips their retired files."""
        selected = self.partitions(table) if partitions is None else set(partitions)
        return [
            f"{self._root}/{path}"
            for path, metadata in self._folders(table).items()
            if metadata.partition in selected
        ]

    def read(self, table: str, partitions: Iterable[int] | None = None) -> DataFrame:
        if table not in self._tables:
            raise LookupError(f"There is no table {table} in {self._root}.")
        return self._read_paths(table, self.paths(table, partitions))

    def _read_paths(self, table: str, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[table]["schema"])
        if not paths:
            return self.spark.range(0).select(
                [lit(None).cast(f.dataType).alias(f.name) for f in schema]
            )
        df = (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        retired_files = [
            name
            for metadata in self._folders(table).values()
            for name in metadata.retired
        ]
        return (
            df.filter(~col(_FILE_NAME_COLUMN).isin(retired_files))
            if retired_files
            else df
        )

    def _folders(self, table: str) -> dict[str, _FolderMetadata]:
        entries = self._tables[table]["folders"] if table in self._tables else {}
        return {
            path: _FolderMetadata(*fields[:2], *map(tuple, fields[2:]))
            for path, fields in entries.items()
        }

    def _folders_in_use(self) -> set[str]:
        """Return the top-level write directories that this version references, fully or in part."""
        return {
            path.split(f"/{_PARTITION_COLUMN}=")[0]
            for table in self.tables
            for path in self._folders(table)
        }


class Draft(Snapshot):
    """The uncommitted next version of a store. Its writes are visible only to itself until it is committed.

    Different tables may be written from different threads.
    """

    def __init__(self, store: "Store", version: int, manifest: dict):
        super().__init__(store, version, manifest)
        self._files = FileSystem(store.spark, store.root)
        self._written = manifest["written"] = []

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read back the written rows."""
        return self._add(table, df, _FolderMetadata(merges=None), kept={})

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and read back only the appended rows."""
        return self._add(table, df, _FolderMetadata(), kept=self._folders(table))

    def append_partitions(
        self, table: str, df: DataFrame, partition_expr: Column
    ) -> DataFrame:
        """Append ``df``, partitioned by the integer ``partition_expr``, and read back only the appended rows."""
        return self.replace_partitions(table, df, partition_expr, replaced=[])

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        replaced: Collection[int],
    ) -> DataFrame:
        """Drop the ``replaced`` partitions, then append ``df`` as in :meth:`append_partitions`."""
        parent_dir = self._new_path(table)
        prefix = f"{_PARTITION_COLUMN}="
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, partition_expr).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self._root}/{parent_dir}", compression="zstd"
        )
        added = {
            f"{parent_dir}/{name}": _FolderMetadata(int(name.removeprefix(prefix)))
            for name in self._files.names_in(f"{self._root}/{parent_dir}")
            if name.startswith(prefix)
        }
        retained = {
            path: metadata
            for path, metadata in self._folders(table).items()
            if metadata.partition not in replaced
        }
        self._tables[table] = {
            "schema": df.schema.jsonValue(),
            "folders": retained | added,
        }
        return self._read_paths(table, [f"{self._root}/{path}" for path in added])

    def rewrite_files(
        self,
        table: str,
        row_filter: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Rewrite only the files with a row matching ``row_filter``, applying ``transform`` to all of their rows.

        Returns the rewritten rows. File names are collected to the driver, where Spark lists all files anyway.
        """
        df = self.read(table)
        folders = self._folders(table)
        affected_files_df = (
            row_filter(df.withColumn("_file", col(_FILE_NAME_COLUMN)))
            .select("_file")
            .distinct()
        )
        affected_files = {name for (name,) in affected_files_df.collect()}
        if not affected_files:
            return df.limit(0)
        retained = {}
        for path, metadata in folders.items():
            files = {
                name
                for name in self._files.names_in(f"{self._root}/{path}")
                if name.endswith(".parquet")
            }
            retired_files = files & (affected_files | set(metadata.retired))
            if retired_files != files:
                retained[path] = metadata._replace(retired=tuple(sorted(retired_files)))
        return self._add(
            table,
            transform(df.filter(col(_FILE_NAME_COLUMN).isin(affected_files))),
            _FolderMetadata(),
            retained,
        )

    def merge_small_folders(
        self, reducers: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None
    ) -> None:
        """Compact small appends: once ``FOLDERS_PER_MERGE`` directories share the same metadata, rewrite them as one.

        If a table has an entry in ``reducers``, that function is applied to its rows during compaction.
        """
        for table in self.tables:
            reducer = (reducers or {}).get(table, lambda df: df)
            for group_key, folder_count in Counter(
                self._folders(table).values()
            ).items():
                if folder_count >= FOLDERS_PER_MERGE:
                    folders = self._folders(table)
                    group_paths = [
                        f"{self._root}/{path}"
                        for path, metadata in folders.items()
                        if metadata == group_key
                    ]
                    retained = {
                        path: metadata
                        for path, metadata in folders.items()
                        if metadata != group_key
                    }
                    compacted_df = reducer(self._read_paths(table, group_paths)).hint(
                        "rebalance"
                    )
                    self._add(
                        table,
                        compacted_df,
                        group_key._replace(merges=group_key.merges + 1),
                        kept=retained,
                    )

    def discard(self) -> None:
        """Delete the directories written by this draft."""
        self._files.remove_own_paths()

    def _add(
        self,
        table: str,
        df: DataFrame,
        metadata: _FolderMetadata,
        kept: dict[str, _FolderMetadata],
    ) -> DataFrame:
        path = self._new_path(table)
        df.write.parquet(f"{self._root}/{path}", compression="zstd")
        self._tables[table] = {
            "schema": df.schema.jsonValue(),
            "folders": kept | {path: metadata},
        }
        return self._read_paths(table, [f"{self._root}/{path}"])

    def _new_path(self, table: str) -> str:
        path = self._files.own_path(f"{self._root}/{table}/").removeprefix(
            f"{self._root}/"
        )
        self._written.append(path)
        return path


class Store:
    """A set of versioned tables under ``root``. Defaults to a new, empty store in scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or scratch.new_scratch_path(spark, "store")).rstrip("/")
        self.files = FileSystem(spark, self.root)

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty version 0 if nothing has been committed."""
        return Snapshot(self, *self._newest())

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` in a single commit and read back the written rows."""
        with self.update() as draft:
            return draft.replace(table, df)

    @contextmanager
    def update(self, start_empty: bool = False) -> Iterator[Draft]:
        """Yield a draft that is committed when the block exits, or rolled back if it raises."""
        version, manifest = self._newest()
        if start_empty:
            manifest = _empty_manifest()
        draft = Draft(self, version + 1, manifest)
        try:
            yield draft
        except Exception:
            draft.discard()
            raise
        self.files.create_text(self._manifest_path(draft.version), json.dumps(manifest))

    def obsolete_paths(self) -> list[str]:
        """Return existing directories that appear in a manifest but are not used by the latest version.

        They are safe to delete once no reader uses an earlier version. Other paths under the root are never returned.
        """
        return [
            path
            for path in self._superseded(1, self.snapshot().version)
            if self.files.exists(path)
        ]

    def reclaim(self, start_version: int = 1, before: int | None = None) -> None:
        """Vacuum directories from ``start_version`` onward that version ``before`` (default: latest) no longer uses.

        Only directories written by this process are deleted. For the rest, see :meth:`obsolete_paths`.
        """
        for path in self._superseded(
            start_version, self.snapshot().version if before is None else before
        ):
            self.files.remove_if_own(path)

    def _superseded(self, start_version: int, before: int) -> list[str]:
        referenced, in_use = set(), set()
        for version in range(start_version, before + 1):
            manifest = self._manifest(version)
            in_use = Snapshot(self, version, manifest)._folders_in_use()
            referenced |= in_use | set(manifest.get("written", []))
        return sorted(f"{self.root}/{path}" for path in referenced - in_use)

    def _newest(self) -> tuple[int, dict]:
        # Versions are contiguous, so binary search finds the latest without listing potentially millions of manifests.
        def is_missing(version: int) -> bool:
            return not self.files.exists(self._manifest_path(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        version = bisect_left(range(1, upper_bound), True, key=is_missing)
        return version, self._manifest(version)

    def _manifest(self, version: int) -> dict:
        return (
            json.loads(self.files.read_text(self._manifest_path(version)))
            if version > 0
            else _empty_manifest()
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}.json"


def _empty_manifest() -> dict:
    return {"tables": {}, "marks": {}}
