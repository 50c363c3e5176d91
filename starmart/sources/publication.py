"""Publish tables for external tools as plain Parquet directories at stable paths: ``<location>/<table>``."""

import logging
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.session import run_concurrently
from starmart.sources.files import FileSystem

log = logging.getLogger(__name__)

# Marks a directory as published. Parquet readers skip names that start with an underscore.
_MARKER_FILE = "_published_by_starmart"

# File names of each table published by this process, keyed by table path.
_files_written_this_run: dict[str, list[str]] = {}


def publish_tables(
    spark: SparkSession, location: str, tables: Mapping[str, DataFrame]
) -> None:
    """Stage all tables, then rename them into place. On failure, roll back to the previous tables.

    Renames are instant only on file systems with real directories. Raises ``FileExistsError`` if a target directory
    exists but was not published by this library. A replaced table is deleted if this process wrote it. Otherwise it is
    moved to ``_replaced`` for the storage owner to clean up.
    """
    fs = FileSystem(spark, location)
    for name in tables:
        if fs.exists(f"{location}/{name}") and not fs.exists(
            f"{location}/{name}/{_MARKER_FILE}"
        ):
            raise FileExistsError(f"{location}/{name} is not a published table.")
    staging_dir = fs.own_path(f"{location}/_staging-")
    archive_dir = f"{location}/_replaced/{uuid.uuid4().hex}"

    def stage_table(name: str) -> None:
        tables[name].write.parquet(f"{staging_dir}/new/{name}", compression="zstd")
        fs.create_text(f"{staging_dir}/new/{name}/{_MARKER_FILE}", "")

    renames, completed_renames = [], []
    for name in tables:
        path = f"{location}/{name}"
        if fs.exists(path):
            written_this_run = fs.names_in(path) == _files_written_this_run.get(path)
            renames.append(
                (
                    path,
                    (
                        f"{staging_dir}/old/{name}"
                        if written_this_run
                        else f"{archive_dir}/{name}"
                    ),
                )
            )
        renames.append((f"{staging_dir}/new/{name}", path))
    try:
        run_concurrently(spark, [partial(stage_table, name) for name in tables])
        for source, target in renames:
            fs.rename(source, target)
            completed_renames.append((source, target))
    except Exception:
        for source, target in reversed(completed_renames):
            fs.rename(target, source)
        fs.remove_own_paths()
        raise
    fs.remove_own_paths()
    _files_written_this_run.update(
        {f"{location}/{name}": fs.names_in(f"{location}/{name}") for name in tables}
    )
    if fs.exists(archive_dir):
        log.warning(
            "The tables of an earlier run are now in %s, which nothing reads.",
            archive_dir,
        )


def register_published_views(
    spark: SparkSession, location: str, names: list[str], database: str | None = None
) -> None:
    """Register published tables as persistent views in ``database``, or as temporary views if none is given."""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for name in names:
        view_clause = (
            f"VIEW {_quote_identifier(database)}.{_quote_identifier(name)}"
            if database
            else f"TEMPORARY VIEW {_quote_identifier(name)}"
        )
        path = FileSystem(spark, location).qualified(f"{location}/{name}")
        spark.sql(
            f"CREATE OR REPLACE {view_clause} AS SELECT * FROM parquet.{_quote_identifier(path)}"
        )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
