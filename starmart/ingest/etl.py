"""End-to-end ETL: load delivered files into the warehouse and run the business reports."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from starmart.plans.warehouse import LoadAborted, build_warehouse
from starmart.reports.script import ScriptResult, business_questions, run_script
from starmart.session import run_concurrently
from starmart.sources.exports import ParsedFiles, input_guard, scan_files
from starmart.sources.store import Snapshot, Store

log = logging.getLogger(__name__)


class EtlResult(NamedTuple):
    warehouse: Snapshot
    reports: ScriptResult


def run_etl(files_df: DataFrame, store: Store) -> EtlResult:
    """Rebuild ``store`` from the complete deliveries in ``files_df``, then run the business reports.

    A delivery with a missing, empty or unreadable collection is skipped entirely. All skipped inputs are recorded in
    the warehouse tables ``refused_deliveries``, ``unreadable_files`` and ``ignored_files``. If no delivery is
    accepted, skipped files are logged instead, ``LoadAborted`` is raised and the store is left unchanged.
    """
    scan = scan_files(files_df)
    accepted, skipped_inputs = run_concurrently(
        store.spark, [scan.accepted, lambda: _get_skipped_inputs(scan)]
    )
    try:
        warehouse = build_warehouse(store, accepted, skipped_inputs)
    except LoadAborted as exc:
        log_skipped_files(scan)
        raise LoadAborted(
            "no delivery has all three collections, readable and not empty"
        ) from exc

    def log_skipped_counts() -> None:
        for name in skipped_inputs:
            if count := warehouse.read(name).count():
                log.warning(
                    "Not everything was loaded: see the %d rows of the table %s.",
                    count,
                    name,
                )

    reports, _ = run_concurrently(
        store.spark,
        [lambda: run_script(warehouse, business_questions()), log_skipped_counts],
    )
    return EtlResult(warehouse, reports)


def log_skipped_files(scan: ParsedFiles) -> int:
    """Log a warning for each ignored or unreadable file, and return the number of unreadable files."""
    for file in scan.ignored_files.toLocalIterator():
        log.warning("File %s belongs to no collection.", file.file_id)
    unreadable_count = 0
    for file in scan.unreadable_files.toLocalIterator():
        log.warning("File %s is not one JSON array of objects.", file.file_id)
        unreadable_count += 1
    return unreadable_count


def _get_skipped_inputs(scan: ParsedFiles) -> dict[str, DataFrame]:
    return {
        "refused_deliveries": input_guard(scan.files)
        .filter("NOT accepted")
        .drop("accepted"),
        "unreadable_files": scan.unreadable_files,
        "ignored_files": scan.ignored_files,
    }
