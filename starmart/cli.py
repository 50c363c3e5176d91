"""Command-line interface. Exits with 0 on success, or 1 if inputs are rejected or a rule or SQL statement fails."""

import argparse
import inspect
import json
import logging
import os
import re
from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starmart import catalog
from starmart.ingest.etl import log_skipped_files, run_etl
from starmart.operators.constraints import IntegrityError
from starmart.plans.warehouse import LoadAborted
from starmart.reports.profile import run_all_checks
from starmart.reports.script import business_questions, run_script
from starmart.session import build_session
from starmart.sources import scratch
from starmart.sources.delivery import read_delivery
from starmart.sources.exports import scan_files
from starmart.sources.store import Store

log = logging.getLogger("starmart")

LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        _list_jobs()
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    # spark-submit sets this variable and supplies its own resource settings.
    spark = build_session(
        args.master, None if "PYSPARK_GATEWAY_PORT" in os.environ else LOCAL_SETTINGS
    )
    try:
        with scratch.released_afterwards(spark):
            return args.command(spark, args)
    except (LoadAborted, IntegrityError, FileNotFoundError, FileExistsError) as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1


def _etl(spark: SparkSession, args: argparse.Namespace) -> int:
    """load a folder of JSON files into a warehouse and answer the business questions"""
    reports = run_etl(
        read_delivery(spark, args.input), Store(spark, args.warehouse)
    ).reports
    _output_results(reports.answers, args)
    return 1 if reports.failures else 0


def _profile(spark: SparkSession, args: argparse.Namespace) -> int:
    """run the nine raw checks over a folder of JSON files"""
    scan = scan_files(read_delivery(spark, args.input))
    unreadable = log_skipped_files(scan)
    _output_results(
        {
            name: df.orderBy(1)
            for name, df in run_all_checks(scan.collections()).items()
        },
        args,
    )
    return 1 if unreadable else 0


def _sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """run a SQL script, by default the business questions, over a warehouse"""
    script = (
        args.script.read_text(encoding="utf-8") if args.script else business_questions()
    )
    result = run_script(Store(spark, args.warehouse).snapshot(), script)
    _output_results(result.answers, args)
    return 1 if result.failures else 0


def _obsolete(spark: SparkSession, args: argparse.Namespace) -> int:
    """list the folders of a warehouse that only its earlier versions use"""
    for path in Store(spark, args.warehouse).obsolete_paths():
        print(path)
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    """run one job over a folder of raw tables or a warehouse"""
    # Unwrap the job so an aborted load raises instead of returning an empty DataFrame.
    job = inspect.unwrap(catalog.get_all_jobs()[args.job])
    _output_results({args.job: job(spark, args.data_dir, **dict(args.options))}, args)
    return 0


def _list_jobs() -> None:
    for package in catalog.PACKAGES:
        print(package)
        for name, job in catalog.get_package_jobs(package).items():
            print(f"  {name:<29}{job.__doc__.splitlines()[0]}")


def _output_results(results: Mapping[str, DataFrame], args: argparse.Namespace) -> None:
    for name, df in results.items():
        if args.output:
            df.write.parquet(f"{args.output}/{name}")
        else:
            print(name)
            df.show(args.rows, truncate=False)


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, reading the value as an ISO date or JSON and falling back to a string."""
    name, value = text.split("=", 1)
    if re.fullmatch(r"\d{4}-\d\d-\d\d", value):
        return name, date.fromisoformat(value)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="A brokerage data warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("jobs", help="list all jobs").set_defaults(command=None)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--output",
            help="write each result as Parquet under this folder instead of showing it",
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="rows to show per result (default: 50)"
        )
        return subparser

    etl_parser = add_command("etl", _etl)
    etl_parser.add_argument("input")
    etl_parser.add_argument("warehouse")
    add_command("profile", _profile).add_argument("input")
    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("--script", type=Path)
    add_command("obsolete", _obsolete).add_argument("warehouse")
    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=sorted(catalog.get_all_jobs()), metavar="job"
    )
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "options", nargs="*", type=_parse_option, metavar="name=value"
    )
    return parser
