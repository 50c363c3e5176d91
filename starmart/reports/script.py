"""Run Spark SQL scripts against a stored warehouse."""

import logging
import re
from dataclasses import dataclass
from functools import partial
from importlib import resources
from itertools import groupby

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
)

from starmart.operators.ordered import add_surrogate_key
from starmart.operators.reshape import (
    CELL_SCHEMA,
    unpivot_tables,
    with_positional_names,
    no_rows,
    union_all,
)
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize
from starmart.sources.store import Snapshot

log = logging.getLogger(__name__)

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"'(?:\\.|[^'\\])*'|\"(?:\\.|[^\"\\])*\"|`[^`]*`"
_STATEMENT_PATTERN = re.compile(
    rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", re.DOTALL
)
_NAME_PATTERN = re.compile(r"^\s*--\s*name:\s*(\w+)", re.MULTILINE)
_QUERY_START_PATTERN = re.compile(
    r"[\s(]*(?:SELECT|WITH|FROM|VALUES|TABLE)\b", re.IGNORECASE
)
_DML_PATTERN = re.compile(r"\b(?:INSERT|UPDATE|DELETE|MERGE)\b", re.IGNORECASE)

LOG_SCHEMA = "statement_no int, line_no bigint, outcome string, line string"


@dataclass(frozen=True)
class QueryResult:
    """A materialized result. ``stored`` has positional column names and a ``place`` column that records row order."""

    columns: list[str]
    stored: DataFrame

    def rows(self, in_order: bool = True) -> DataFrame:
        return (
            (self.stored.orderBy("place") if in_order else self.stored)
            .drop("place")
            .toDF(*self.columns)
        )

    def lines(self) -> DataFrame:
        """Format each row as a ``line`` of text with a 1-based ``line_no``."""
        values = [
            coalesce(col(name).cast("string"), lit("NULL"))
            for name in self.stored.columns[:-1]
        ]
        numbered = add_surrogate_key(self.stored, ["place"], "line_no", stored=True)
        return numbered.select("line_no", concat_ws(" | ", *values).alias("line"))


@dataclass(frozen=True)
class ScriptResult:
    """Statement outcomes, keyed by name in script order: a query result, an error, or ``None`` if there is neither."""

    spark: SparkSession
    outcomes: dict[str, QueryResult | Exception | None]

    @property
    def answers(self) -> dict[str, DataFrame]:
        return {name: result.rows() for name, result in self._only(QueryResult).items()}

    @property
    def failures(self) -> dict[str, Exception]:
        return self._only(Exception)

    def cells(self) -> DataFrame:
        """Unpivot all query results into a single DataFrame with one row per cell."""
        results = {
            name: result.rows(in_order=False)
            for name, result in self._only(QueryResult).items()
        }
        if not results:
            return no_rows(self.spark, f"report string, {CELL_SCHEMA}")
        return unpivot_tables(results, "report", stored=True)

    def log(self) -> DataFrame:
        """Build the log (``LOG_SCHEMA`` plus ``error``). Line 0 of a statement is its header; result rows follow."""

        def build_header(line: str | None = None) -> DataFrame:
            return (
                self.spark.range(0, 1, numPartitions=1)
                .toDF("line_no")
                .withColumn("line", lit(line))
            )

        def build_entry(outcome: QueryResult | Exception | None) -> DataFrame:
            if isinstance(outcome, Exception):
                return build_header().withColumns(
                    {"outcome": lit("failed"), "error": lit(str(outcome))}
                )
            if outcome is None or outcome.stored.isEmpty():
                return build_header().withColumns(
                    {"outcome": lit("no_rows"), "error": lit(None)}
                )
            lines = build_header(" | ".join(outcome.columns)).union(outcome.lines())
            return lines.withColumns({"outcome": lit("rows"), "error": lit(None)})

        numbered = enumerate(self.outcomes.values(), start=1)
        entries = [
            build_entry(outcome).withColumn("statement_no", lit(number))
            for number, outcome in numbered
        ]
        return union_all([no_rows(self.spark, f"{LOG_SCHEMA}, error string"), *entries])

    def _only(self, outcome_type: type) -> dict:
        return {
            name: outcome
            for name, outcome in self.outcomes.items()
            if isinstance(outcome, outcome_type)
        }

    def raise_failures(self) -> None:
        if self.failures:
            raise ExceptionGroup(
                f"statements failed: {', '.join(self.failures)}",
                list(self.failures.values()),
            )


def business_questions() -> str:
    """Load the SQL script for the ten business questions."""
    return (
        resources.files(__package__)
        .joinpath("business_questions.sql")
        .read_text(encoding="utf-8")
    )


def largest_trades() -> str:
    """Load a sample SQL script that lists all buys and then all sells, largest first."""
    return (
        resources.files(__package__)
        .joinpath("largest_trades.sql")
        .read_text(encoding="utf-8")
    )


def register_views(snapshot: Snapshot) -> None:
    """Register each table in the snapshot as a temp view of the same name."""
    for table in snapshot.tables:
        snapshot.read(table).createOrReplaceTempView(table)


def split_script(script: str) -> dict[str, str]:
    """Split a script into statements, named by their ``-- name:`` comment or else by their number.

    A duplicate name is logged as a warning and suffixed with the statement number.
    """
    statements: dict[str, str] = {}
    for sql in _STATEMENT_PATTERN.findall(script):
        if re.sub(_COMMENT_PATTERN, "", sql, flags=re.DOTALL).strip():
            name_match = _NAME_PATTERN.search(sql)
            number = len(statements) + 1
            name = name_match[1] if name_match else f"statement_{number}"
            while name in statements:
                log.warning(
                    "Statement %d repeats the name %s, and is called %s_%d.",
                    number,
                    name,
                    name,
                    number,
                )
                name = f"{name}_{number}"
            statements[name] = sql.strip()
    return statements


def run_script(snapshot: Snapshot, script: str) -> ScriptResult:
    """Run every statement, recording planning and execution errors without stopping the script.

    Each statement sees the effects of all earlier statements and no later ones. Consecutive queries run concurrently.
    """
    spark = snapshot.spark
    register_views(snapshot)

    def run_statement(name: str, sql: str) -> QueryResult | Exception | None:
        try:
            return _materialize_result(spark.sql(sql))
        except (PySparkException, Py4JJavaError) as error:
            log.error("Statement %s failed: %s", name, error)
            return error

    statements, outcomes = split_script(script), []
    for is_read_only, group in groupby(
        statements.items(), lambda statement: _is_read_only(statement[1])
    ):
        actions = [partial(run_statement, *statement) for statement in group]
        outcomes += (
            run_concurrently(spark, actions)
            if is_read_only
            else [action() for action in actions]
        )
    return ScriptResult(spark, dict(zip(statements, outcomes)))


def _is_read_only(statement: str) -> bool:
    """Return whether a statement is definitely read-only. All others run sequentially, which is always safe."""
    stripped_sql = re.sub(
        f"{_COMMENT_PATTERN}|{_QUOTED_PATTERN}", " ", statement, flags=re.DOTALL
    )
    return bool(_QUERY_START_PATTERN.match(stripped_sql)) and not _DML_PATTERN.search(
        stripped_sql
    )


def _materialize_result(result: DataFrame) -> QueryResult | None:
    if not result.columns:
        return None
    # Sorted results are range-partitioned, so the generated ids preserve the sort order.
    indexed = with_positional_names(result).withColumn(
        "place", monotonically_increasing_id()
    )
    return QueryResult(result.columns, materialize(indexed, "answer"))
