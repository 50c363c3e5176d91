"""Create a Spark session and run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 12


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. They also run in any other session, regardless of its time zone.

    Omit ``master`` when using ``spark-submit``.
    """
    default_conf = {
        "spark.sql.session.timeZone": "UTC",
        # A load compiles several hundred classes; the default cache of 100 would recompile them per batch.
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("starmart").config(
        map=default_conf | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently to keep the cluster utilized, and return their results in input order.

    Waits for all actions to finish before raising a failure, so no writes are left in progress.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
