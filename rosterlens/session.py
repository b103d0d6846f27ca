"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect results, so the library works with any session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, so have Spark fall back to smaller generated methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every expression takes longer than running a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CONCURRENT_JOBS = 6


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("rosterlens").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session config value and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Jobs inherit the caller's job group and context variables. The first failure is raised after all jobs finish.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
