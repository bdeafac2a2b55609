"""Spark session setup and helpers for concurrent job submission."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Acts as the minimum split size per scan task; JSON compresses 10x or more.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # Duplicate keys are valid JSON; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default SQL settings that the jobs expect, without overriding existing values."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def with_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Apply `defaults` to any unset SQL settings for the duration of the `with` block."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def start_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a session; set master, memory and shuffle partitions via spark-submit or `settings`."""
    builder = (
        SparkSession.builder.appName("syllabase")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Many steps share the same decoding code; the default cache size would force recompilation.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=settings or {})
    )
    return apply_defaults(builder.getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that they share the cluster; return their results.

    Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [_submit(pool, spark, step) for step in steps]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, step: Callable[[], object]) -> Iterator[None]:
    """Run `step` in a background thread during the `with` block and wait for it on exit."""
    with ThreadPoolExecutor(1) as pool:
        future = _submit(pool, spark, step)
        yield
    future.result()


def _submit(
    pool: ThreadPoolExecutor, spark: SparkSession, step: Callable[[], object]
) -> Future:
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
