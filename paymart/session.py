"""Helpers for creating a Spark session and sharing it between jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# One account can hold a third of the facts, so split skewed join partitions even if that adds a
# shuffle. Opening a warehouse or a snapshot also applies this to a caller-provided session.
SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
SETTINGS = {
    **SKEW_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Avoid sorting by using a shuffled hash join when AQE finds every partition of one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A load runs many short, similar queries: cache their generated code, and avoid the JVM calls
    # that record the Python call site of each column expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each application serves a single user, so sessions do not need isolated class loaders.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

_settings_lock = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("paymart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply any `settings` not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session, unsetting them on exit."""
    with _settings_lock:
        applied_keys = apply_default_settings(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    All jobs finish before the first error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
