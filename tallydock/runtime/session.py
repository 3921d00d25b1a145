"""Spark session configuration tuned for this library's jobs.

These settings do not affect results, so the jobs can also run on an externally created session.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Per-file overhead dominates small partitioned writes, so keep AQE from coalescing them into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # The JVM does not JIT-compile methods above this size, and projections of wide feeds can exceed it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load reuses the same few hundred generated classes for every group of feeds.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Per-session stack of saved values, one per active context. The last context to exit restores the original.
_saved_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_settings_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("tallydock").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing parallelism at two tasks per core instead of one task per path.

    Safe to use concurrently from multiple threads.
    """
    with _settings_lock:
        saved_values = _saved_settings.setdefault(spark, [])
        saved_values.append(spark.conf.get(_LISTING_PARALLELISM_KEY))
        spark.conf.set(
            _LISTING_PARALLELISM_KEY,
            min(int(saved_values[-1]), 2 * spark.sparkContext.defaultParallelism),
        )
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_LISTING_PARALLELISM_KEY, saved_values.pop())
