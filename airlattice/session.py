"""Spark session setup and tuning. Job results do not depend on these settings."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8000 bytes; this limit makes Spark generate smaller ones instead.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Split skewed join partitions even if the next operator then needs an extra shuffle.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# For text-heavy tables, whose batches and column chunks reach tens of megabytes and are copied off-heap.
SMALL_BUFFER_SETTINGS = {
    # A batch includes the row that exceeds this limit, so leave headroom for most batches to fit a 4 MiB buffer.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Each vectored I/O thread retains a native buffer the size of the largest chunk it has read.
    "parquet.hadoop.vectored.io.enabled": "false",
}

SETTINGS = {
    **CODEGEN_SETTINGS,
    **SKEW_JOIN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Route totals are small but compute-intensive, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Many jobs begin with the same stages; this lets them share the compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("airlattice").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply defaults like `unless_set`, but for the rest of the session, so they cover DataFrames evaluated later."""
    with _lock:
        for name, value in settings.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already explicitly configured on the session."""
    with _lock:
        applied = [
            name
            for name in settings
            if _setting_ref_counts[spark, name] or spark.conf.get(name, None) is None
        ]
        for name in applied:
            if not _setting_ref_counts[spark, name]:
                spark.conf.set(name, settings[name])
            _setting_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        with _lock:
            for name in applied:
                _setting_ref_counts[spark, name] -= 1
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    spark.conf.unset(name)
