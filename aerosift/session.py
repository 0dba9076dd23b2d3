"""Create and configure the Spark session for aerosift jobs."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# These settings affect performance only, never results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # With thousands of partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.parquet.compression.codec": "zstd",
    # Approximate Parquet compression ratio for text, needed for broadcast size estimates.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Hash joins avoid a sort. AQE uses them only when every partition is within this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full job has several hundred codegen stages and repeats them for every delivery.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied to writes in any session, to avoid broadcasting tables that are small only when
# compressed and to clean up shuffle files.
WRITE_SETTINGS = {
    "spark.sql.sources.fileCompressionFactor": SETTINGS[
        "spark.sql.sources.fileCompressionFactor"
    ],
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_WRITERS_LOCK = threading.Lock()
_writer_counts: Counter[str] = Counter()
_restore_stacks: dict[str, ExitStack] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``SETTINGS`` and any overrides. Omit ``master`` on a cluster."""
    builder = SparkSession.builder.appName("aerosift").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def writing(spark: SparkSession) -> Iterator[None]:
    """Apply ``WRITE_SETTINGS`` until all concurrent writes in the session have finished."""
    session_id = spark._jsparkSession.sessionUUID()
    with _WRITERS_LOCK:
        if not _writer_counts[session_id]:
            _restore_stacks[session_id] = ExitStack()
            _restore_stacks[session_id].enter_context(
                session_settings(spark, WRITE_SETTINGS)
            )
        _writer_counts[session_id] += 1
    try:
        yield
    finally:
        with _WRITERS_LOCK:
            _writer_counts[session_id] -= 1
            if not _writer_counts[session_id]:
                del _writer_counts[session_id]
                _restore_stacks.pop(session_id).close()


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, the convention used by all tables."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
