"""Helpers for inspecting Spark shuffle metrics."""

from __future__ import annotations

from contextlib import AbstractContextManager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from aerosift.session import session_settings


def disable_broadcast_joins(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that disables automatic broadcast joins."""
    return session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_max_shuffle_rows(executed_df: DataFrame, column: str) -> int:
    """Return the row count of the largest shuffle that includes the column."""
    return _get_max_shuffle_metric(executed_df, column, "shuffleRecordsWritten")


def get_max_shuffle_bytes(executed_df: DataFrame, column: str) -> int:
    """Return the compressed size in bytes of the largest shuffle that includes the column."""
    return _get_max_shuffle_metric(executed_df, column, "shuffleBytesWritten")


def get_total_shuffle_rows(spark: SparkSession) -> int:
    """Return the total rows shuffled by a local session, including for intermediate results."""
    executor_sources = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    return (
        executor_sources.head()
        .metricRegistry()
        .counter("shuffleRecordsWritten")
        .getCount()
    )


def _get_max_shuffle_metric(executed_df: DataFrame, column: str, metric: str) -> int:
    def get_subtree_max(node: JavaObject) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_subtree_max(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return get_subtree_max(node.plan())
        sizes = [
            get_subtree_max(node.children().apply(n))
            for n in range(node.children().size())
        ]
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            sizes.append(node.metrics().apply(metric).value())
        return max(sizes, default=0)

    return get_subtree_max(executed_df._jdf.queryExecution().executedPlan())
