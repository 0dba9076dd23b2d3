"""Weekly data-quality metrics for incoming bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from aerosift.functions.cells import parse_date, strip_columns
from aerosift.plans.validation import UNEXPECTED_STATUS
from aerosift.session import session_settings
from aerosift.sources.warehouse import Warehouse
from aerosift.streaming.increments import POLL_SECONDS, start

WEEKLY_QUALITY = "weekly_booking_quality"
LATE_AFTER_DAYS = 60
STATE_PARTITIONS = 4


def compute_weekly_quality(
    raw_bookings: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Aggregate batch or streaming quality metrics by booking week. Weeks start on Monday."""
    stripped_df = strip_columns(raw_bookings, ["booking_id", "booking_date", "status"])
    parsed_df = stripped_df.withColumn("booked_on", parse_date("booking_date"))
    delay_expr = "datediff(date(ingestion_timestamp), booked_on)"
    return parsed_df.groupBy(expr("trunc(booked_on, 'week') AS week_start")).agg(
        expr("count(*) AS row_count"),
        expr("count_if(booking_id IS NULL) AS missing_ids"),
        expr(f"count_if({UNEXPECTED_STATUS}) AS unexpected_statuses"),
        expr(f"count_if({delay_expr} > {late_after_days}) AS late_rows"),
        expr(f"count_if({delay_expr} < 0) AS future_rows"),
    )


def monitor_quality(
    raw_bookings: DataFrame,
    warehouse: Warehouse,
    poll_seconds: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Maintain ``weekly_booking_quality``. Late rows update their booking week, however old.

    The state store holds only one row per week, so every micro-batch publishes all weeks, and
    the write is idempotent. No watermark is used because one mistyped year could advance it
    far enough to drop all valid rows.
    """

    def publish_batch(metrics_df: DataFrame, _: int) -> None:
        warehouse.publish({WEEKLY_QUALITY: metrics_df})

    writer = (
        compute_weekly_quality(raw_bookings)
        .writeStream.outputMode("complete")
        .foreachBatch(publish_batch)
    )
    # The query captures this setting at startup and writes a state file per partition per batch.
    with session_settings(
        warehouse.spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    ):
        return start(writer, warehouse, WEEKLY_QUALITY, poll_seconds)
