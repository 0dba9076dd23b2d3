"""Keep the earliest-loaded record per flight across deliveries, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from aerosift.model import FLIGHTS
from aerosift.plans.cleaning.base import strip_raw_rows
from aerosift.plans.cleaning.flights import validate_flights
from aerosift.sources.tables import Tables
from aerosift.sources.warehouse import Transaction, Warehouse
from aerosift.streaming.increments import POLL_SECONDS, KeyedTable, start_merge_stream

FIRST_FLIGHTS = KeyedTable("first_flights", "flight_id")


def keep_first_flights(
    raw_flights: DataFrame,
    references: Tables,
    warehouse: Warehouse,
    poll_seconds: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Upsert each flight's first-row validation result and duplicate count into ``first_flights``.

    Every row is validated as if it were the first for its flight id, so a late-arriving row that
    is earlier in load order can simply replace the stored one.
    """

    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        flights_df = strip_raw_rows(batch_df, FLIGHTS).filter("flight_id IS NOT NULL")
        validated_df = validate_flights(
            flights_df.withColumn("is_repeat", lit(False)), references
        ).selectExpr(
            "flight_id",
            "row_id AS raw_flight_id",
            "0L AS collision_count",
            "coalesce(issue_category, 'clean') AS outcome",
            "if(issue_category IS NULL, airline, NULL) AS airline",
            "if(issue_category IS NULL, duration_minutes, NULL) AS duration_minutes",
        )
        first_flights_df = (
            FIRST_FLIGHTS.with_stored(validated_df, transaction)
            .groupBy("flight_id")
            .agg(
                expr("min(raw_flight_id) AS raw_flight_id"),
                expr("sum(collision_count + 1) - 1 AS collision_count"),
                expr(
                    "min_by((outcome, airline, duration_minutes), raw_flight_id) AS verdict"
                ),
            )
        )
        FIRST_FLIGHTS.upsert(
            transaction, first_flights_df.selectExpr("* EXCEPT (verdict)", "verdict.*")
        )

    return start_merge_stream(
        raw_flights, warehouse, FIRST_FLIGHTS.name, merge_batch, poll_seconds
    )
