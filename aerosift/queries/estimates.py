"""Approximate queries for tables where exact aggregation is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerosift.plans import profiling, reports
from aerosift.plans.investigations import join_payments_to_routes
from aerosift.plans.layers import Layers
from aerosift.sources.tables import TableFolder


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each raw column's cardinality, per run and overall, to within about one percent."""
    return profiling.column_cardinalities(TableFolder(spark, folder))


def approx_frequent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find flights, passengers and passports that appear in at least one in 500 raw bookings."""
    return profiling.overused_keys(TableFolder(spark, folder)["raw_bookings"])


def approx_travellers_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct passengers by airline and booking month, with subtotals."""
    facts = Layers.without_amounts(spark, folder).facts(
        "airline", "booking_date", "passenger_id", "flight_match_status"
    )
    return reports.estimate_passengers_by_airline_and_month(facts)


def approx_route_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each route's amount quartiles and 99th percentile, which are robust to outliers."""
    payments = join_payments_to_routes(
        Layers.for_reports(spark, folder, "clean_flights")
    )
    return reports.estimate_route_amount_quantiles(payments)
