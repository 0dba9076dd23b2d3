"""Metrics for the executive and flight operations dashboards."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aerosift.operators.calendar import build_date_dimension
from aerosift.plans import reports
from aerosift.plans.gold import with_flight_details
from aerosift.plans.layers import Layers
from aerosift.plans.reports import Between, Selection
from aerosift.queries.gold import dim_flights

# The saved slicer settings: the two largest airlines, the main season and the trunk route.
_AIRLINES = ("Veldrani Air", "Kestavo Wings")
_DATE_RANGE = Between(date(2025, 3, 1), date(2025, 8, 31))
_ROUTES = ("QXA->XXA", "XXA->QXA")
_PAID_CATEGORIES = ("SINGLE_PAYMENT", "MULTIPLE_PAYMENTS")


def _with_combined_selection(**selections: Selection) -> dict[str, Selection]:
    combined = {
        column: allowed
        for selection in selections.values()
        for column, allowed in selection.items()
    }
    return {**selections, "combined": combined}


BOOKING_SELECTIONS = _with_combined_selection(
    airline={"airline": _AIRLINES},
    dates={"booking_date": _DATE_RANGE},
    route={"route": _ROUTES},
    category={"payment_category": _PAID_CATEGORIES},
)
FLIGHT_SELECTIONS = _with_combined_selection(
    airline={"airline": _AIRLINES},
    dates={"flight_date": _DATE_RANGE},
    route={"route": _ROUTES},
)


def executive_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all executive dashboard metrics: bookings, passengers and revenue."""
    return executive_dashboard_under_slicers(spark, folder, selection={})


def flight_operations_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all operations dashboard metrics: flights, durations and anomalies."""
    return reports.operations_page(dim_flights(spark, folder))


def executive_dashboard_under_slicers(
    spark: SparkSession,
    folder: str,
    selection: Selection = BOOKING_SELECTIONS["combined"],
) -> DataFrame:
    """Compute executive metrics for selected bookings. Passengers and flights are unfiltered."""
    layers = Layers.for_reports(spark, folder, "clean_flights")
    columns = sorted({*reports.BOOKING_AXES, *selection, "total_payment_amount"})
    facts = reports.apply_selection(layers.facts(*columns), selection)
    return reports.executive_page(
        facts, layers["dim_passengers"], layers["dim_flights"]
    )


def flight_operations_under_slicers(
    spark: SparkSession, folder: str, selection: Selection = FLIGHT_SELECTIONS["dates"]
) -> DataFrame:
    """Compute operations metrics for selected flights. Anomaly thresholds use all flights."""
    return reports.operations_page(
        reports.apply_selection(dim_flights(spark, folder), selection)
    )


def kpis_under_booking_slicers(
    spark: SparkSession,
    folder: str,
    selections: Mapping[str, Selection] = BOOKING_SELECTIONS,
) -> DataFrame:
    """Compute KPIs for each booking selection. Passenger and flight totals are unfiltered."""
    layers = Layers.for_reports(spark, folder, "clean_flights")
    filter_columns = {
        column for selection in selections.values() for column in selection
    }
    facts = layers.facts(*sorted(filter_columns | {"total_payment_amount"}))
    return reports.compute_kpis_by_booking_selection(
        facts, layers["dim_passengers"], layers["dim_flights"], selections
    )


def kpis_under_flight_slicers(
    spark: SparkSession,
    folder: str,
    selections: Mapping[str, Selection] = FLIGHT_SELECTIONS,
) -> DataFrame:
    """Compute KPIs for each flight selection. Only the passenger total is unfiltered."""
    layers = Layers.for_reports(spark, folder, "clean_flights")
    facts = layers.facts("flight_id", "total_payment_amount")
    return reports.compute_kpis_by_flight_selection(
        facts, layers["dim_passengers"], layers["dim_flights"], selections
    )


def revenue_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate passengers, bookings and revenue by age group and gender."""
    layers = Layers.for_reports(spark, folder)
    facts = layers.facts("passenger_id", "total_payment_amount")
    return reports.aggregate_by_passenger_attributes(
        facts, layers["dim_passengers"], ["age_group", "gender"]
    )


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten routes by booking count and the top ten by flight count."""
    layers = Layers.without_amounts(spark, folder)
    flights = layers["dim_flights"]
    booking_counts = with_flight_details(
        layers["clean_bookings"].groupBy("flight_id").count(), flights
    )
    return reports.top_routes(
        {"bookings": booking_counts, "flights": flights.groupBy("route").count()}
    )


def booking_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build a date dimension covering the full years from the first booking to the last."""
    return build_date_dimension(
        Layers.without_amounts(spark, folder)["clean_bookings"], "booking_date"
    )


def date_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up bookings and revenue by booking year, quarter, month and day, with a grand total."""
    facts = Layers.for_reports(spark, folder).facts(
        "booking_date", "total_payment_amount"
    )
    return reports.rollup_bookings_by_period(facts)


def daily_flight_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Count departures, arrivals and overnight flights for every calendar day."""
    return reports.compute_daily_traffic(Layers.of_folder(spark, folder)["dim_flights"])
