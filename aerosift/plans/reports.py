"""Report measures over the gold star schema, grouped by dimension and filtered by slicers.

Every measure is derived from a few additive metrics supplied by the gold tables. This allows
measures to be computed at any grain and large tables to be pre-aggregated before being combined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, percentile_approx

from aerosift.functions.cells import MONEY_TOTAL_TYPE
from aerosift.functions.literals import literal, sql_value_at, sql_in_list, quoted
from aerosift.functions.ratios import ratio, ratio_or_zero
from aerosift.operators.calendar import build_date_dimension, rollup_by_period
from aerosift.operators.census import union_table_metrics
from aerosift.operators.dedup import top_n_per_key
from aerosift.operators.joins import (
    sum_by_group,
    join_statistics,
    union_all,
    pad_missing_groups,
)
from aerosift.operators.sketches import distinct_estimate, distinct_sketch
from aerosift.plans.gold import ROUTE_EXPR
from aerosift.sources.scratch import materialize

# Row-level expressions for each gold table's additive metrics.
BOOKING_SUMS = ("1 AS bookings", "total_payment_amount AS revenue")
PASSENGER_SUMS = ("1 AS passengers",)
FLIGHT_SUMS = (
    "1 AS flights",
    "duration_minutes AS minutes",
    "int(duration_minutes IS NOT NULL) AS timed_flights",
    "duration_anomaly_flag AS anomalies",
)

MEASURES = {
    "total_bookings": "bookings",
    "total_passengers": "passengers",
    "total_flights": "flights",
    "total_revenue": f"CAST(revenue AS {MONEY_TOTAL_TYPE})",
    "average_booking_value": ratio_or_zero("revenue", "bookings"),
    "revenue_per_passenger": ratio_or_zero("revenue", "passengers"),
    "validated_flights": "flights",
    "average_duration": ratio("minutes", "timed_flights"),
    "duration_anomalies": "anomalies",
}
KPI_CARDS = (
    "total_bookings",
    "total_passengers",
    "total_flights",
    "total_revenue",
    "average_booking_value",
    "revenue_per_passenger",
)


class Visual(NamedTuple):
    """A chart of a measure grouped by a column of its source table, or a KPI card if ``by`` is None."""

    name: str
    measure: str
    by: str | None = None


BOOKING_AXES = ("booking_date", "airline", "route", "status", "payment_category")
FLIGHT_AXES = ("airline", "route", "source", "destination")

EXECUTIVE_PAGE = (
    *(Visual(card, card) for card in KPI_CARDS),
    Visual("bookings_by_date", "total_bookings", "booking_date"),
    Visual("bookings_by_airline", "total_bookings", "airline"),
    Visual("bookings_by_route", "total_bookings", "route"),
    Visual("bookings_by_status", "total_bookings", "status"),
    Visual("revenue_by_date", "total_revenue", "booking_date"),
    Visual("revenue_by_payment_category", "total_revenue", "payment_category"),
    Visual("passengers_by_age_group", "total_passengers", "age_group"),
)
OPERATIONS_PAGE = (
    Visual("total_flights", "total_flights"),
    Visual("validated_flights", "validated_flights"),
    Visual("average_duration", "average_duration"),
    Visual("duration_anomalies", "duration_anomalies"),
    Visual("flights_by_airline", "total_flights", "airline"),
    Visual("flights_by_route", "total_flights", "route"),
    Visual("flights_by_source", "total_flights", "source"),
    Visual("flights_by_destination", "total_flights", "destination"),
    Visual("average_duration_by_airline", "average_duration", "airline"),
)


class Between(NamedTuple):
    """An inclusive range filter on a date column."""

    first: date
    last: date


# Maps each column to a filter (allowed values or a date range). Filters are combined with AND.
Selection = Mapping[str, Sequence[str] | Between]


def get_measure_exprs(*names: str) -> list[str]:
    """Return select expressions for the named ``MEASURES``. Their input metrics must already be summed."""
    return [f"{MEASURES[name]} AS {name}" for name in names]


def apply_selection(df: DataFrame, selection: Selection) -> DataFrame:
    """Filter a gold table by a selection. Pass the result to a page function to filter that page."""
    return df.filter(_build_predicate(selection))


def executive_page(
    facts: DataFrame, passengers: DataFrame, flights: DataFrame
) -> DataFrame:
    """Compute the measure values for ``EXECUTIVE_PAGE``."""
    return build_report_page(
        EXECUTIVE_PAGE,
        build_breakdown(facts, BOOKING_SUMS, BOOKING_AXES),
        build_breakdown(passengers, PASSENGER_SUMS, ["age_group"]),
        build_breakdown(flights, FLIGHT_SUMS, []),
    )


def operations_page(flights: DataFrame) -> DataFrame:
    """Compute the measure values for ``OPERATIONS_PAGE``."""
    return build_report_page(
        OPERATIONS_PAGE, build_breakdown(flights, FLIGHT_SUMS, FLIGHT_AXES)
    )


def build_breakdown(
    df: DataFrame, metric_exprs: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Explode each row's metrics into one labeled row per dimension, plus one for the grand total."""
    label_exprs = ", ".join(
        ["string(NULL)", *(f"string({quoted(column)})" for column in dimensions)]
    )
    exploded_df = df.selectExpr(
        f"posexplode(array({label_exprs})) AS (dimension, label)", *metric_exprs
    )
    return exploded_df.withColumn(
        "dimension", expr(sql_value_at([None, *dimensions], "dimension"))
    )


def build_report_page(visuals: Sequence[Visual], *breakdowns: DataFrame) -> DataFrame:
    """Return one row per ``visual`` and ``label`` in one aggregation, always including KPI cards."""
    totals = sum_by_group(
        pad_missing_groups(union_all(breakdowns), "dimension", [None]),
        ["dimension", "label"],
    )
    stack_args = ", ".join(
        f"{literal(name)}, string({literal(axis)}), double({MEASURES[measure]})"
        for name, measure, axis in visuals
    )
    return (
        totals.selectExpr(
            "*", f"stack({len(visuals)}, {stack_args}) AS (visual, axis, measure_value)"
        )
        .filter("axis <=> dimension")
        .select("visual", "label", "measure_value")
    )


def compute_kpis_by_booking_selection(
    facts: DataFrame,
    passengers: DataFrame,
    flights: DataFrame,
    selections: Mapping[str, Selection],
) -> DataFrame:
    """Compute KPIs per selection on the fact table. Filters do not propagate to the dimensions."""
    selection_totals = _aggregate_by_selection(
        facts.selectExpr("*", *BOOKING_SUMS), selections, ["bookings", "revenue"]
    )
    dimension_metrics = union_all(
        [passengers.selectExpr(*PASSENGER_SUMS), flights.selectExpr("1 AS flights")]
    )
    return join_statistics(
        selection_totals, sum_by_group(dimension_metrics)
    ).selectExpr("selection", *get_measure_exprs(*KPI_CARDS))


def compute_kpis_by_flight_selection(
    facts: DataFrame,
    passengers: DataFrame,
    flights: DataFrame,
    selections: Mapping[str, Selection],
) -> DataFrame:
    """Compute KPIs per selection on flights. Filters propagate to bookings but not to passengers."""
    flight_metrics = _with_booking_sums(
        flights.selectExpr("*", *FLIGHT_SUMS), facts, "flight_id"
    )
    metric_columns = ["bookings", "revenue", "flights", "minutes", "timed_flights"]
    passenger_totals = sum_by_group(passengers.selectExpr(*PASSENGER_SUMS))
    return join_statistics(
        _aggregate_by_selection(flight_metrics, selections, metric_columns),
        passenger_totals,
    ).selectExpr("selection", *get_measure_exprs(*KPI_CARDS, "average_duration"))


def aggregate_by_passenger_attributes(
    facts: DataFrame, passengers: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Aggregate bookings and revenue by passenger attributes, including passengers with no bookings."""
    passenger_metrics = _with_booking_sums(
        passengers, facts, "passenger_id"
    ).selectExpr(
        *group_columns,
        *PASSENGER_SUMS,
        "int(bookings > 0) AS booked_passengers",
        "bookings",
        "revenue",
    )
    return sum_by_group(passenger_metrics, group_columns).selectExpr(
        *group_columns,
        *get_measure_exprs("total_passengers"),
        "booked_passengers",
        *get_measure_exprs("total_bookings", "total_revenue"),
        *get_measure_exprs("average_booking_value", "revenue_per_passenger"),
    )


def rollup_bookings_by_period(facts: DataFrame) -> DataFrame:
    """Roll up bookings and revenue to every level of the booking date hierarchy."""
    return rollup_by_period(
        facts.selectExpr("booking_date", *BOOKING_SUMS), "booking_date"
    ).selectExpr(
        "drill_level",
        "period",
        "bookings AS booking_count",
        f"{MEASURES['total_revenue']} AS revenue",
        *get_measure_exprs("average_booking_value"),
    )


def compute_daily_traffic(flights: DataFrame) -> DataFrame:
    """Count daily departures and arrivals for years with flights, including days with no traffic."""
    departure_exprs = """date(departure_time), 1, 0, int(date(arrival_time) > date(departure_time)),
                   duration_minutes, int(duration_minutes IS NOT NULL)"""
    arrival_exprs = "date(arrival_time), 0, 1, 0, NULL, 0"
    aliases = "calendar_date, departures, arrivals, overnight_departures, minutes, timed_flights"
    flight_events = flights.selectExpr(
        f"stack(2, {departure_exprs}, {arrival_exprs}) AS ({aliases})"
    )
    daily_totals = materialize(sum_by_group(flight_events, ["calendar_date"]))
    daily_traffic = build_date_dimension(daily_totals, "calendar_date").join(
        daily_totals, "calendar_date", "left"
    )
    count_columns = ["departures", "arrivals", "overnight_departures"]
    return daily_traffic.fillna(0, subset=count_columns).selectExpr(
        "calendar_date", *count_columns, *get_measure_exprs("average_duration")
    )


def top_routes(counts_by_table: Mapping[str, DataFrame], limit: int = 10) -> DataFrame:
    """Return each table's top routes by summed ``count``, with their share of the total."""
    combined_df = union_table_metrics(
        {name: df.select("route", "count") for name, df in counts_by_table.items()}
    )
    route_counts = materialize(
        sum_by_group(combined_df.filter("route IS NOT NULL"), ["table_name", "route"])
    )
    totals = route_counts.groupBy("table_name").agg(expr("sum(count) AS total"))
    ranked_routes = top_n_per_key(
        route_counts, ["table_name"], [desc("count"), "route"], limit
    )
    return ranked_routes.join(totals, "table_name").selectExpr(
        "table_name AS ranked_by",
        "place",
        "route",
        "count AS route_count",
        f"{ratio('count', 'total')} AS share",
    )


def estimate_passengers_by_airline_and_month(facts: DataFrame) -> DataFrame:
    """Estimate distinct passengers, merging sketches for subtotals instead of re-aggregating IDs."""
    matched_bookings = facts.filter("flight_match_status = 'MATCHED'")
    monthly_sketches = matched_bookings.groupBy(
        "airline", expr("substring(booking_date, 1, 7) AS month")
    ).agg(
        expr("count(*) AS bookings"),
        distinct_sketch("passenger_id").alias("travellers"),
    )
    grouping_sets_df = monthly_sketches.selectExpr(
        """stack(4, airline, month, airline, NULL, NULL, month, NULL, NULL)
           AS (airline, booking_month)""",
        "bookings",
        "travellers",
    )
    return (
        pad_missing_groups(grouping_sets_df, "airline", [None])
        .groupBy("airline", "booking_month")
        .agg(
            expr("coalesce(sum(bookings), 0) AS booking_count"),
            distinct_estimate("travellers").alias("traveller_estimate"),
        )
    )


def estimate_route_amount_quantiles(
    payments: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate payment amount percentiles per route, within a relative ``rank_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("amount", probabilities, round(1 / rank_error))
    route_stats = payments.groupBy(expr(f"{ROUTE_EXPR} AS route")).agg(
        expr("count(*) AS payment_count"), quantiles.alias("amounts")
    )
    return route_stats.selectExpr(
        "route",
        "payment_count",
        *(
            f"amounts[{index}] AS p{percentile}"
            for index, percentile in enumerate(percentiles)
        ),
    )


def _with_booking_sums(
    dimension_df: DataFrame, facts: DataFrame, join_key: str
) -> DataFrame:
    return dimension_df.join(
        sum_by_group(facts.selectExpr(join_key, *BOOKING_SUMS), [join_key]),
        join_key,
        "left",
    )


def _aggregate_by_selection(
    df: DataFrame, selections: Mapping[str, Selection], metric_columns: Sequence[str]
) -> DataFrame:
    """Sum the metrics for every selection in one pass. Selections with no matching rows get zeros."""
    match_exprs = ", ".join(
        f"if({_build_predicate(selection)}, {literal(name)}, NULL)"
        for name, selection in selections.items()
    )
    exploded_df = df.selectExpr(
        f"explode(array({match_exprs})) AS selection", *metric_columns
    )
    matched_df = exploded_df.filter("selection IS NOT NULL")
    return sum_by_group(
        pad_missing_groups(matched_df, "selection", selections), ["selection"]
    )


def _build_predicate(selection: Selection) -> str:
    predicates = [
        (
            f"{quoted(column)} BETWEEN {literal(allowed_values.first)} AND {literal(allowed_values.last)}"
            if isinstance(allowed_values, Between)
            else f"{quoted(column)} IN {sql_in_list(allowed_values)}"
        )
        for column, allowed_values in selection.items()
    ]
    return " AND ".join(predicates) or "true"
