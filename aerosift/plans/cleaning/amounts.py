"""Imputation values for payments: mean amounts and the most frequent payment method.

Means include every numeric raw amount, even from payments that cleaning rejects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from aerosift.functions.cells import EXACT_DECIMAL_TYPE, as_decimal, strip_columns
from aerosift.model import FLIGHTS
from aerosift.operators.dedup import last_value_per_key
from aerosift.operators.imputation import (
    mode_from_counts,
    impute_hierarchical_mean,
    mean_rounded_to_cents,
)
from aerosift.operators.joins import sum_by_group, lookup
from aerosift.sources.scratch import materialize


def aggregate_amounts(
    raw_payments: DataFrame, group_column: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate payments by the stripped value of ``group_column``.

    Returns the row count (``payments``) and the count (``n``) and sum (``total``) of valid amounts.
    """
    stripped = strip_columns(raw_payments, [group_column, "amount"])
    return (
        stripped.withColumn("amount", as_decimal("amount", EXACT_DECIMAL_TYPE))
        .groupBy(*scope, group_column)
        .agg(
            expr("count(*) AS payments"),
            expr("count(amount) AS n"),
            expr("sum(amount) AS total"),
        )
    )


def get_flight_routes(raw_flights: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each flight's ``route``, using the unnormalized airports from its last raw row."""
    routes = strip_columns(raw_flights, ["flight_id"]).withColumn(
        "route", struct("source", "destination")
    )
    return last_value_per_key(routes, [*scope, "flight_id"], "route", FLIGHTS.row_id)


def estimate_booking_amounts(
    bookings: DataFrame,
    booking_totals: DataFrame,
    routes: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Estimate missing or invalid amounts per booking from the flight mean, else the route mean.

    ``bookings`` must be clean, and ``booking_totals`` is ``aggregate_amounts`` by booking id.
    """
    flight_keys = [*scope, "flight_id"]
    # Materialize after the join so it can reuse the aggregation's shuffle. Materializing the
    # totals first would lose their partitioning.
    booking_amounts = materialize(
        bookings.filter("flight_id IS NOT NULL").join(
            booking_totals, [*scope, "booking_id"]
        )
    )
    flight_totals = lookup(
        sum_by_group(booking_amounts.select(*flight_keys, "total", "n"), flight_keys),
        routes,
        flight_keys,
    )
    levels = {
        "PAYMENT_AMOUNT_FLIGHT_MEAN": flight_keys,
        "PAYMENT_AMOUNT_ROUTE_MEAN": [*scope, "route"],
    }
    flight_estimates = impute_hierarchical_mean(
        flight_totals, flight_totals, levels
    ).drop("route", "total", "n")
    bookings_to_impute = booking_amounts.filter("payments > n").select(
        *flight_keys, "booking_id"
    )
    return lookup(bookings_to_impute, flight_estimates, flight_keys).drop("flight_id")


def compute_payment_defaults(
    raw_payments: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean amount (``overall_mean``) and most frequent method (``usual_method``)."""
    method_totals = aggregate_amounts(raw_payments, "payment_method", scope)
    return method_totals.groupBy(*scope).agg(
        mean_rounded_to_cents("total", "n").alias("overall_mean"),
        mode_from_counts("payment_method", "payments").alias("usual_method"),
    )
