"""Row-level detail reports for investigating data quality findings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from aerosift.concurrency import map_concurrently
from aerosift.functions.cells import (
    as_number,
    carrier_prefix,
    select_stripped,
    strip_columns,
    stripped,
)
from aerosift.functions.literals import literal
from aerosift.functions.payloads import content_hash
from aerosift.model import AMOUNT_SIGMAS, BOOKINGS, ENTITIES, PAYMENTS, Entity
from aerosift.operators.components import connected_components
from aerosift.operators.dedup import (
    find_dependency_violations,
    has_conflicting_values,
    find_duplicate_groups,
    find_duplicate_rows,
)
from aerosift.operators.joins import skewed_left_join, lookup, union_all
from aerosift.operators.outliers import (
    flag_outliers,
    compute_moments,
    pool_moments,
    outlier_threshold,
    mean_stddev_from_moments,
)
from aerosift.plans.gold import ROUTE_EXPR
from aerosift.sources.scratch import materialize_lookup, materialize
from aerosift.sources.tables import Tables

UNKNOWN_AIRPORT = "<unknown>"


def find_duplicate_key_rows(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return raw rows with a duplicate stripped ``business_id``. Blank IDs count as one key."""
    keyed_df = raw_df.withColumn("business_id", stripped(entity.key))
    return find_duplicate_rows(keyed_df, ["business_id"]).drop("row_count")


def summarize_key_conflicts(duplicates: DataFrame, entity: Entity) -> DataFrame:
    """Summarize ``find_duplicate_key_rows`` output per non-null key, listing conflicting columns."""
    conflict_exprs = ", ".join(
        f"if({has_conflicting_values(c)}, {literal(c)}, NULL)"
        for c in sorted(entity.cells)
    )
    return (
        duplicates.filter("business_id IS NOT NULL")
        .groupBy("business_id")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT run_id) AS run_count"),
            expr(f"min({entity.row_id}) AS first_row_id"),
            expr(f"max({entity.row_id}) AS last_row_id"),
            expr(
                f"nullif(concat_ws(', ', {conflict_exprs}), '') AS conflicting_columns"
            ),
        )
        .selectExpr(f"{literal(entity.name)} AS entity_name", "*")
    )


def find_duplicate_key_conflicts(raw_tables: Tables) -> DataFrame:
    """Union the ``summarize_key_conflicts`` results for all entities."""

    def find_entity_conflicts(entity: Entity) -> DataFrame:
        return summarize_key_conflicts(
            find_duplicate_key_rows(raw_tables[entity.raw_table], entity), entity
        )

    return union_all(
        map_concurrently(
            raw_tables["raw_flights"].sparkSession, find_entity_conflicts, ENTITIES
        )
    )


def fill_nulls_with_empty(raw_bookings: DataFrame) -> DataFrame:
    """Replace nulls with empty strings for duplicate detection, since spreadsheets treat them alike."""
    return raw_bookings.fillna("", subset=list(BOOKINGS.cells))


def find_exact_duplicate_bookings(raw_bookings: DataFrame) -> DataFrame:
    """Return raw bookings duplicated across all source columns, with each group's first row ID."""
    hashed_df = fill_nulls_with_empty(raw_bookings).withColumn(
        "content", content_hash(BOOKINGS.cells)
    )
    duplicates = find_duplicate_rows(
        hashed_df, ["content"], F.min(BOOKINGS.row_id).alias("first_row_id")
    )
    return duplicates.selectExpr(
        BOOKINGS.row_id, "first_row_id", "row_count AS group_size"
    )


def dependency_violations(raw_tables: Tables) -> DataFrame:
    """Find functional dependency violations for carrier prefixes, passports, seats and bookings."""
    flights = select_stripped(raw_tables["raw_flights"], "flight_id", "airline")
    bookings = select_stripped(raw_tables["raw_bookings"], *BOOKINGS.cells)
    dependencies = {
        "prefix_airline": (
            flights.withColumn("prefix", carrier_prefix()),
            ["prefix"],
            "airline",
        ),
        "passport_passenger": (bookings, ["passport_number"], "passenger_id"),
        "seat_passenger": (bookings, ["flight_id", "seat_number"], "passenger_id"),
        "booking_status": (bookings, ["booking_id"], "status"),
    }
    return union_all(
        find_dependency_violations(df, keys, dependent_column).selectExpr(
            f"{literal(name)} AS dependency",
            f"{keys[0]} AS key_value",
            f"string({keys[1] if keys[1:] else 'NULL'}) AS key_detail",
            f"* EXCEPT ({', '.join(keys)})",
        )
        for name, (df, keys, dependent_column) in dependencies.items()
    )


def join_payments_to_routes(clean_tables: Tables) -> DataFrame:
    """Join clean payments with a non-null amount to routes via clean bookings and flights."""
    payments = clean_tables["clean_payments"].select(
        "payment_id", "booking_id", "amount"
    )
    bookings = clean_tables["clean_bookings"].select("booking_id", "flight_id")
    flights = clean_tables["clean_flights"].select("flight_id", "source", "destination")
    booking_payments = lookup(
        payments.filter("amount IS NOT NULL"), bookings, ["booking_id"], "inner"
    )
    route_payments = lookup(booking_payments, flights, ["flight_id"], "inner")
    return route_payments.select(
        "payment_id", "booking_id", "source", "destination", "amount"
    )


def find_route_payment_outliers(clean_tables: Tables) -> DataFrame:
    """Return clean payments above their route's outlier threshold."""
    payments = materialize(join_payments_to_routes(clean_tables))
    flagged_df = flag_outliers(
        payments, "amount", AMOUNT_SIGMAS, ["source", "destination"]
    )
    return flagged_df.filter("is_outlier").selectExpr(
        *payments.columns, "mean AS route_mean", "stddev AS route_stddev"
    )


def parse_raw_amounts(raw_payments: DataFrame) -> DataFrame:
    """Parse raw payment amounts, dropping rows without a numeric amount."""
    stripped_df = strip_columns(raw_payments, ["booking_id", "amount"])
    amounts = stripped_df.select(
        PAYMENTS.row_id, "booking_id", as_number("amount").alias("amount")
    )
    return amounts.filter("amount IS NOT NULL")


def find_raw_amount_outliers(raw_payments: DataFrame) -> DataFrame:
    """Return raw payments above the outlier threshold computed over all raw amounts."""
    flagged_df = flag_outliers(
        parse_raw_amounts(raw_payments), "amount", AMOUNT_SIGMAS, sample=True
    )
    return flagged_df.filter("is_outlier").selectExpr(
        PAYMENTS.row_id,
        "booking_id",
        "amount",
        "mean AS overall_mean",
        "stddev AS overall_stddev",
    )


def find_raw_route_amount_outliers(raw_tables: Tables) -> DataFrame:
    """Return raw payments above the outlier threshold of any route they join to.

    Raw tables contain duplicate keys, so a payment counts once per matching combination of raw
    booking and raw flight. To avoid a many-to-many join fan-out, those combinations are never
    built. Instead, moments are pooled from bookings to flights to routes, and thresholds are
    joined back only for keys where at least one payment exceeds them.
    """
    payments = parse_raw_amounts(raw_tables["raw_payments"])
    booking_moments = _compute_booking_flight_moments(
        payments, raw_tables["raw_bookings"]
    )
    thresholds = _compute_route_thresholds(booking_moments, raw_tables["raw_flights"])
    stats_columns = ("route", "mean", "stddev", "threshold")
    booking_thresholds = (
        _join_above_threshold(
            booking_moments.drop("mean"), "greatest", thresholds, "flight_id"
        )
        .groupBy("booking_id", *stats_columns)
        .agg(expr("sum(booking_rows * flight_rows) AS copies"))
    )
    return _join_above_threshold(
        payments, "amount", materialize_lookup(booking_thresholds), "booking_id"
    ).selectExpr(
        PAYMENTS.row_id,
        "route",
        "amount",
        "copies",
        "mean AS route_mean",
        "stddev AS route_stddev",
    )


def _compute_booking_flight_moments(
    payments: DataFrame, raw_bookings: DataFrame
) -> DataFrame:
    """Compute payment moments per booking ID, with one row per flight ID in its raw bookings."""
    bookings = select_stripped(raw_bookings, "booking_id", "flight_id")
    booking_counts = bookings.groupBy("booking_id", "flight_id").agg(
        expr("count(*) AS booking_rows")
    )
    booking_moments = skewed_left_join(
        compute_moments(payments, "amount", ["booking_id"]),
        booking_counts,
        ["booking_id"],
    )
    return materialize(booking_moments.fillna({"booking_rows": 1}))


def _compute_route_thresholds(
    booking_moments: DataFrame, raw_flights: DataFrame
) -> DataFrame:
    """Return route statistics and the outlier threshold for each (flight ID, route) pair."""
    flights = raw_flights.fillna(UNKNOWN_AIRPORT, subset=["source", "destination"])
    flight_routes = flights.groupBy(
        stripped("flight_id").alias("flight_id"), expr(f"{ROUTE_EXPR} AS route")
    )
    flight_moments = lookup(
        pool_moments(booking_moments, ["flight_id"], "booking_rows"),
        flight_routes.agg(expr("count(*) AS flight_rows")),
        ["flight_id"],
    )
    unknown_route = f"{UNKNOWN_AIRPORT}->{UNKNOWN_AIRPORT}"
    flight_moments = materialize(
        flight_moments.fillna({"route": unknown_route, "flight_rows": 1})
    )
    route_stats = mean_stddev_from_moments(
        pool_moments(flight_moments, ["route"], "flight_rows"), ["route"], sample=True
    )
    thresholds = route_stats.withColumn(
        "threshold", expr(f"mean + {outlier_threshold(AMOUNT_SIGMAS)}")
    )
    flight_counts = flight_moments.select("flight_id", "route", "flight_rows")
    return materialize_lookup(lookup(flight_counts, thresholds, ["route"]))


def _join_above_threshold(
    df: DataFrame, value_column: str, thresholds: DataFrame, join_key: str
) -> DataFrame:
    """Join rows to the thresholds they exceed, prefiltering on each key's minimum threshold."""
    min_thresholds = thresholds.groupBy(join_key).agg(expr("min(threshold) AS _lowest"))
    candidates = lookup(
        df, min_thresholds, [join_key], "inner", match_nulls=True
    ).filter(f"{value_column} > _lowest")
    return lookup(candidates, thresholds, [join_key], "inner", match_nulls=True).filter(
        f"{value_column} > threshold"
    )


def find_passport_conflict_groups(clean_bookings: DataFrame) -> DataFrame:
    """Find connected components of passengers linked directly or transitively by shared passports.

    Passengers sharing a passport are linked to its minimum passenger ID rather than pairwise,
    so a placeholder passport number adds only one edge per passenger.
    """
    passenger_passports = materialize(
        clean_bookings.select("passenger_id", "passport_number").dropna().distinct()
    )
    shared_passports = find_duplicate_groups(
        passenger_passports, ["passport_number"], expr("min(passenger_id) AS b")
    )
    edges = lookup(
        passenger_passports, shared_passports, ["passport_number"], "inner"
    ).selectExpr("passenger_id AS a", "b")
    components = connected_components(edges).withColumnRenamed("node", "passenger_id")
    component_stats = (
        lookup(passenger_passports, components, ["passenger_id"], "inner")
        .groupBy("component")
        .agg(
            expr("min(passenger_id) AS group_id"),
            expr("count(DISTINCT passenger_id) AS group_size"),
            expr("count(DISTINCT passport_number) AS passport_count"),
        )
    )
    return lookup(components, component_stats, ["component"]).drop("component")
