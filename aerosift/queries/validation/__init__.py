"""Data quality queries for the clean layer and the log tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aerosift.concurrency import run_concurrently
from aerosift.plans import validation
from aerosift.plans.layers import Layers
from aerosift.plans.validation import CHECKED_COLUMNS
from aerosift.queries import AS_OF
from aerosift.sources.scratch import materialize
from aerosift.sources.tables import TableFolder, Tables, overlay
from aerosift.sources.warehouse import Warehouse


def expected_counts_gate(
    spark: SparkSession,
    folder: str,
    expected_counts: DataFrame | None = None,
    raise_on_mismatch: bool = False,
) -> DataFrame:
    """Compare actual and expected raw row counts per run, optionally raising on a mismatch."""
    count_comparison = validation.compare_row_counts(
        TableFolder(spark, folder), expected_counts
    )
    if raise_on_mismatch:
        validation.require_matching_counts(count_comparison)
    return count_comparison


def flight_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check the ids, airlines, times and airports of clean flights."""
    layers = _load_with_materialized_table(spark, folder, "clean_flights")
    return validation.count_check_matches(validation.build_flight_probes(layers))


def booking_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check the ids, dates, statuses, passports, seats and contact phones of clean bookings."""
    layers = _load_with_materialized_table(spark, folder, "clean_bookings")
    return validation.count_check_matches(validation.build_booking_probes(layers))


def passenger_checks(
    spark: SparkSession, folder: str, today: date = AS_OF
) -> DataFrame:
    """Check the ids, ages, genders, contact details and birth dates of clean passengers."""
    layers = _load_with_materialized_table(spark, folder, "clean_passengers")
    return validation.count_check_matches(
        validation.build_passenger_probes(layers, today)
    )


def payment_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check clean payment counts per booking, and count orphans and anomalous amounts."""
    layers = Layers.of_folder(spark, folder, booking_columns=["flight_id"]).keep(
        clean_flights=("flight_id", "source", "destination"),
        clean_payments=CHECKED_COLUMNS["clean_payments"],
    )
    return validation.count_check_matches(validation.build_payment_probes(layers))


def relationship_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count matched, orphaned and missing foreign keys between clean tables."""
    return validation.check_referential_integrity(Layers.without_amounts(spark, folder))


def audit_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored audit events and distinct affected records by entity, rule and action."""
    return validation.audit_rollup(TableFolder(spark, folder)["audit_log"])


def quarantine_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and untraceable records in the quarantine table by entity and issue category."""
    return validation.summarize_quarantine(
        TableFolder(spark, folder)["quarantine_records"]
    )


def untraceable_quarantine_records(spark: SparkSession, folder: str) -> DataFrame:
    """List untraceable records in the quarantine table, with their missing lineage fields."""
    return validation.find_untraceable_records(
        TableFolder(spark, folder)["quarantine_records"]
    )


def payment_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the clean bookings by their number of payments, to show how common instalments are."""
    return validation.compute_payment_count_distribution(
        Layers.without_amounts(spark, folder)
    )


def _load_with_materialized_table(
    spark: SparkSession, folder: str, table_name: str
) -> Tables:
    layers = Layers.without_amounts(spark, folder)
    return overlay(
        layers,
        {
            table_name: materialize(
                layers[table_name].select(*CHECKED_COLUMNS[table_name])
            )
        },
    )
