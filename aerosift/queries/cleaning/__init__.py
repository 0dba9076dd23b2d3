"""Queries for the clean tables, quarantined rows and the cleaning audit log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from aerosift.concurrency import run_concurrently
from aerosift.errors import NoSuccessfulRunError
from aerosift.model import BOOKINGS, ENTITIES, FLIGHTS, PASSENGERS, PAYMENTS, Entity
from aerosift.operators.census import union_table_metrics
from aerosift.operators.joins import sum_by_group
from aerosift.plans import validation
from aerosift.plans.cleaning import CleaningPlan
from aerosift.plans.layers import Layers
from aerosift.sources.scratch import materialize
from aerosift.sources.tables import TableFolder, overlay
from aerosift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def clean_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flight's first record as a typed row, if it has an airline, times and route."""
    return _get_accepted_rows(
        CleaningPlan(TableFolder(spark, folder), fill_payments=False), FLIGHTS
    )


def clean_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each passenger's first record as a typed row, if its age and birth date are valid."""
    return _get_accepted_rows(
        CleaningPlan(TableFolder(spark, folder), fill_payments=False), PASSENGERS
    )


def clean_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate bookings to one typed row each, ranking by date, status and load order."""
    return _get_accepted_rows(
        CleaningPlan(TableFolder(spark, folder), fill_payments=False), BOOKINGS
    )


def clean_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per payment id, with missing ids, amounts and methods filled in."""
    return _get_accepted_rows(_build_payment_cleaning(spark, folder), PAYMENTS)


def impute_payment_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Impute each missing or invalid amount with the flight, route or overall mean."""
    return (
        _build_payment_cleaning(spark, folder)
        .payments.estimates()
        .selectExpr(
            f"row_id AS {PAYMENTS.row_id}",
            "estimate AS imputed_amount",
            "level AS rule_identifier",
        )
    )


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rejected raw row with its first failed rule and original payload."""
    return CleaningPlan(TableFolder(spark, folder)).quarantine()


def audit_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit log of values imputed or corrected and conflicts resolved by cleaning."""
    return (
        _build_payment_cleaning(spark, folder)
        .audit()
        .select(
            "entity_name",
            "row_id",
            "rule_identifier",
            "record_identifier",
            "action",
            "before_value",
            "after_value",
            "confidence",
        )
    )


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile clean plus quarantined row counts against raw counts, per entity and run."""
    layers = Layers.without_amounts(spark, folder)
    _, quarantine = run_concurrently(
        spark,
        lambda: layers.keep(**{entity.clean_table: ["run_id"] for entity in ENTITIES}),
        lambda: materialize(
            layers.cleaning.quarantine().select("entity_name", "run_id")
        ),
    )
    return validation.reconcile_layers(layers, quarantine)


def _build_payment_cleaning(spark: SparkSession, folder: str) -> CleaningPlan:
    """Build a cleaning plan that keeps only the booking columns needed to impute payments."""
    return CleaningPlan(TableFolder(spark, folder), booking_columns=())


def _get_accepted_rows(plan: CleaningPlan, entity: Entity) -> DataFrame:
    accepted = plan.accepted(entity)
    business_columns = accepted.columns[accepted.columns.index(entity.key) :]
    return accepted.select(*business_columns, "run_id", "source_row_num")
