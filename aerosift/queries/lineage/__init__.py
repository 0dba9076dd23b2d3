"""Queries for the contents and ingestion lineage of the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from aerosift.plans import lineage
from aerosift.plans.cleaning import CleaningPlan
from aerosift.plans.tracing import build_booking_lineage
from aerosift.sources.tables import TableFolder
from aerosift.sources.warehouse import Warehouse


def parse_raw_values(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw numeric or datetime value as stripped text, a number and a timestamp."""
    return lineage.parse_typed_columns(TableFolder(spark, folder))


def record_hash_and_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each raw row's JSON payload and a record hash for detecting redelivered rows."""
    return lineage.compute_hashes_and_payloads(TableFolder(spark, folder))


def batch_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct ingestion batches from the raw rows to find batches with missing source lines."""
    return lineage.build_batch_manifest(TableFolder(spark, folder))


def run_ledger_report(spark: SparkSession, folder: str) -> DataFrame:
    """List ingestion runs with their row counts, repeat attempts and the next run to clean."""
    return lineage.build_run_ledger_report(TableFolder(spark, folder))


def trace_booking_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each reported booking to its source rows, with their corrections or rejection."""
    return build_booking_lineage(
        CleaningPlan(TableFolder(spark, folder), booking_columns=["passenger_id"])
    )
