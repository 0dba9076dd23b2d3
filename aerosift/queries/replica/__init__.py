"""Dry runs of replica sync and migration. The folder's replica is copied, never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerosift.concurrency import map_concurrently, run_concurrently
from aerosift.errors import Refused
from aerosift.jobs.gold import write_gold_tables
from aerosift.model import BOOKINGS, ENTITIES, FLIGHTS, GOLD_KEYS
from aerosift.operators.census import differing_rows, union_table_metrics, row_counts
from aerosift.plans import gold, lineage
from aerosift.plans.layers import Layers
from aerosift.sources.scratch import materialize
from aerosift.sources.tables import TableFolder, Tables, overlay, create_small_table
from aerosift.sources.warehouse import Warehouse


def store_core_tables(spark: SparkSession, folder: str) -> Tables:
    """Materialize the clean tables and batch manifest, and return them with the folder's tables."""
    layers = Layers.of_folder(spark, folder)
    # Cleaning already materializes the bookings for payment imputation.
    tables_to_write = [entity.clean_table for entity in ENTITIES if entity != BOOKINGS]
    with Warehouse.temporary(spark).transaction() as transaction:
        run_concurrently(
            spark,
            lambda: transaction.replace(
                "etl_batches", lineage.build_batch_manifest(layers)
            ),
            lambda: transaction.replace_all(layers, tables_to_write),
        )
    bookings = {BOOKINGS.clean_table: layers[BOOKINGS.clean_table]}
    return overlay(overlay(TableFolder(spark, folder), bookings), transaction)
