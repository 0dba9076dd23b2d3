"""Queries for the gold star schema, its integrity checks and its CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerosift.jobs import export
from aerosift.jobs import gold as job
from aerosift.plans import gold
from aerosift.plans.layers import Layers
from aerosift.sources.scratch import materialize, create_scratch_folder
from aerosift.sources.warehouse import Warehouse


def dim_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flight dimension, with routes, dates and a duration anomaly flag."""
    flights = Layers.of_folder(spark, folder)["clean_flights"]
    return gold.dim_flights(
        materialize(flights.select(*gold.CLEAN_INPUTS["clean_flights"]))
    )


def dim_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the passenger dimension, with age groups and without names or contact details."""
    return Layers.of_folder(spark, folder)["dim_passengers"]


def booking_payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payment count, total and methods per booking, including unpaid bookings."""
    return Layers.for_reports(spark, folder)["booking_payment_summary"]


def fact_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the booking fact table, enriched with flight details, passenger age and payments."""
    layers = Layers.for_reports(spark, folder, "clean_flights", "clean_passengers")
    return layers.fact_bookings(read_whole=True)


def duration_anomaly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize flight durations: mean, standard deviation, thresholds and anomaly rate."""
    return gold.summarize_duration_anomalies(dim_flights(spark, folder))


def gold_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check that gold keys are unique, and that gold accounts for every clean payment."""
    layers = Layers.for_gold_checks(spark, folder)
    return gold.check_gold_integrity(
        gold.summarize_clean_payments(layers), gold.summarize_gold_tables(layers)
    )


def rebuild_gold_layer(
    spark: SparkSession, folder: str, num_builds: int = 2
) -> DataFrame:
    """Build and rebuild the gold layer in a temporary warehouse; summarize the published tables."""
    clean_tables = Layers.for_gold_checks(spark, folder)
    warehouse = Warehouse.temporary(spark)
    for _ in range(num_builds):
        job.rebuild_gold_layer(clean_tables, warehouse).require()
    return gold.summarize_gold_tables(warehouse.snapshot()).select(
        "table_name", "row_count", "key_count", "flagged_count", "payment_total"
    )


def export_reporting_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the reporting CSVs to a scratch folder, then read them back and summarize them."""
    exports = export.build_reporting_exports(Layers.for_reports(spark, folder))
    return export.summarize_exports(
        export.export_csv(spark, exports, create_scratch_folder(spark, "export"))
    )
