"""Drill-down queries for the rows and keys flagged by profiling and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerosift.plans import investigations
from aerosift.plans.layers import Layers
from aerosift.sources.tables import TableFolder


def duplicate_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate business keys in the raw tables, with the columns whose values conflict."""
    return investigations.find_duplicate_key_conflicts(TableFolder(spark, folder))


def exact_duplicate_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """List raw bookings that are exact duplicates, each with its duplicate group."""
    return investigations.find_exact_duplicate_bookings(
        TableFolder(spark, folder)["raw_bookings"]
    )


def dependency_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List prefixes, passports, seats and bookings with conflicting airlines, holders or states."""
    return investigations.dependency_violations(TableFolder(spark, folder))


def raw_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """List raw payments more than three sample standard deviations above the overall mean."""
    return investigations.find_raw_amount_outliers(
        TableFolder(spark, folder)["raw_payments"]
    )


def raw_route_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """List raw payments more than three sample standard deviations above a route's mean."""
    return investigations.find_raw_route_amount_outliers(TableFolder(spark, folder))


def route_payment_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """List clean payments more than three standard deviations above their route's mean."""
    return investigations.find_route_payment_outliers(
        Layers.for_reports(spark, folder, "clean_flights")
    )


def passport_conflict_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group passengers connected by shared passports, so that each group is resolved once."""
    bookings = Layers.without_amounts(spark, folder)["clean_bookings"]
    return investigations.find_passport_conflict_groups(bookings)
