"""Rebuild the gold reporting tables and publish them only after they pass validation."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from aerosift.concurrency import run_concurrently
from aerosift.errors import DataQualityError
from aerosift.functions.literals import literal
from aerosift.plans import gold
from aerosift.session import utc_now
from aerosift.sources.scratch import materialize
from aerosift.sources.tables import Tables
from aerosift.sources.warehouse import Transaction, Warehouse

BUILD_LOG_TABLE = "gold_builds"

# Flight dimensions written before duration anomaly detection was added lack these columns.
ANOMALY_COLUMNS = "duration_anomaly_flag int, duration_anomaly_reason string"
ANOMALY_DEFAULTS = {"duration_anomaly_flag": "0"}


class GoldValidationResult(NamedTuple):
    """Results of ``summarize_gold_tables`` and ``check_gold_integrity``, plus any failed checks."""

    census: DataFrame
    integrity: DataFrame
    failed_checks: list[str]

    @property
    def passed(self) -> bool:
        return not self.failed_checks

    def require(self) -> None:
        if self.failed_checks:
            raise DataQualityError(
                f"the gold tables fail {', '.join(self.failed_checks)}"
            )


def rebuild_gold_layer(
    clean_tables: Tables, warehouse: Warehouse, *, strict: bool = False
) -> GoldValidationResult:
    """Rebuild and validate all four gold tables, publishing them atomically if they pass.

    If validation fails, the previous tables stay visible. Either outcome is logged to
    ``gold_builds``. A ``strict`` rebuild also fails on payments with no matching booking.
    Publishing overwrites each table's schema, so it creates missing tables and adds the anomaly
    columns to an older flight dimension.
    """
    with warehouse.transaction() as transaction:
        write_gold_tables(clean_tables, transaction)
        validation = validate_gold_tables(clean_tables, transaction, strict=strict)
        if not validation.passed:
            transaction.roll_back()
        log_entry_df = validation.integrity.selectExpr(
            f"{literal(utc_now())} AS built_at",
            f"{validation.passed} AS published",
            f"string({literal(', '.join(validation.failed_checks) or None)}) AS failed_checks",
            "*",
        )
        transaction.append(BUILD_LOG_TABLE, log_entry_df)
    return validation


def write_gold_tables(clean_tables: Tables, transaction: Transaction) -> None:
    """Write the dimensions and payment summary, then build the fact table from them."""
    bookings_df = clean_tables["clean_bookings"]
    payment_totals_df = gold.aggregate_payments_by_booking(
        clean_tables["clean_payments"]
    )
    fact_inputs = {
        "dim_flights": gold.dim_flights(clean_tables["clean_flights"]),
        "dim_passengers": gold.dim_passengers(clean_tables["clean_passengers"]),
        "booking_payment_summary": gold.booking_payment_summary(
            bookings_df, payment_totals_df
        ),
    }
    transaction.replace_all(
        {name: gold.require_no_pii(fact_inputs[name]) for name in fact_inputs}
    )
    flights_df, passengers_df, payment_summary_df = (
        transaction[name] for name in fact_inputs
    )
    # Unmatched bookings count as unpaid, so drop unpaid summaries to avoid shuffling them.
    paid_df = payment_summary_df.filter("payment_count > 0")
    fact_df = gold.fact_bookings(
        bookings_df, flights_df, passengers_df, paid_df, read_whole=True
    )
    transaction.replace("fact_bookings", gold.require_no_pii(fact_df))


def validate_gold_tables(
    clean_tables: Tables, gold_tables: Tables, *, strict: bool = False
) -> GoldValidationResult:
    """Reconcile gold tables with the clean layer, computing each side's metrics independently."""
    payment_stats_df, gold_stats_df = run_concurrently(
        clean_tables["clean_payments"].sparkSession,
        lambda: materialize(gold.summarize_clean_payments(clean_tables)),
        lambda: materialize(gold.summarize_gold_tables(gold_tables)),
    )
    integrity_df = gold.check_gold_integrity(payment_stats_df, gold_stats_df)
    rules = gold.get_integrity_rules(strict=strict)
    results = integrity_df.selectExpr(*rules.values()).first()
    return GoldValidationResult(
        gold_stats_df,
        integrity_df,
        [name for name, passed in zip(rules, results) if not passed],
    )


def add_anomaly_columns(warehouse: Warehouse) -> list[str]:
    """Add any missing anomaly columns to ``dim_flights`` and return their names."""
    with warehouse.transaction() as transaction:
        return transaction.add_columns("dim_flights", ANOMALY_COLUMNS, ANOMALY_DEFAULTS)


def append_new_flights(warehouse: Warehouse, flights_df: DataFrame) -> None:
    """Append flights that are not yet in ``dim_flights``, leaving existing rows unchanged."""
    with warehouse.transaction() as transaction:
        new_flights_df = flights_df.join(
            transaction["dim_flights"], "flight_id", "left_anti"
        )
        transaction.append("dim_flights", new_flights_df)
