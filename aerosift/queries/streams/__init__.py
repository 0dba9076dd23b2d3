"""Replay the raw tables through the streaming jobs and return their output tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from aerosift.model import BOOKINGS, FLIGHTS, PAYMENTS
from aerosift.sources.tables import TableFolder
from aerosift.sources.warehouse import Warehouse
from aerosift.streaming.bookings import CURRENT_BOOKINGS, keep_current_bookings
from aerosift.streaming.deliveries import watch_deliveries
from aerosift.streaming.flights import FIRST_FLIGHTS, keep_first_flights
from aerosift.streaming.payments import PAYMENT_STATES, keep_payment_states
from aerosift.streaming.quality import WEEKLY_QUALITY, monitor_quality
from aerosift.streaming.replay import replay_deliveries, replay_rows


def stream_first_flight_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first record's validation result and the duplicate count for each flight id."""
    tables = TableFolder(spark, folder)
    warehouse = Warehouse.temporary(spark)
    run_stream = partial(
        keep_first_flights, references=tables, warehouse=warehouse, poll_seconds=None
    )
    replay_rows(spark, tables, [FLIGHTS], run_stream)
    return FIRST_FLIGHTS.current(warehouse.snapshot())


def stream_booking_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each booking's current version after upserts, and its number of candidate versions."""
    tables = TableFolder(spark, folder)
    warehouse = Warehouse.temporary(spark)
    run_stream = partial(
        keep_current_bookings,
        raw_payments=tables["raw_payments"],
        warehouse=warehouse,
        poll_seconds=None,
    )
    replay_rows(spark, tables, [BOOKINGS], run_stream)
    return CURRENT_BOOKINGS.current(warehouse.snapshot())


def stream_payment_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payments received so far per booking id, and whether the booking has arrived."""
    warehouse = Warehouse.temporary(spark)
    run_stream = partial(keep_payment_states, warehouse=warehouse, poll_seconds=None)
    replay_rows(spark, TableFolder(spark, folder), [BOOKINGS, PAYMENTS], run_stream)
    return PAYMENT_STATES.current(warehouse.snapshot())


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count bookings per week that lack an id, have an invalid status, or arrived late or early."""
    warehouse = Warehouse.temporary(spark)
    run_stream = partial(monitor_quality, warehouse=warehouse, poll_seconds=None)
    replay_rows(spark, TableFolder(spark, folder), [BOOKINGS], run_stream)
    return warehouse.snapshot()[WEEKLY_QUALITY]
