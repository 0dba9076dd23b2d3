"""Tests for the shuffle and write volume of cleaning and its validation."""

from __future__ import annotations

import re

from aerosift.plans.cleaning import CleaningPlan
from tests.samples import make_booking, make_payment
from tests.shuffles import get_total_shuffle_rows, disable_broadcast_joins
from tests.support import make_raw_tables, collect_sorted_rows


def test_rejected_booking_payloads_are_shuffled_once(spark):
    bookings = [
        make_booking("B1"),
        make_booking("B1"),
        make_booking("B1", status="CANCELLED"),
        make_booking("B2"),
        {},
    ]
    with disable_broadcast_joins(spark):
        rejected_df = CleaningPlan(
            make_raw_tables(spark, bookings=bookings)
        ).bookings.rejected()
        plan = spark._jvm.PythonSQLUtils.explainString(
            rejected_df._jdf.queryExecution(), "formatted"
        )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert sum("original" in columns for columns in exchange_inputs) == 1
    assert collect_sorted_rows(rejected_df, "row_id", "issue_category") == [
        (1, "booking_id_conflict"),
        (2, "excluded_booking_record"),
        (5, "excluded_booking_record"),
    ]


def test_payment_totals_per_booking_are_shuffled_once(spark):
    num_rows = 2000
    tables = make_raw_tables(
        spark,
        bookings=[make_booking(f"B{n}") for n in range(num_rows)],
        payments=[
            make_payment(f"T{n}", f"B{n}", "10" if n else None) for n in range(num_rows)
        ],
    )
    initial_shuffle_rows = get_total_shuffle_rows(spark)
    with disable_broadcast_joins(spark):
        estimates_df = CleaningPlan(tables).payments.estimates()
        assert estimates_df.collect() == [(1, 10, "PAYMENT_AMOUNT_FLIGHT_MEAN")]
    # Besides the totals, booking IDs are shuffled once to find duplicates and once to join the totals.
    assert (
        3 * num_rows
        <= get_total_shuffle_rows(spark) - initial_shuffle_rows
        < 3.5 * num_rows
    )
