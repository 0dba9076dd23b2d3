"""Tests for each cleaning rule using targeted input rows. All data is synthetic."""

from __future__ import annotations

import hashlib
from decimal import Decimal

from aerosift.model import BOOKINGS, FLIGHTS, PASSENGERS, PAYMENTS
from aerosift.plans.cleaning import CleaningPlan, build_audit_rows
from tests.samples import make_booking, make_flight, make_passenger, make_payment
from tests.support import as_dict, make_raw_tables, collect_sorted_rows, table


def collect_rejections(cleaner):
    return as_dict(cleaner.rejected(), "row_id", "issue_category")


def test_flight_rules_apply_in_order_and_rejected_first_row_still_causes_id_collision(
    spark,
):
    flights = [
        make_flight(" "),
        make_flight("V01", arrival_time="2025-03-09 09:59"),
        make_flight(" V01"),
        make_flight("v02", airline="", source=" qxa"),
        make_flight("K01", airline=None, source=None),
        make_flight("V03", airline=None, destination="\u3000"),
        make_flight("V04", arrival_time="2025-03-09 22:00"),
        make_flight("V05", arrival_time="2025-03-09 22:00:00.000001"),
    ]
    prefixes_df = table(
        spark,
        "airline_prefix_reference",
        {"airline_prefix": "V0", "airline_name": " Listed Air ", "active": True},
        {"airline_prefix": "K0", "airline_name": "Gone Air", "active": False},
    )
    plan = CleaningPlan(
        make_raw_tables(spark, flights=flights)
        | {"airline_prefix_reference": prefixes_df}
    )

    assert collect_rejections(plan.flights) == {
        1: "invalid_critical_identifier",
        2: "invalid_flight_time",
        3: "flight_id_collision",
        5: "missing_airline",
        6: "missing_airport",
        8: "invalid_flight_time",
    }
    assert collect_sorted_rows(
        plan.accepted(FLIGHTS), "flight_id", "airline", "source"
    ) == [
        ("V04", "Veldrani Air", "QXA"),
        ("v02", "Listed Air", "QXA"),
    ]
    confidence_by_row_id = as_dict(
        build_audit_rows(plan.flights.incidents()), "row_id", "confidence"
    )
    assert confidence_by_row_id == {4: Decimal("0.95"), 6: Decimal("0.95")}


def test_flights_can_be_cleaned_without_a_prefix_table(spark):
    plan = CleaningPlan(
        make_raw_tables(
            spark, flights=[make_flight("V01"), make_flight("V02", airline=None)]
        )
    )
    assert collect_rejections(plan.flights) == {2: "missing_airline"}


def test_passenger_rules(spark):
    passengers = [
        make_passenger("P1", age="120.5"),
        make_passenger("P1"),
        make_passenger(
            "p1", age="17.9", email=" İ.ΟΔΟΣ@Mail.example", date_of_birth=" "
        ),
        make_passenger("P2", date_of_birth="unknown"),
    ]
    plan = CleaningPlan(make_raw_tables(spark, passengers=passengers))

    assert collect_rejections(plan.passengers) == {
        1: "invalid_age",
        2: "invalid_or_duplicate_passenger_id",
        4: "invalid_date_of_birth",
    }
    accepted = collect_sorted_rows(
        plan.accepted(PASSENGERS), "age", "email", "date_of_birth"
    )
    assert accepted == [(17, "İ.ΟΔΟΣ@Mail.example".lower(), None)]


def test_deduplicates_bookings_by_date_status_payment_and_load_order(spark):
    bookings = [
        make_booking("later", booking_date="2025-03-02", seat_number="wins"),
        make_booking("later", status="CANCELLED"),
        make_booking("cancelled", status=" cancelled", seat_number="wins"),
        make_booking("cancelled", status="CONFIRMED", booking_date="2025-03-01 23:00"),
        make_booking("paid", status="CONFIRMED", seat_number="wins"),
        make_booking("paid"),
        make_booking("unpaid", status="CONFIRMED"),
        make_booking("unpaid", status=None, seat_number="wins"),
        make_booking("resent"),
        make_booking("resent", seat_number="wins"),
        make_booking("resent"),
        make_booking("undated", seat_number="wins"),
        make_booking("undated", booking_date="tbd"),
        make_booking("undated", booking_date="tbd"),
        {"status": "\t"},
    ]
    payments = [
        make_payment("T1", " paid", "junk"),
        make_payment("T2", "cancelled", "1"),
    ]
    plan = CleaningPlan(make_raw_tables(spark, bookings=bookings, payments=payments))

    assert (
        collect_sorted_rows(plan.accepted(BOOKINGS), "seat_number") == [("wins",)] * 6
    )
    assert collect_rejections(plan.bookings) == {
        **dict.fromkeys([2, 4, 6, 7, 9], "booking_id_conflict"),
        **dict.fromkeys([11, 14, 15], "excluded_booking_record"),
        13: "invalid_booking_record",
    }


def test_imputes_amounts_from_flight_then_route_then_global_mean(spark):
    tables = make_raw_tables(
        spark,
        flights=[
            make_flight("V01"),
            make_flight("V02", source="ZZZ"),
            make_flight("V02"),
        ],
        bookings=[make_booking(f"B{n}", flight_id=f"V0{n}") for n in (1, 2, 3)],
        payments=[
            make_payment("T1", "B1", "10.00"),
            make_payment("T1", "B1", "10.01"),
            make_payment("T2", None, "100"),
            *(make_payment(f"gap {n}", f"B{n}", "n/a") for n in (1, 2, 3)),
        ],
    )
    assert collect_sorted_rows(CleaningPlan(tables).payments.estimates()) == [
        (4, Decimal("10.01"), "PAYMENT_AMOUNT_FLIGHT_MEAN"),
        (5, Decimal("10.01"), "PAYMENT_AMOUNT_ROUTE_MEAN"),
        (6, Decimal("40.00"), "PAYMENT_AMOUNT_GLOBAL_MEAN"),
    ]


def test_fills_missing_payment_ids_and_methods_and_excludes_unlinked_from_dedup(spark):
    payments = [
        make_payment("T1", " ", None, payment_method="WALLET"),
        make_payment("T1", "B1", None),
        make_payment(None, " B1", " ", payment_method=None),
        make_payment("", "B1 ", " ", payment_method=None),
    ]
    plan = CleaningPlan(make_raw_tables(spark, payments=payments))
    surrogate_key = hashlib.sha256(b"B1| |None|r1-payments").hexdigest()

    assert collect_rejections(plan.payments) == {
        1: "unlinked_payment",
        4: "duplicate_payment_id",
    }
    columns = ("source_key_missing", "payment_id", "amount", "payment_method")
    assert collect_sorted_rows(plan.accepted(PAYMENTS), *columns) == [
        (False, "T1", None, "CARD"),
        (True, surrogate_key, None, "CARD"),
    ]
    after_value_by_rule = as_dict(
        build_audit_rows(plan.payments.incidents()), "rule_identifier", "after_value"
    )
    assert after_value_by_rule == {
        "PAYMENT_SURROGATE_KEY": surrogate_key,
        "PAYMENT_METHOD_BATCH_MODE": "CARD",
    }
