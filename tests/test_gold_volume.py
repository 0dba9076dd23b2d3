"""Tests for shuffle volume when building and validating the gold tables."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from aerosift.jobs.gold import write_gold_tables
from aerosift.model import GOLD_KEYS
from aerosift.plans import gold
from tests.shuffles import (
    get_max_shuffle_bytes,
    get_max_shuffle_rows,
    disable_broadcast_joins,
)
from tests.support import collect_sorted_rows

NUM_BOOKINGS = 10_000


@pytest.fixture
def clean(spark):
    """Return clean tables in which every second booking has a payment."""
    booking_ids_df = spark.range(NUM_BOOKINGS, numPartitions=1)
    return {
        "clean_flights": spark.range(100).selectExpr(
            "string(id) AS flight_id",
            *(f"'x' AS {name}" for name in ("airline", "source", "destination")),
            *(
                f"TIMESTAMP_NTZ '2025-03-09' AS {prefix}_time"
                for prefix in ("departure", "arrival")
            ),
            "0.0 AS duration_minutes",
        ),
        "clean_passengers": spark.range(NUM_BOOKINGS).selectExpr(
            "string(id) AS passenger_id",
            "pmod(hash(id), 80) AS age",
            "'F' AS gender",
            "DATE '1995-01-01' AS date_of_birth",
        ),
        "clean_bookings": booking_ids_df.selectExpr(
            "string(id) AS booking_id",
            "string(id) AS passenger_id",
            "string(id % 100) AS flight_id",
            "DATE '2025-03-01' + pmod(hash(id, 1), 7) AS booking_date",
            "array('CONFIRMED', 'PENDING', 'CANCELLED')[pmod(hash(id, 2), 3)] AS status",
            "'1A' AS seat_number",
        ),
        "clean_payments": booking_ids_df.filter("id % 2 = 0").selectExpr(
            "string(id) AS booking_id",
            "CAST(abs(hash(id)) AS decimal(12,2)) AS amount",
            "'CARD' AS payment_method",
        ),
    }


def build_fact_bookings(clean_tables, **options):
    return gold.fact_bookings(
        clean_tables["clean_bookings"],
        gold.dim_flights(clean_tables["clean_flights"]),
        gold.dim_passengers(clean_tables["clean_passengers"]),
        gold.aggregate_payments_by_booking(clean_tables["clean_payments"]),
        **options,
    )


def test_read_whole_reduces_fact_bookings_shuffle_bytes(spark, clean):
    with disable_broadcast_joins(spark):
        default_df = build_fact_bookings(clean)
        read_whole_df = build_fact_bookings(clean, read_whole=True)
        assert sorted(read_whole_df.collect()) == sorted(default_df.collect())
    assert get_max_shuffle_bytes(read_whole_df, "status") < 0.9 * get_max_shuffle_bytes(
        default_df, "status"
    )


def test_joins_payment_summaries_only_for_paid_bookings(clean, warehouse, monkeypatch):
    fact_bookings_spy = Mock(wraps=gold.fact_bookings)
    monkeypatch.setattr(gold, "fact_bookings", fact_bookings_spy)
    with warehouse.transaction() as transaction:
        write_gold_tables(clean, transaction)
    assert fact_bookings_spy.call_args.args[3].count() == NUM_BOOKINGS // 2
    summary_df = transaction["booking_payment_summary"]
    assert collect_sorted_rows(
        transaction["fact_bookings"], *summary_df.columns
    ) == collect_sorted_rows(summary_df)


def test_payment_category_is_not_shuffled(spark, clean):
    with disable_broadcast_joins(spark):
        facts_df = build_fact_bookings(clean)
        categories = {
            row.booking_id: row.payment_category for row in facts_df.collect()
        }
    assert categories == {
        str(n): "UNPAID" if n % 2 else "SINGLE_PAYMENT" for n in range(NUM_BOOKINGS)
    }
    assert get_max_shuffle_rows(facts_df, "payment_category") == 0


def test_gold_summary_shuffles_keys_without_amounts(spark):
    def measure_shuffle_bytes(amount_expr):
        df = spark.range(NUM_BOOKINGS, numPartitions=2).selectExpr(
            *(
                f"string(nullif(least(id, 9998), 0)) AS {key}"
                for key in set(GOLD_KEYS.values())
            ),
            *(
                f"'x' AS {c}"
                for c in ("age_group", "payment_category", "flight_match_status")
            ),
            "0 AS duration_anomaly_flag",
            f"CAST({amount_expr} AS decimal(14,2)) AS total_payment_amount",
        )
        summary_df = gold.summarize_gold_tables(dict.fromkeys(GOLD_KEYS, df))
        total = df.selectExpr("sum(total_payment_amount)").first()[0]
        actual = {
            (r.row_count, r.key_count, r.bad_keys, r.payment_total)
            for r in summary_df.collect()
        }
        assert actual == {(NUM_BOOKINGS, 9998, 2, None), (NUM_BOOKINGS, 9998, 2, total)}
        return get_max_shuffle_bytes(summary_df, "key")

    assert measure_shuffle_bytes("hash(id)") < 1.05 * measure_shuffle_bytes("1")
