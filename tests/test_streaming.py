"""Tests for stream state across micro-batches and restarts. See test_queries for final results."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import StreamingQueryException
from aerosift.model import BOOKINGS, FLIGHTS, PAYMENTS
from aerosift.sources.tables import create_small_table
from aerosift.sources.warehouse import Warehouse
from aerosift.streaming import bookings as booking_stream
from aerosift.streaming.bookings import CURRENT_BOOKINGS, keep_current_bookings
from aerosift.streaming.deliveries import watch_deliveries
from aerosift.streaming.flights import FIRST_FLIGHTS, keep_first_flights
from aerosift.streaming.increments import KeyedTable, read_raw_stream
from aerosift.streaming.payments import PAYMENT_STATES, keep_payment_states
from aerosift.streaming.quality import WEEKLY_QUALITY, monitor_quality
from tests.samples import (
    make_booking,
    make_flight,
    make_payment,
)
from tests.support import raw_rows, make_raw_tables, collect_sorted_rows


class CrashAfterCommit(Warehouse):
    """Warehouse that fails after committing tables but before Spark checkpoints the micro-batch."""

    def commit(self, base, changed):
        super().commit(base, changed)
        raise OSError("power cut")


def append_raw_rows(spark, folder, entity, records, **lineage):
    df = create_small_table(
        spark, raw_rows(entity, records, **lineage), entity.raw_schema
    )
    df.coalesce(1).write.mode("append").parquet(str(folder))


def test_late_arriving_first_payment_replaces_duplicate_exactly_once(
    spark, warehouse, tmp_path
):
    def run_stream(target_warehouse):
        streams = [
            read_raw_stream(spark, e, str(tmp_path / e.name))
            for e in (BOOKINGS, PAYMENTS)
        ]
        keep_payment_states(
            *streams, target_warehouse, poll_seconds=None
        ).awaitTermination()
        return collect_sorted_rows(PAYMENT_STATES.current(warehouse.snapshot()))

    append_raw_rows(spark, tmp_path / "bookings", BOOKINGS, [make_booking("B1")])
    append_raw_rows(
        spark,
        tmp_path / "payments",
        PAYMENTS,
        [make_payment("T1", "B9", "5", raw_payment_row_id=9)],
    )
    assert run_stream(warehouse) == [
        ("B1", 1, 0, 0, 0, "UNPAID"),
        ("B9", 0, 1, 0, 5, "ORPHAN"),
    ]

    append_raw_rows(
        spark, tmp_path / "bookings", BOOKINGS, [make_booking("B1", raw_booking_id=2)]
    )
    earlier_payments = [make_payment("T1", "B1", "7"), make_payment("T2", "B1", "")]
    append_raw_rows(spark, tmp_path / "payments", PAYMENTS, earlier_payments)
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_stream(CrashAfterCommit(spark, warehouse.location))
    assert run_stream(warehouse) == [("B1", 2, 2, 1, 7, "MULTIPLE_PAYMENTS")]


def test_earlier_duplicate_of_current_booking_restores_superseded_version(
    spark, warehouse, tmp_path
):
    def ingest_versions(*versions):
        records = [
            make_booking("B1", raw_booking_id=n, seat_number=seat)
            for n, seat in versions
        ]
        append_raw_rows(spark, tmp_path / "in", BOOKINGS, records)
        stream = read_raw_stream(spark, BOOKINGS, str(tmp_path / "in"))
        payments_df = make_raw_tables(spark)["raw_payments"]
        keep_current_bookings(
            stream, payments_df, warehouse, poll_seconds=None
        ).awaitTermination()
        current_df = CURRENT_BOOKINGS.current(warehouse.snapshot())
        return collect_sorted_rows(current_df, "seat_number", "version_count")

    assert ingest_versions((5, "1A"), (6, "2B")) == [("2B", 2)]
    assert ingest_versions((9, "1A")) == [("2B", 2)]
    assert ingest_versions((1, "2B")) == [("1A", 2)]


def test_single_row_micro_batch_appends_at_most_one_row_per_table(
    spark, warehouse, tmp_path
):
    def ingest_batch(key_numbers, first_id):
        records_by_entity = {
            FLIGHTS: [make_flight(f"V{n}") for n in key_numbers],
            BOOKINGS: [
                make_booking(f"B{n}", seat_number=str(first_id)) for n in key_numbers
            ],
            PAYMENTS: [
                make_payment(f"T{n + first_id}", f"B{n}", "5") for n in key_numbers
            ],
        }
        for entity, records in records_by_entity.items():
            append_raw_rows(
                spark, tmp_path / entity.name, entity, records, first_id=first_id
            )
        flights, bookings, payments = (
            read_raw_stream(spark, entity, str(tmp_path / entity.name))
            for entity in records_by_entity
        )
        for query in (
            keep_first_flights(flights, {}, warehouse, None),
            keep_current_bookings(
                bookings, make_raw_tables(spark)["raw_payments"], warehouse, None
            ),
            keep_payment_states(bookings, payments, warehouse, None),
        ):
            query.awaitTermination()
        return warehouse.snapshot()

    before = ingest_batch(range(3000), first_id=1)
    after = ingest_batch([7], first_id=9000)
    for name in after:
        assert set(before.folders(name)) <= set(after.folders(name))
        assert after[name].count() - before[name].count() <= 1
    for table, updated_predicate in (
        (FIRST_FLIGHTS, "collision_count = 1"),
        (CURRENT_BOOKINGS, "version_count = 2"),
        (PAYMENT_STATES, "received_total = 10"),
    ):
        assert collect_sorted_rows(
            table.current(after), "count(*)", f"count_if({updated_predicate})"
        ) == [(3000, 1)]


def test_compaction_merges_parts_and_keeps_latest_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr("aerosift.sources.warehouse.PARTS_PER_LEVEL", 2)
    table = KeyedTable("states", "key")
    for step, key in enumerate("ababc"):
        with warehouse.transaction() as transaction:
            updates_df = create_small_table(
                spark, [(key, step)], "key string, step int"
            )
            table.upsert(transaction, updates_df, gone="step = 3")

    snapshot = warehouse.snapshot()
    assert collect_sorted_rows(table.current(snapshot)) == [("a", 2), ("c", 4)]
    assert (len(snapshot.folders("states")), snapshot["states"].count()) == (2, 3)


def test_polling_stream_updates_past_weeks_with_late_data(spark, warehouse, tmp_path):
    def ingest_bookings(*dates):
        append_raw_rows(
            spark,
            tmp_path / "in",
            BOOKINGS,
            [make_booking("B1", booking_date=day) for day in dates],
        )
        query.processAllAvailable()
        weekly_df = warehouse.snapshot()[WEEKLY_QUALITY]
        return collect_sorted_rows(
            weekly_df, "string(week_start)", "late_rows", "future_rows"
        )

    (tmp_path / "in").mkdir()
    stream = read_raw_stream(spark, BOOKINGS, str(tmp_path / "in"))
    query = monitor_quality(stream, warehouse, poll_seconds=1.5)
    try:
        assert ingest_bookings("2025-03-02", "2030-01-07") == [
            ("2025-02-24", 1, 0),
            ("2030-01-07", 0, 1),
        ]
        assert ingest_bookings("2025-02-24") == [
            ("2025-02-24", 2, 0),
            ("2030-01-07", 0, 1),
        ]
    finally:
        query.stop()


def test_delivery_waits_for_completion_marker_and_retries_idempotently(
    spark, warehouse, tmp_path
):
    inbox = tmp_path / "inbox"

    def write_completion_marker(name):
        (inbox / "complete" / name).write_text(
            json.dumps({"run_id": "r1", "delivery": "march"})
        )

    def run_stream():
        watch_deliveries(
            str(inbox), {}, warehouse, poll_seconds=None
        ).awaitTermination()

    append_raw_rows(
        spark,
        inbox / "raw_bookings" / "delivery=unannounced",
        BOOKINGS,
        [make_booking("B9")],
    )
    run_stream()
    write_completion_marker("too early.json")
    with pytest.raises(
        StreamingQueryException, match="no files for the announced run r1"
    ):
        run_stream()
    assert (
        "etl_runs" not in warehouse.snapshot()
        and warehouse.snapshot()["raw_bookings"].isEmpty()
    )

    append_raw_rows(
        spark, inbox / "raw_bookings" / "delivery=march", BOOKINGS, [make_booking("B1")]
    )
    write_completion_marker("again.json")
    run_stream()
    snapshot = warehouse.snapshot()
    assert collect_sorted_rows(snapshot["raw_bookings"], "booking_id") == [("B1",)]
    assert collect_sorted_rows(snapshot["clean_bookings"], "booking_id") == [("B1",)]
    assert snapshot.progress == {"deliveries": 1}


def test_only_bookings_with_multiple_versions_are_ranked(
    spark, warehouse, tmp_path, monkeypatch
):
    ranked_counts = []
    original_survivors = booking_stream._survivors

    def survivors_spy(versions, paid):
        ranked_counts.append(versions.count())
        return original_survivors(versions, paid)

    monkeypatch.setattr(booking_stream, "_survivors", survivors_spy)
    records = [make_booking(f"B{n % 99}", seat_number=str(n)) for n in range(100)]
    records += [make_booking(None), make_booking("undated", booking_date=None)]
    append_raw_rows(spark, tmp_path / "in", BOOKINGS, records, first_id=1)
    stream = read_raw_stream(spark, BOOKINGS, str(tmp_path / "in"))
    payments_df = make_raw_tables(spark)["raw_payments"]
    keep_current_bookings(
        stream, payments_df, warehouse, poll_seconds=None
    ).awaitTermination()
    current_df = CURRENT_BOOKINGS.current(warehouse.snapshot())
    assert collect_sorted_rows(current_df, "count(*)", "sum(version_count)") == [
        (99, 100)
    ]
    assert ranked_counts == [2]
