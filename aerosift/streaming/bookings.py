"""Maintain each booking's preferred version as new, duplicate and late versions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from aerosift.functions.cells import parse_date, select_stripped
from aerosift.model import BOOKINGS
from aerosift.operators.joins import flag_key_matches, key_counts
from aerosift.operators.sparse import SparseLookupTable
from aerosift.plans.cleaning.bookings import DEDUP_PREFERENCE, with_content_hash
from aerosift.sources.warehouse import Transaction, Warehouse
from aerosift.streaming.increments import POLL_SECONDS, KeyedTable, start_merge_stream

BOOKING_VERSIONS = "booking_versions"
PAID_BOOKINGS = "paid_bookings"
CURRENT_BOOKINGS = KeyedTable("current_bookings", "booking_id")

_VERSION_COLUMNS = ("passenger_id", "flight_id", "booked_on", "status", "seat_number")


def keep_current_bookings(
    raw_bookings: DataFrame,
    raw_payments: DataFrame,
    warehouse: Warehouse,
    poll_seconds: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Upsert the preferred version of each booking in a micro-batch into ``current_bookings``.

    All versions are kept in ``booking_versions``: duplicates must not be counted twice, and an
    earlier duplicate of the current version moves it back in load order, which may promote another.
    Payments are read once, in the first micro-batch, and their booking ids go to ``paid_bookings``.
    """

    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        if PAID_BOOKINGS not in transaction:
            transaction.append(
                PAID_BOOKINGS, select_stripped(raw_payments, "booking_id").distinct()
            )
        incoming_df = transaction.append(BOOKING_VERSIONS, _versions(batch_df))
        counts_df = key_counts(
            ["booking_id"], sent=incoming_df, known=transaction[BOOKING_VERSIONS]
        )
        duplicate_ids_df = counts_df.filter("sent > 0 AND known > 1").select(
            "booking_id"
        )
        duplicate_lookup = SparseLookupTable(duplicate_ids_df, ["booking_id"])
        versions, paid = (
            duplicate_lookup.matching(transaction[name])
            for name in (BOOKING_VERSIONS, PAID_BOOKINGS)
        )
        current_df = _survivors(versions, paid).unionByName(
            _resolve_single_versions(duplicate_lookup.missing(incoming_df))
        )
        column_renames = {"row_id": BOOKINGS.row_id, "booked_on": "booking_date"}
        CURRENT_BOOKINGS.upsert(
            transaction, current_df.withColumnsRenamed(column_renames)
        )
        transaction.compact(BOOKING_VERSIONS)

    return start_merge_stream(
        raw_bookings, warehouse, CURRENT_BOOKINGS.name, merge_batch, poll_seconds
    )


def _versions(raw_df: DataFrame) -> DataFrame:
    """Select the version history columns. A hash replaces the raw values and their PII."""
    parsed_df = with_content_hash(raw_df).withColumn(
        "booked_on", parse_date("booking_date")
    )
    return parsed_df.select("row_id", "booking_id", "content", *_VERSION_COLUMNS)


def _resolve_single_versions(versions: DataFrame) -> DataFrame:
    """Return the valid rows of single-version bookings, which need no deduplication shuffle."""
    valid_df = versions.dropna(subset=["booking_id", "booked_on"])
    return valid_df.selectExpr(
        "booking_id", "row_id", *_VERSION_COLUMNS, "1L AS version_count"
    )


def _survivors(versions: DataFrame, paid: DataFrame) -> DataFrame:
    valid_df = versions.dropna(subset=["booking_id", "booked_on"])
    candidates_df = valid_df.groupBy("booking_id", "content", *_VERSION_COLUMNS).agg(
        expr("min(row_id) AS row_id")
    )
    preferred_expr = (
        f"max_by((row_id, {', '.join(_VERSION_COLUMNS)}), {DEDUP_PREFERENCE}) AS winner"
    )
    return (
        flag_key_matches(candidates_df, paid, ["booking_id"], "is_paid")
        .groupBy("booking_id")
        .agg(expr(preferred_expr), expr("count(*) AS version_count"))
        .select("booking_id", "winner.*", "version_count")
    )
