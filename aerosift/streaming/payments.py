"""Match payments with bookings, regardless of arrival order or delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from aerosift.functions.cells import MONEY_TOTAL_TYPE, as_decimal, select_stripped
from aerosift.model import PAYMENTS
from aerosift.operators.joins import sum_by_group, union_all
from aerosift.plans.cleaning.base import strip_raw_rows
from aerosift.plans.cleaning.payments import PAYMENT_KEY_EXPR
from aerosift.plans.gold import payment_category
from aerosift.sources.warehouse import Transaction, Warehouse
from aerosift.streaming.increments import (
    POLL_SECONDS,
    KeyedTable,
    start_merge_stream,
    filter_by_incoming_keys,
)

PAYMENT_JOURNAL = "payment_journal"
PAYMENT_STATES = KeyedTable("booking_payment_states", "booking_id")


def keep_payment_states(
    raw_bookings: DataFrame,
    raw_payments: DataFrame,
    warehouse: Warehouse,
    poll_seconds: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Maintain ``booking_payment_states``: row count, payment count and total per booking ID.

    The streams are unioned and aggregated rather than joined, so neither waits for the other.
    Payments are deduplicated by ID, keeping the first row in load order. If that row arrives
    late, the append-only ``payment_journal`` records a reversal of the superseded entry.
    """
    payments_df = strip_raw_rows(raw_payments, PAYMENTS).select(
        "booking_id",
        expr(PAYMENT_KEY_EXPR).alias("payment_key"),
        "row_id",
        as_decimal("amount").alias("amount"),
    )
    events_df = union_all([payments_df, select_stripped(raw_bookings, "booking_id")])

    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        incoming_df = batch_df.filter("payment_key IS NOT NULL")
        journal_df = incoming_df.filter("false")
        if PAYMENT_JOURNAL in transaction:
            journal_df = filter_by_incoming_keys(
                transaction[PAYMENT_JOURNAL], incoming_df, "payment_key"
            )
        entries_df = transaction.append(
            PAYMENT_JOURNAL, _build_journal_entries(incoming_df, journal_df)
        )
        payment_deltas_df = entries_df.selectExpr(
            "booking_id",
            "sign AS payment_count",
            "if(amount IS NULL, sign, 0) AS unreadable_amounts",
            "if(sign < 0, -amount, amount) AS received_total",
        )
        bookings_df = batch_df.filter("payment_key IS NULL")
        deltas_df = union_all(
            [
                bookings_df.selectExpr("booking_id", "1 AS booking_rows"),
                payment_deltas_df,
            ]
        )
        totals_df = sum_by_group(
            PAYMENT_STATES.with_stored(deltas_df, transaction), ["booking_id"]
        )
        states_df = totals_df.selectExpr(
            "* EXCEPT (received_total)",
            f"CAST(received_total AS {MONEY_TOTAL_TYPE}) AS received_total",
            f"if(booking_rows = 0, 'ORPHAN', {payment_category('payment_count')}) AS payment_state",
        )
        PAYMENT_STATES.upsert(
            transaction, states_df, gone="booking_rows = 0 AND payment_count = 0"
        )
        transaction.compact(PAYMENT_JOURNAL)

    keyed_events_df = events_df.filter("booking_id IS NOT NULL")
    return start_merge_stream(
        keyed_events_df, warehouse, PAYMENT_STATES.name, merge_batch, poll_seconds
    )


def _build_journal_entries(incoming_df: DataFrame, journal_df: DataFrame) -> DataFrame:
    """Build entries with ``sign`` 1 for each ID's new earliest row and -1 for any it supersedes."""
    entry_expr = "struct(row_id, booking_id, amount)"
    combined_df = union_all(
        [
            incoming_df.selectExpr("payment_key", f"{entry_expr} AS offered"),
            journal_df.selectExpr("payment_key", f"{entry_expr} AS counted"),
        ]
    )
    earliest_df = combined_df.groupBy("payment_key").agg(
        expr("min(offered) AS offered"), expr("min(counted) AS counted")
    )
    return (
        earliest_df.filter("counted IS NULL OR offered.row_id < counted.row_id")
        .selectExpr("payment_key", "stack(2, 1, offered, -1, counted) AS (sign, entry)")
        .filter("entry IS NOT NULL")
        .select("payment_key", "entry.*", "sign")
    )
