"""Clean payments: deduplicate by id, generate missing ids, and impute amounts and methods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from aerosift.concurrency import computed_once, run_concurrently
from aerosift.functions.cells import as_decimal
from aerosift.model import FLIGHTS, PAYMENTS
from aerosift.operators.dedup import deduplicate_keep_first
from aerosift.operators.joins import join_statistics, lookup, union_all
from aerosift.operators.rules import Correction, ValidationRule, apply_rules
from aerosift.plans.cleaning.amounts import (
    aggregate_amounts,
    estimate_booking_amounts,
    get_flight_routes,
    compute_payment_defaults,
)
from aerosift.plans.cleaning.base import Cleaner, CleaningOptions
from aerosift.plans.cleaning.bookings import BookingCleaner
from aerosift.sources.scratch import materialize_lookup, materialize
from aerosift.sources.tables import Tables

# Deduplication key. It is null for payments without a booking id, so they never displace others.
# A missing id becomes the SHA-256 of "booking|amount|method|batch", with nulls encoded as "None".
PAYMENT_KEY_EXPR = """
    CASE WHEN booking_id IS NOT NULL THEN coalesce(
        payment_id,
        sha2(concat_ws('|', booking_id, coalesce(original.amount, 'None'),
                       coalesce(original.payment_method, 'None'), batch_id), 256)) END"""


class PaymentCleaner(Cleaner):
    """Cleans payments, allowing multiple payments per booking and unknown booking ids."""

    entity = PAYMENTS
    columns = (
        "payment_key AS payment_id",
        "booking_id",
        "coalesce(stated_amount, estimate) AS amount",
        "coalesce(payment_method, usual_method) AS payment_method",
        "payment_id IS NULL AS source_key_missing",
    )
    rules = (
        ValidationRule(
            "unlinked_payment",
            "booking_id IS NULL",
            "the payment names no booking",
            "review",
        ),
        ValidationRule(
            "duplicate_payment_id", "is_repeat", "an earlier payment has this id"
        ),
    )
    corrections = (
        Correction(
            rule="level",
            action="impute",
            applies_when="issue_category IS NULL AND level IS NOT NULL",
            before="original.amount",
            after="estimate",
            reason="unusable amount estimated from comparable payments",
        ),
        Correction(
            rule="'PAYMENT_SURROGATE_KEY'",
            action="generate",
            applies_when="issue_category IS NULL AND payment_id IS NULL",
            after="payment_key",
            reason="id derived from the payment's content and batch",
            record="payment_key",
        ),
        Correction(
            rule="'PAYMENT_METHOD_BATCH_MODE'",
            action="impute",
            applies_when="""issue_category IS NULL AND payment_method IS NULL
                            AND usual_method IS NOT NULL""",
            after="usual_method",
            reason="blank method set to the most frequent one",
            record="payment_key",
        ),
    )

    def __init__(
        self, tables: Tables, options: CleaningOptions, bookings: BookingCleaner
    ) -> None:
        super().__init__(tables, options)
        self.keys = [*options.scope, "payment_key"]
        self._bookings = bookings

    def prepare(self) -> None:
        """Compute the small imputation and duplicate-key lookup tables concurrently."""
        spark = self.tables[PAYMENTS.raw_table].sparkSession
        run_concurrently(spark, lambda: self._fills, lambda: self._repeated_keys)

    def accepted(self) -> DataFrame:
        if not self.options.fill_payments:
            deduplicated = self._after_earlier(
                deduplicate_keep_first(self.rows, self.keys, "row_id")
            )
            valid_df = apply_rules(deduplicated, self.rules).filter(
                "issue_category IS NULL"
            )
            return valid_df.selectExpr(
                *self._lineage(), "payment_key AS payment_id", "booking_id"
            )
        self.prepare()
        valid_df, (_, defaults) = (
            self._judged().filter("issue_category IS NULL"),
            self._fills,
        )
        # Payments with a valid amount skip the estimate lookup and its shuffle.
        with_amount = join_statistics(
            valid_df.filter("stated_amount IS NOT NULL"), defaults, self.options.scope
        )
        imputed = self._with_fills(valid_df.filter("stated_amount IS NULL"))
        return union_all([with_amount, imputed]).selectExpr(
            *self._lineage(), *self.columns
        )

    def verdicts(self) -> DataFrame:
        # Only rows with missing values can be corrected; other valid rows skip the imputation join.
        has_missing_value = (
            "payment_id IS NULL OR payment_method IS NULL OR stated_amount IS NULL"
        )
        return self._judged().filter(
            f"issue_category IS NOT NULL OR {has_missing_value}"
        )

    def incidents(self) -> DataFrame:
        self.prepare()
        return super().incidents()

    def estimates(self) -> DataFrame:
        """Return ``estimate`` and its imputation ``level`` per ``row_id`` with no valid amount."""
        missing_amounts = self.rows.filter("stated_amount IS NULL")
        return self._with_fills(missing_amounts).select("row_id", "estimate", "level")

    def _judged(self) -> DataFrame:
        return apply_rules(
            self._after_earlier(self._with_repeats(self.rows)), self.rules
        )

    def _with_fills(self, df: DataFrame) -> DataFrame:
        booking_estimates, defaults = self._fills
        joined = join_statistics(
            lookup(df, booking_estimates, self._bookings.keys),
            defaults,
            self.options.scope,
        )
        return joined.selectExpr(
            "* EXCEPT (estimate, level)",
            "coalesce(estimate, overall_mean) AS estimate",
            """CASE WHEN stated_amount IS NULL AND overall_mean IS NOT NULL
                    THEN coalesce(level, 'PAYMENT_AMOUNT_GLOBAL_MEAN') END AS level""",
        )

    def _read(self, tables: Tables) -> DataFrame:
        derived_columns = {
            "payment_key": expr(PAYMENT_KEY_EXPR),
            "stated_amount": as_decimal("amount"),
        }
        return super()._read(tables).withColumns(derived_columns)

    @computed_once
    def _fills(self) -> tuple[DataFrame, DataFrame]:
        payments = self._all_raw(PAYMENTS)
        flights = self._all_raw(FLIGHTS)
        scope = self.options.scope
        bookings, routes, defaults = run_concurrently(
            payments.sparkSession,
            self._bookings.flights_booked,
            lambda: materialize_lookup(get_flight_routes(flights, scope)),
            lambda: materialize(compute_payment_defaults(payments, scope)),
        )
        booking_totals = aggregate_amounts(payments, "booking_id", scope)
        return (
            materialize_lookup(
                estimate_booking_amounts(bookings, booking_totals, routes, scope)
            ),
            defaults,
        )
