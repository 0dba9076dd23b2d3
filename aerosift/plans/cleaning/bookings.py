"""Clean bookings: drop blank rows and exact duplicates, then keep one version per booking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, unhex, when

from aerosift.concurrency import computed_once
from aerosift.functions.cells import parse_date, strip_columns
from aerosift.functions.payloads import content_hash
from aerosift.model import BOOKINGS, PAYMENTS
from aerosift.operators.dedup import deduplicate_by_preference, find_duplicate_groups
from aerosift.operators.joins import flag_key_matches, key_counts, lookup, union_all
from aerosift.operators.rules import Correction, ValidationRule, apply_rules
from aerosift.operators.sparse import SparseLookupTable
from aerosift.plans.cleaning.base import Cleaner
from aerosift.sources.scratch import materialize_lookup, materialize_as_parquet
from aerosift.sources.tables import Tables

CONFLICT_SELECTION = "BOOKING_CONFLICT_SELECTION"

# Versions of a booking are ranked by this struct, descending: latest date first, then cancelled,
# then confirmed (only if the booking has a payment), then most recently loaded.
DEDUP_PREFERENCE = """struct(booked_on,
                       upper(status) <=> 'CANCELLED' AS cancelled,
                       upper(status) <=> 'CONFIRMED' AND is_paid AS confirmed,
                       row_id)"""

_IS_INVALID = "booking_id IS NULL OR booked_on IS NULL"
_HAS_LOWER_CASE_PASSPORT = "passport_number != upper(passport_number)"
_MIN_ROW_ID = -(2**63)


class BookingCleaner(Cleaner):
    """Cleans bookings. Those with an unknown flight or passenger are kept; validation counts them.

    Only the few rows with a duplicate id are compared, using a content hash; the rest are never
    shuffled. Exact duplicates and versions are both reduced map-side, so heavily duplicated rows
    and hot keys do not skew a single task.
    """

    entity = BOOKINGS
    columns = (
        "booking_id",
        "passenger_id",
        "flight_id",
        "booked_on AS booking_date",
        "status",
        "upper(passport_number) AS passport_number",
        "seat_number",
        "emergency_contact_name",
        "emergency_contact_phone",
    )
    rules = (
        ValidationRule(
            "excluded_booking_record",
            "is_blank OR is_repeat",
            "the row is blank, or an exact copy of an earlier one",
            "info",
        ),
        ValidationRule(
            "invalid_booking_record",
            _IS_INVALID,
            "the row has no id or no readable date",
        ),
        ValidationRule(
            "booking_id_conflict",
            "row_id != survivor_id",
            "another version of this booking was preferred",
            "review",
        ),
    )
    corrections = (
        Correction(
            rule="'BOOKING_PASSPORT_CASE'",
            action="normalize",
            applies_when=f"""(issue_category IS NULL OR issue_category = 'booking_id_conflict')
                             AND {_HAS_LOWER_CASE_PASSPORT} AND NOT was_clean""",
            before="passport_number",
            after="upper(passport_number)",
            reason="passport numbers are stored in upper case",
        ),
        Correction(
            rule=f"'{CONFLICT_SELECTION}'",
            action="select",
            applies_when="issue_category IS NULL AND version_count > 1",
            before="version_count",
            after="source_row_num",
            reason="one version chosen by date, status and load order",
        ),
    )

    def accepted(self) -> DataFrame:
        return self._survivors

    def flights_booked(self) -> DataFrame:
        """Return the ``flight_id`` of every surviving booking, including previous runs."""
        current_bookings = self._survivors.select(*self.keys, "flight_id")
        if self.options.earlier is None:
            return current_bookings
        previous_bookings = self.options.earlier[BOOKINGS.clean_table].select(
            *current_bookings.columns
        )
        return current_bookings.union(
            previous_bookings.join(current_bookings, self.keys, "left_anti")
        )

    def verdicts(self) -> DataFrame:
        df = self._dated(self.rows).withColumn(
            "is_blank", coalesce(*BOOKINGS.cells).isNull()
        )
        duplicates, unique = self._contested.split(df)
        join_keys = [*self.keys, "row_id"]
        dedup_status = self._standings(duplicates.select(*join_keys))
        rows_to_validate = union_all(
            [lookup(duplicates, dedup_status, join_keys, match_nulls=True), unique]
        ).filter(
            f"survivor_id IS NOT NULL OR {_IS_INVALID} OR {_HAS_LOWER_CASE_PASSPORT}"
        )
        flags = {
            "is_repeat": expr("survivor_id IS NOT NULL AND is_version IS NULL"),
            "was_clean": lit(False),
        }
        validated = apply_rules(rows_to_validate.withColumns(flags), self.rules)
        if self.options.earlier is None:
            return validated
        conflicts = self._decisions.filter("was_clean AND version_count > 1").drop(
            *self.keys
        )
        previous_versions = lookup(
            self._read(self.options.earlier), conflicts, ["row_id"], "inner"
        )
        return union_all([validated, apply_rules(previous_versions, self.rules[-1:])])

    def _standings(self, row_keys_df: DataFrame) -> DataFrame:
        """Return ``survivor_id``, ``version_count`` and ``is_version`` per duplicate-key row.

        This takes two shuffles, so the input carries only keys and row ids, not the source columns.
        """
        resolutions = self._decisions.filter("row_id = survivor_id").drop(
            "row_id", "was_clean"
        )
        resolved_rows = lookup(
            row_keys_df, resolutions, self.keys, "inner", match_nulls=True
        )
        versions = self._decisions.filter("NOT was_clean").select(*row_keys_df.columns)
        status_columns = ("survivor_id", "version_count", "is_version")
        return (
            union_all([resolved_rows, versions.withColumn("is_version", lit(True))])
            .groupBy(*row_keys_df.columns)
            .agg(*(F.max(name).alias(name) for name in status_columns))
        )

    @computed_once
    def _survivors(self) -> DataFrame:
        is_reused = self.options.fill_payments
        preferred_versions = (
            self._decisions.filter("row_id = survivor_id")
            if is_reused
            else self._winners()
        )
        survivor_ids = preferred_versions.select(*self.keys, "survivor_id")
        clean_df = (
            self._contested.add_to(self._dated(self.rows), survivor_ids)
            .filter(
                f"NOT ({_IS_INVALID}) AND (survivor_id IS NULL OR survivor_id = row_id)"
            )
            .selectExpr(*self._lineage(), *self.columns)
        )
        if not is_reused:
            return clean_df
        required_columns = {*self.keys, "flight_id", *self.options.booking_columns}
        return materialize_as_parquet(
            clean_df[
                [
                    c
                    for c in clean_df.columns
                    if c in required_columns or "*" in required_columns
                ]
            ]
        )

    @computed_once
    def _decisions(self) -> DataFrame:
        """Each row of ``_versions`` with its booking's ``survivor_id`` and ``version_count``."""
        counts = self._versions.groupBy(*self.keys).agg(
            count("booked_on").alias("version_count")
        )
        resolutions = lookup(self._winners(), counts, self.keys, match_nulls=True)
        versions = self._versions.select(*self.keys, "row_id", "was_clean")
        return materialize_lookup(
            lookup(versions, resolutions, self.keys, match_nulls=True)
        )

    def _winners(self) -> DataFrame:
        preferred_versions = deduplicate_by_preference(
            self._versions, self.keys, [expr(DEDUP_PREFERENCE).desc()]
        )
        return preferred_versions.select(*self.keys, col("row_id").alias("survivor_id"))

    @computed_once
    def _contested(self) -> SparseLookupTable:
        """Booking ids, including null, duplicated in the input or also seen in a previous run."""
        previous_tables = self.options.earlier
        if previous_tables is None:
            duplicate_keys = find_duplicate_groups(self.rows, self.keys)
        else:
            previous_dfs = (
                self._read(previous_tables),
                previous_tables[BOOKINGS.clean_table],
            )
            previous_keys = union_all(df.select(*self.keys) for df in previous_dfs)
            counts = key_counts(self.keys, sent=self.rows, known=previous_keys)
            duplicate_keys = counts.filter("sent > 0 AND sent + known > 1")
        return SparseLookupTable(duplicate_keys.select(*self.keys), self.keys)

    @computed_once
    def _versions(self) -> DataFrame:
        """The first occurrence of each distinct row with a duplicate id, with ranking columns."""
        ranking_columns = [*self.keys, "booked_on", "status"]

        def read_hashed_bookings(tables: Tables) -> DataFrame:
            parsed = self._dated(with_content_hash(tables[BOOKINGS.raw_table]))
            return parsed.select(*ranking_columns, "content", "row_id")

        df = read_hashed_bookings(self.tables)
        previous_tables = self.options.earlier
        if previous_tables is not None:
            previous_raw = read_hashed_bookings(previous_tables).withColumn(
                "row_id", lit(_MIN_ROW_ID)
            )
            previous_clean = previous_tables[BOOKINGS.clean_table].selectExpr(
                *self.keys,
                "booking_date AS booked_on",
                "status",
                f"{BOOKINGS.clean_id} AS row_id",
            )
            df = union_all([df, previous_raw, previous_clean])
        versions = (
            self._contested.matching(df, match_nulls=True)
            .groupBy(*ranking_columns, "content")
            .agg(F.min("row_id").alias("row_id"))
            .select(*ranking_columns, "row_id", isnull("content").alias("was_clean"))
        )
        if previous_tables is not None:
            # Previous raw rows were only needed to remove exact duplicates. Null their ranking
            # columns so they collapse to one lowest-ranked row per key.
            is_eligible = col("row_id") != _MIN_ROW_ID
            masked_columns = {
                name: when(is_eligible, col(name)) for name in ("booked_on", "status")
            }
            versions = versions.withColumns(masked_columns).distinct()
        payments = self._contested.candidates(
            strip_columns(self._all_raw(PAYMENTS), ["booking_id"])
        )
        return materialize_as_parquet(
            flag_key_matches(versions, payments, self.keys, "is_paid")
        )

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "booked_on", parse_date("booking_date", self.options.date_formats)
        )


def with_content_hash(raw_df: DataFrame) -> DataFrame:
    """Return stripped bookings with ``row_id`` and a ``content`` hash to find exact duplicates."""
    hashed = raw_df.withColumn("content", unhex(content_hash(BOOKINGS.cells)))
    return strip_columns(hashed, BOOKINGS.cells).withColumnRenamed(
        BOOKINGS.row_id, "row_id"
    )
