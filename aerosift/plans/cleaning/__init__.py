"""Convert raw strings to typed rows, accepting or quarantining each and auditing every change."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from aerosift.concurrency import map_concurrently
from aerosift.model import Entity
from aerosift.operators.joins import union_all
from aerosift.plans.cleaning.base import Cleaner, CleaningOptions
from aerosift.plans.cleaning.bookings import BookingCleaner
from aerosift.plans.cleaning.flights import FlightCleaner
from aerosift.plans.cleaning.passengers import PassengerCleaner
from aerosift.plans.cleaning.payments import PaymentCleaner
from aerosift.sources.tables import Tables


class CleaningPlan:
    """A plan for cleaning the raw tables in ``tables``. See ``CleaningOptions`` for options."""

    def __init__(self, tables: Tables, **options: object) -> None:
        self.options = CleaningOptions(**options)
        self.flights = FlightCleaner(tables, self.options)
        self.bookings = BookingCleaner(tables, self.options)
        self.passengers = PassengerCleaner(tables, self.options)
        self.payments = PaymentCleaner(tables, self.options, self.bookings)
        self.cleaners: dict[Entity, Cleaner] = {
            cleaner.entity: cleaner
            for cleaner in (self.flights, self.bookings, self.passengers, self.payments)
        }

    def accepted(self, entity: Entity) -> DataFrame:
        return self.cleaners[entity].accepted()

    def quarantine(self) -> DataFrame:
        return build_quarantine_rows(
            self._of_all_entities(lambda cleaner: cleaner.rejected())
        )

    def audit(self) -> DataFrame:
        return build_audit_rows(
            self._of_all_entities(lambda cleaner: cleaner.incidents())
        )

    def _of_all_entities(self, get_df: Callable[[Cleaner], DataFrame]) -> DataFrame:
        return union_all(
            map_concurrently(
                self.flights.rows.sparkSession, get_df, self.cleaners.values()
            )
        )


def build_quarantine_rows(incidents_df: DataFrame) -> DataFrame:
    """Return one row per rejected raw row, with its reason, lineage and original payload."""
    return incidents_df.filter("issue_category IS NOT NULL").selectExpr(
        "entity_name",
        "row_id",
        "run_id",
        "batch_id",
        "source_row_num",
        "record_identifier",
        "issue_category",
        "severity",
        "reason",
        "original_payload",
        "concat('source_file=', source_file) AS trace_details",
    )


def build_audit_rows(incidents_df: DataFrame) -> DataFrame:
    """Return one audit row per correction, with its rule and the before and after values."""
    lineage_columns = ("entity_name", "row_id", "run_id", "batch_id")
    return (
        incidents_df.selectExpr(*lineage_columns, "explode(corrections) AS event")
        .filter("event IS NOT NULL")
        .selectExpr(*lineage_columns, "event.*")
    )
