"""Base class and options shared by all entity cleaners."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from aerosift.concurrency import computed_once
from aerosift.functions.cells import DATE_FORMATS, strip_columns
from aerosift.functions.literals import literal
from aerosift.functions.payloads import json_payload
from aerosift.model import LINEAGE_COLUMNS, Entity
from aerosift.operators.dedup import flag_duplicates, find_duplicate_keys
from aerosift.operators.joins import lookup, members, union_all
from aerosift.operators.rules import (
    Correction,
    ValidationRule,
    any_correction,
    correction_events,
    with_rejection_details,
)
from aerosift.operators.sparse import SparseLookupTable
from aerosift.session import utc_now
from aerosift.sources.scratch import materialize_lookup
from aerosift.sources.tables import Tables


@dataclass(frozen=True)
class CleaningOptions:
    """Options that control cleaning and which outputs are computed.

    Rows are compared only within groups defined by the ``scope`` columns. An empty scope cleans
    all rows together; ``("run_id",)`` cleans multiple runs independently in a single pass.

    Payment imputation needs the clean bookings, so they are materialized up front with
    ``booking_columns``. If ``fill_payments`` is false, that work is skipped and clean payments
    omit the amount and method.

    ``earlier`` holds the raw tables and clean bookings of previous runs. New rows are deduplicated
    against those, and means cover both. Previous rows keep their outcome, except that a clean
    booking may be superseded by a new version. Dates and times are parsed with ``date_formats``.
    """

    scope: Sequence[str] = ()
    fill_payments: bool = True
    booking_columns: Sequence[str] = ("*",)
    earlier: Tables | None = None
    date_formats: Sequence[str] = DATE_FORMATS
    processed_at: datetime = field(default_factory=utc_now)


def strip_raw_rows(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Select ``row_id``, lineage and stripped source columns, with raw values in ``original``."""
    source_columns_sql = ", ".join(entity.cells)
    df = raw_df.selectExpr(
        f"{entity.row_id} AS row_id",
        *LINEAGE_COLUMNS,
        f"struct({source_columns_sql}) AS original",
        *entity.cells,
    )
    return strip_columns(df, entity.cells)


class Cleaner(ABC):
    """Splits an entity's raw rows into accepted and rejected rows, and records corrections."""

    entity: ClassVar[Entity]
    columns: ClassVar[Sequence[str]]
    rules: ClassVar[Sequence[ValidationRule]]
    corrections: ClassVar[Sequence[Correction]]

    def __init__(self, tables: Tables, options: CleaningOptions) -> None:
        self.tables = tables
        self.options = options
        self.keys = [*options.scope, self.entity.key]

    @computed_once
    def rows(self) -> DataFrame:
        return self._read(self.tables)

    @abstractmethod
    def accepted(self) -> DataFrame:
        """Return the clean table."""

    @abstractmethod
    def verdicts(self) -> DataFrame:
        """Return typed rows with ``issue_category``, at least all rejected or corrected ones."""

    def rejected(self) -> DataFrame:
        """Return the rejected rows in a schema shared by all entities."""
        return self._described(self.verdicts().filter("issue_category IS NOT NULL"))

    def incidents(self) -> DataFrame:
        """Return rejected and corrected rows in the ``rejected`` schema, plus ``corrections``."""
        incident_rows = self._with_fills(self.verdicts()).filter(
            f"issue_category IS NOT NULL OR {any_correction(self.corrections)}"
        )
        events = correction_events(self.corrections, self.entity.key)
        return self._described(
            incident_rows.withColumn("corrections", events), "corrections"
        )

    def _read(self, tables: Tables) -> DataFrame:
        return strip_raw_rows(tables[self.entity.raw_table], self.entity)

    def _all_raw(self, entity: Entity) -> DataFrame:
        """Union the entity's current raw rows with those from any previous runs."""
        table_sets = (self.tables, self.options.earlier)
        return union_all(
            tables[entity.raw_table] for tables in table_sets if tables is not None
        )

    def _with_repeats(self, df: DataFrame) -> DataFrame:
        """Add ``is_repeat``, true if an earlier row in the current input has the same key."""
        return flag_duplicates(df, self.keys, "row_id", self._repeated_keys)

    @computed_once
    def _repeated_keys(self) -> SparseLookupTable:
        return SparseLookupTable(
            find_duplicate_keys(self.rows, self.keys, "row_id"), self.keys
        )

    def _after_earlier(self, df: DataFrame) -> DataFrame:
        """Also set ``is_repeat`` for keys seen in a previous run."""
        if self.options.earlier is None:
            return df
        flagged = lookup(df, self._taken_keys, self.keys)
        return flagged.withColumn(
            "is_repeat", expr("is_repeat OR taken <=> true")
        ).drop("taken")

    @computed_once
    def _taken_keys(self) -> DataFrame:
        previous_keys = self._read(self.options.earlier).select(*self.keys)
        overlapping_keys = members(previous_keys, self.rows, self.keys).distinct()
        return materialize_lookup(overlapping_keys.withColumn("taken", lit(True)))

    def _with_fills(self, df: DataFrame) -> DataFrame:
        """Add imputation values derived from other rows. A no-op by default."""
        return df

    def _lineage(self) -> list[str]:
        """Return a clean row's leading columns, reusing the raw row id as the surrogate key."""
        processed_at = f"{literal(self.options.processed_at)} AS processed_at"
        return [f"row_id AS {self.entity.clean_id}", *LINEAGE_COLUMNS, processed_at]

    def _described(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        flattened = with_rejection_details(df, self.rules).selectExpr(
            f"{literal(self.entity.name)} AS entity_name",
            "row_id",
            *LINEAGE_COLUMNS,
            f"{self.entity.key} AS record_identifier",
            "issue_category",
            "severity",
            "reason",
            *extra_columns,
            "original.*",
        )
        source_columns = self.entity.cells
        return flattened.withColumn(
            "original_payload", json_payload(source_columns)
        ).drop(*source_columns)
