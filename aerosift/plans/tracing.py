"""Row-level lineage from each reported booking to its source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerosift.concurrency import map_concurrently
from aerosift.model import BOOKINGS, ENTITIES, LINEAGE_COLUMNS, PAYMENTS, Entity
from aerosift.operators.dedup import deduplicate_keep_first
from aerosift.operators.joins import lookup, union_all
from aerosift.operators.sparse import SparseLookupTable
from aerosift.plans.cleaning import CleaningPlan

_APPLIED_RULES_EXPR = "array_join(array_sort(corrections.rule_identifier), ', ')"


def build_booking_lineage(cleaning_plan: CleaningPlan) -> DataFrame:
    """Return the lineage, ``outcome`` and ``applied_rules`` of each clean booking's source rows.

    A booking's source rows are all raw bookings and payments with its ID, plus the first raw row
    for its flight and for its passenger. The outcome is CLEAN or the rejection category.
    """
    bookings = cleaning_plan.accepted(BOOKINGS)

    def build_entity_lineage(entity: Entity) -> DataFrame:
        cleaner = cleaning_plan.cleaners[entity]
        issues = cleaner.incidents().selectExpr(
            "row_id", "issue_category", f"{_APPLIED_RULES_EXPR} AS rules"
        )
        issue_lookup = SparseLookupTable(issues, ["row_id"])
        if entity in (BOOKINGS, PAYMENTS):
            source_rows = issue_lookup.add_to(cleaner.rows)
            lineage_df = lookup(
                source_rows, bookings.select("booking_id"), ["booking_id"], "left_semi"
            )
        else:
            source_rows = deduplicate_keep_first(
                issue_lookup.add_to(cleaner.rows), [entity.key], "row_id"
            )
            lineage_df = lookup(
                bookings.select("booking_id", entity.key),
                source_rows,
                [entity.key],
                "inner",
            )
        return lineage_df.selectExpr(
            "booking_id",
            f"'{entity.name}' AS entity_name",
            "row_id",
            *LINEAGE_COLUMNS,
            "coalesce(issue_category, 'CLEAN') AS outcome",
            "nullif(rules, '') AS applied_rules",
        )

    return union_all(
        map_concurrently(bookings.sparkSession, build_entity_lineage, ENTITIES)
    )
