"""Ordered validation rules and audited corrections, declared as data and run as one projection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from aerosift.functions.literals import literal


@dataclass(frozen=True)
class ValidationRule:
    """Reject rows for which the SQL predicate ``fails_when`` is true. A null result passes."""

    category: str
    fails_when: str
    reason: str
    severity: str = "error"


@dataclass(frozen=True)
class Correction:
    """An audited correction. All fields except ``action`` and ``reason`` are SQL expressions."""

    rule: str
    action: str
    applies_when: str
    after: str
    reason: str
    before: str = "NULL"
    confidence: str = "NULL"
    record: str | None = None


def apply_rules(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Add ``issue_category`` from the first rule a row fails, or null if it passes them all."""
    when_clauses = " ".join(
        f"WHEN {rule.fails_when} THEN {literal(rule.category)}" for rule in rules
    )
    return df.withColumn("issue_category", expr(f"CASE {when_clauses} END"))


def with_rejection_details(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Add the ``severity`` and ``reason`` for each row's ``issue_category``."""

    def map_category_to(values: Sequence[str]) -> Column:
        when_clauses = " ".join(
            f"WHEN {literal(rule.category)} THEN {literal(value)}"
            for rule, value in zip(rules, values)
        )
        return expr(f"CASE issue_category {when_clauses} END")

    return df.withColumns(
        {
            "severity": map_category_to([rule.severity for rule in rules]),
            "reason": map_category_to([rule.reason for rule in rules]),
        }
    )


def any_correction(corrections: Sequence[Correction]) -> str:
    """Return a SQL predicate that is true if at least one correction applies to the row."""
    return " OR ".join(f"({correction.applies_when})" for correction in corrections)


def correction_events(corrections: Sequence[Correction], record_id_expr: str) -> Column:
    """Build an array with one audit event per correction, or null where it does not apply.

    ``record_id_expr`` is the default record identifier, used unless a correction sets ``record``.
    """
    event_exprs = [
        f"""CASE WHEN {correction.applies_when} THEN named_struct(
                'record_identifier', CAST({correction.record or record_id_expr} AS string),
                'rule_identifier', {correction.rule},
                'action', {literal(correction.action)},
                'before_value', CAST({correction.before} AS string),
                'after_value', CAST({correction.after} AS string),
                'reason', {literal(correction.reason)},
                'confidence', CAST({correction.confidence} AS decimal(5,4))) END"""
        for correction in corrections
    ]
    return expr(f"array({', '.join(event_exprs)})")
