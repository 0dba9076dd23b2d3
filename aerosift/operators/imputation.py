"""Impute missing values: group means for numeric columns, the mode for categorical ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from aerosift.functions.cells import MONEY_TYPE
from aerosift.functions.literals import literal, quoted
from aerosift.functions.ratios import rounded_ratio
from aerosift.operators.joins import join_statistics


def mean_rounded_to_cents(sum_column: str, count_column: str) -> Column:
    """Aggregate partial decimal sums and counts into an exact mean, rounded to the cent."""
    total_expr = f"CAST(sum({quoted(sum_column)}) AS decimal(32,12))"
    return expr(rounded_ratio(total_expr, f"sum({quoted(count_column)})")).cast(
        MONEY_TYPE
    )


def mode_from_counts(value_column: str, count_column: str) -> Column:
    """Aggregate value counts into the most frequent non-null value, taking the smallest on a tie.

    Uses precomputed counts because Spark's ``mode`` collects all distinct values in one task.
    """
    value_column = quoted(value_column)
    count_column = quoted(count_column)
    return expr(
        f"min_by({value_column}, (-{count_column}, {value_column})) FILTER (WHERE {value_column} IS NOT NULL)"
    )


def impute_hierarchical_mean(
    missing_df: DataFrame, totals_df: DataFrame, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add the most specific available group mean as ``estimate``, along with its ``level``.

    ``levels`` maps level names to grouping columns, most specific first; no columns means the
    global mean. Rows with a null grouping column are excluded from that level. ``totals_df`` holds
    partial sums of the observed values at any finer grain: a decimal ``total``, a count ``n`` and
    all grouping columns.
    """
    mean_columns = [f"_mean_{depth}" for depth in range(len(levels))]
    for mean_column, group_by in zip(mean_columns, levels.values()):
        means_df = totals_df.groupBy(*group_by).agg(
            mean_rounded_to_cents("total", "n").alias(mean_column)
        )
        missing_df = join_statistics(missing_df, means_df, group_by)
    when_clauses = " ".join(
        f"WHEN {mean_column} IS NOT NULL THEN {literal(level)}"
        for mean_column, level in zip(mean_columns, levels)
    )
    means_sql = ", ".join(mean_columns)
    return missing_df.selectExpr(
        f"* EXCEPT ({means_sql})",
        f"coalesce({means_sql}) AS estimate",
        f"CASE {when_clauses} END AS level",
    )
