"""Summary statistics and z-score outlier detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from aerosift.functions.literals import quoted
from aerosift.operators.joins import join_statistics

# Prevents floating-point error from flagging a value exactly on the threshold as an outlier.
_TOLERANCE = 1e-9


def compute_moments(
    df: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mean``, ``variance``, ``least`` and ``greatest`` per group, ignoring nulls.

    ``variance`` is the population variance.
    """
    quoted_column = quoted(column)
    return df.groupBy(*group_by).agg(
        expr(f"double(count({quoted_column})) AS n"),
        expr(
            f"try_divide(double(sum({quoted_column})), count({quoted_column})) AS mean"
        ),
        expr(f"var_pop({quoted_column}) AS variance"),
        expr(f"min({quoted_column}) AS least"),
        expr(f"max({quoted_column}) AS greatest"),
    )


def pool_moments(
    moments_df: DataFrame, group_by: Sequence[str], weight_column: str
) -> DataFrame:
    """Pool ``compute_moments`` results into coarser groups, weighted by ``weight_column``.

    The weights are repeat counts, which gives the statistics of a many-to-many join without
    materializing it. Spark has no weighted variance, so subgroups of equal weight are pooled
    first, leaving one row per group and distinct weight for the window.
    """
    by_weight_df = moments_df.groupBy(
        *group_by, expr(f"n * {quoted(weight_column)} AS _weight")
    ).agg(
        expr(f"sum(n * {quoted(weight_column)}) AS n"),
        expr("avg(mean) AS mean"),
        expr("avg(variance) + var_pop(mean) AS variance"),
        expr("min(least) AS least"),
        expr("max(greatest) AS greatest"),
    )
    window = Window.partitionBy(*group_by)
    pooled_mean = expr("sum(n * mean)").over(window) / F.sum("n").over(window)
    return (
        by_weight_df.withColumn("_centre", pooled_mean)
        .groupBy(*group_by)
        .agg(
            expr("sum(n) AS n"),
            expr("min(_centre) AS mean"),
            expr("sum(n * (variance + pow(mean - _centre, 2))) / sum(n) AS variance"),
            expr("min(least) AS least"),
            expr("max(greatest) AS greatest"),
        )
    )


def mean_stddev_from_moments(
    moments_df: DataFrame, group_by: Sequence[str] = (), *, sample: bool = False
) -> DataFrame:
    """Derive ``mean`` and ``stddev`` from ``compute_moments`` results.

    ``stddev`` is exactly 0 when all values in a group are equal.
    """
    variance_expr = "variance * n / (n - 1)" if sample else "variance"
    return moments_df.selectExpr(
        *map(quoted, group_by),
        "mean",
        f"if(least = greatest, 0D, sqrt({variance_expr})) AS stddev",
    )


def outlier_threshold(sigmas: float) -> str:
    """Return a SQL expression for the distance from ``mean`` beyond which a value is an outlier.

    It evaluates to null when ``stddev`` is zero or null, as such a group cannot have outliers.
    """
    return f"nullif(stddev, 0) * {sigmas + _TOLERANCE}D"


def flag_outliers(
    df: DataFrame,
    column: str,
    sigmas: float,
    group_by: Sequence[str] = (),
    *,
    sample: bool = False,
    two_sided: bool = False,
) -> DataFrame:
    """Add the group's ``mean`` and ``stddev`` and an ``is_outlier`` flag to each row.

    Outliers lie more than ``sigmas`` standard deviations above the mean, or in either direction
    if ``two_sided`` is set.
    """
    stats_df = mean_stddev_from_moments(
        compute_moments(df, column, group_by), group_by, sample=sample
    )
    deviation = f"{quoted(column)} - mean"
    distance = f"abs({deviation})" if two_sided else deviation
    return join_statistics(df, stats_df, group_by).withColumn(
        "is_outlier", expr(f"coalesce({distance} > {outlier_threshold(sigmas)}, false)")
    )
