"""Single-pass estimates using mergeable sketches. Only fixed-size summaries are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from aerosift.functions.literals import literal, quoted

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14

# The frequent-items sketch's error is less than this factor * row count / items tracked.
_FREQUENT_ITEMS_ERROR = 3.5

# Per-task sketches are first merged into this many buckets, so no single task reads them all.
_MERGE_BUCKETS = 256


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch."""
    quoted_column = quoted(column)
    return expr(
        f"hll_sketch_agg(nvl2({quoted_column}, xxhash64({quoted_column}), NULL), {HLL_PRECISION})"
    )


def distinct_estimate(sketch_column: str) -> Column:
    """Merge a group's HyperLogLog sketches and estimate its distinct count."""
    return expr(
        f"coalesce(hll_sketch_estimate(hll_union_agg({quoted(sketch_column)})), 0)"
    )


def frequent_values(df: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """Find the values that account for at least ``share`` of their column's non-null values.

    Returns ``column_name``, ``key_value``, ``count_estimate`` and the exact ``total_cells``.
    Estimated frequencies are within ``share / 4``, so no value below ``share / 2`` is reported.
    """
    max_items_tracked = math.ceil(4 * _FREQUENT_ITEMS_ERROR / share)
    top_k = math.ceil(2 / share)
    quoted_names = [quoted(column) for column in columns]
    buckets = df.withColumn("_lane", spark_partition_id() % _MERGE_BUCKETS).groupBy(
        "_lane"
    )
    sketches_df = buckets.agg(
        *(
            expr(
                f"""struct(approx_top_k_accumulate({name}, {max_items_tracked}) AS sketch,
                           count({name}) AS cells) AS {name}"""
            )
            for name in quoted_names
        )
    )
    stack_args = ", ".join(
        f"{literal(column)}, {name}" for column, name in zip(columns, quoted_names)
    )
    merged_df = (
        sketches_df.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_name, part)"
        )
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k_combine(part.sketch, {max_items_tracked}) AS sketch"),
            expr("sum(part.cells) AS total_cells"),
        )
    )
    return merged_df.selectExpr(
        "column_name",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (key_value, count_estimate)",
        "total_cells",
    ).filter(
        f"key_value IS NOT NULL AND count_estimate >= total_cells * {0.75 * share}D"
    )
