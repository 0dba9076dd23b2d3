"""Detect duplicate rows and keys, and deduplicate by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, max_by, row_number

from aerosift.functions.literals import quoted
from aerosift.operators.joins import lookup, union_all
from aerosift.operators.sparse import SparseLookupTable
from aerosift.sources.scratch import materialize_lookup


def find_duplicate_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per duplicated key, with ``row_count`` and any additional aggregates."""
    counts_df = df.groupBy(*keys).agg(expr("count(*) AS row_count"), *aggregates)
    return counts_df.filter("row_count > 1")


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return all rows of each duplicated key, including the first, with the group's aggregates.

    Key comparison is null-safe.
    """
    groups_df = materialize_lookup(find_duplicate_groups(df, keys, *aggregates))
    return lookup(df, groups_df, keys, "inner", match_nulls=True)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return each duplicated key with its minimum ``order_by`` value as ``first_record``."""
    return find_duplicate_groups(df, keys, F.min(order_by).alias("first_record")).drop(
        "row_count"
    )


def flag_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    duplicate_keys: SparseLookupTable | None = None,
) -> DataFrame:
    """Add ``is_repeat``, which is true where an earlier row has the same non-null key.

    ``order_by`` must be unique. Only the result of ``find_duplicate_keys`` is joined back, which
    is usually small; pass it as ``duplicate_keys`` if already computed. To flag exact duplicates,
    use a struct of all business columns as the key.
    """
    if duplicate_keys is None:
        joined_df = lookup(df, find_duplicate_keys(df, keys, order_by), keys)
    else:
        joined_df = duplicate_keys.add_to(df)
    return joined_df.selectExpr(
        "* EXCEPT (first_record)",
        f"coalesce({quoted(order_by)} > first_record, false) AS is_repeat",
    )


def deduplicate_keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    duplicate_keys: SparseLookupTable | None = None,
) -> DataFrame:
    """Keep the first row per non-null key, consistent with ``flag_duplicates``, in one shuffle.

    If ``duplicate_keys`` is provided (see ``find_duplicate_keys``), rows with other keys bypass
    the shuffle.
    """
    non_null_df = df.dropna(subset=list(keys))
    candidates_df, *unique_dfs = (
        [non_null_df] if duplicate_keys is None else duplicate_keys.split(non_null_df)
    )
    deduplicated_df = union_all(
        [deduplicate_by_preference(candidates_df, keys, [order_by]), *unique_dfs]
    )
    return deduplicated_df.withColumn("is_repeat", lit(False))


def last_value_per_key(
    df: DataFrame, keys: Sequence[str], column: str, order_by: str
) -> DataFrame:
    """Build a lookup table with the last value of ``column`` per key, ordered by ``order_by``."""
    return df.groupBy(*keys).agg(max_by(column, order_by).alias(column))


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, with a 1-based rank in ``place``.

    Spark applies a rank limit in every task before the shuffle, so a hot key shuffles only
    ``limit`` rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("place", row_number().over(window)).filter(f"place <= {limit}")


def deduplicate_by_preference(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the top-ranked row per key. End ``order_by`` with a unique column to break ties."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def top_n_by_score(
    df: DataFrame, score_column: str, tiebreaker: str, limit: int
) -> DataFrame:
    """Return the ``limit`` highest-scoring rows, with a 1-based rank in ``place``.

    Ties are broken by the ``tiebreaker`` column in ascending order.
    """
    top_df = df.orderBy(desc(score_column), tiebreaker).limit(limit)
    sort_struct = (
        f"struct(-{quoted(score_column)}, {quoted(tiebreaker)}, struct(*) AS _row)"
    )
    return (
        top_df.selectExpr(f"sort_array(collect_list({sort_struct})) AS entries")
        .selectExpr("posexplode(entries._row) AS (position, _row)")
        .selectExpr("position + 1 AS place", "_row.*")
    )


def has_conflicting_values(column: str) -> str:
    """Return an aggregate SQL predicate testing for multiple distinct non-null values."""
    return f"min({quoted(column)}) < max({quoted(column)})"


def find_dependency_violations(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the keys that violate the functional dependency ``keys -> column``, ignoring nulls.

    The result includes ``value_count``, ``row_count``, ``least_value`` and ``greatest_value``.
    """
    value_counts_df = df.dropna(subset=[*keys, column]).groupBy(*keys, column).count()
    stats_df = value_counts_df.groupBy(*keys).agg(
        expr("count(*) AS value_count"),
        expr("sum(count) AS row_count"),
        F.min(column).alias("least_value"),
        F.max(column).alias("greatest_value"),
    )
    return stats_df.filter("value_count > 1")
