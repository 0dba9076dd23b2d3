"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, lit, spark_partition_id

from aerosift.functions.literals import sql_in_list, quoted


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution splits
    skewed partitions, but only if both inputs come directly from a shuffle and nothing downstream
    relies on the join's partitioning. A plain equi-join next to an aggregation on the same key
    fails both conditions. A null-safe join partitions on its own expressions, so it meets them.

    Null keys never match unless ``match_nulls`` is set.
    """
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    conditions = [f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()]
    if not match_nulls:
        conditions += [f"{alias} IS NOT NULL" for alias in aliases.values()]
    joined_df = rows.join(
        table.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    return joined_df.drop(*aliases.values())


def skewed_left_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``rows``, which has few rows per key, to a ``table`` with skewed keys.

    Spark cannot split skewed partitions on the right side of a left join, so this unions an inner
    join with an anti join.
    """
    unmatched_df = lookup(rows, table.select(*keys).distinct(), keys, "left_anti")
    return union_all([lookup(table, rows, keys, "inner"), unmatched_df])


def members(
    rows: DataFrame,
    parent_df: DataFrame,
    keys: Sequence[str],
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Return the rows whose key exists in ``parent_df``, using a left semi join."""
    parent_keys_df = parent_df.select(*keys).distinct()
    return lookup(rows, parent_keys_df, keys, "left_semi", match_nulls=match_nulls)


def find_orphans(
    rows: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose foreign key is missing from ``parent_df``, ignoring null keys."""
    non_null_df = rows.dropna(subset=list(keys))
    return lookup(non_null_df, parent_df.select(*keys).distinct(), keys, "left_anti")


def flag_key_matches(
    rows: DataFrame, parent_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Flag whether each row's key exists in ``parent_df``, without join fan-out."""
    parent_keys_df = (
        parent_df.select(*keys).distinct().withColumn(flag_column, lit(True))
    )
    return lookup(rows, parent_keys_df, keys).withColumn(
        flag_column, isnotnull(flag_column)
    )


def key_counts(keys: Sequence[str], **named_dfs: DataFrame) -> DataFrame:
    """Count rows per key, including null keys, with one count column named after each input.

    This supports match, orphan and cardinality checks with one shuffle of partial counts, whereas
    a join would shuffle every row.
    """
    indicators_df = union_all(
        df.selectExpr(
            *map(quoted, keys),
            *(f"{int(column == name)} AS {column}" for column in named_dfs),
        )
        for name, df in named_dfs.items()
    )
    return sum_by_group(indicators_df, keys)


def join_statistics(
    rows: DataFrame,
    stats_df: DataFrame,
    group_by: Sequence[str] = (),
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Add group statistics to each row, or global statistics if ``group_by`` is empty.

    Global statistics are a single row, so they are attached with a scalar subquery, not a join.
    """
    if group_by:
        return lookup(rows, stats_df, group_by, match_nulls=match_nulls)
    with_stats_df = rows.withColumn(
        "_statistics", stats_df.selectExpr("struct(*)").scalar()
    )
    return with_stats_df.selectExpr("* EXCEPT (_statistics)", "_statistics.*")


def sort_for_shuffle(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort each partition by low-cardinality columns to improve compression in the next shuffle."""
    # Spark eliminates a sort below a join unless a possibly order-dependent operator separates
    # them, hence the always-true, nondeterministic filter.
    return rows.sortWithinPartitions(*columns).filter(spark_partition_id() >= 0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def pad_missing_groups(
    rows: DataFrame, column: str, values: Iterable[str | None]
) -> DataFrame:
    """Append a null-filled placeholder row per value so that empty groups appear in aggregates."""
    array_expr = f"CAST(array{sql_in_list(values)} AS array<string>)"
    return union_all(
        [
            rows,
            rows.sparkSession.sql(f"SELECT explode({array_expr}) AS {quoted(column)}"),
        ]
    )


def sum_by_group(rows: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Sum every non-grouping column per group, preserving column names. Null sums become 0."""
    measures = [quoted(column) for column in rows.columns if column not in group_by]
    return rows.groupBy(*group_by).agg(
        *(expr(f"coalesce(sum({measure}), 0) AS {measure}") for measure in measures)
    )
