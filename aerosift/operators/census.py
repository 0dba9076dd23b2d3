"""Compute row counts and key statistics for several tables in one job, and reconcile replicas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright
from pyspark.sql.types import StructType

from aerosift.functions.literals import literal, quoted
from aerosift.functions.payloads import content_digest
from aerosift.operators.joins import key_counts, union_all

Label = TypeVar("Label")


def union_table_metrics(metrics: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table metrics, tagging each row with its ``table_name``."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS table_name", "*")
        for name, df in metrics.items()
    )


def row_counts(
    tables: Mapping[str, DataFrame], table_names: Iterable[str]
) -> dict[str, int]:
    """Return the row count of each named table, or 0 if the table is missing."""
    counts = dict.fromkeys(table_names, 0)
    existing_tables = {name: tables[name].select() for name in counts if name in tables}
    if existing_tables:
        counts.update(
            union_table_metrics(existing_tables).groupBy("table_name").count().collect()
        )
    return counts


def next_id(tables: Mapping[str, DataFrame], table_name: str, id_column: str) -> int:
    """Return the table's maximum id plus one, or 1 if the table is empty or missing."""
    max_id = (
        tables[table_name].agg(F.max(id_column)).first()[0]
        if table_name in tables
        else None
    )
    return 1 if max_id is None else max_id + 1


class KeyStats(NamedTuple):
    """Key statistics for one table.

    ``duplicate_keys`` counts keys that occur more than once. Duplicated bigint ids in the same
    bitmap bucket count as one, so it is a lower bound.
    """

    row_count: int = 0
    duplicate_keys: int = 0
    least_id: int | None = None


def compute_key_stats(key_dfs: Mapping[Label, DataFrame]) -> dict[Label, KeyStats]:
    """Check several DataFrames, each containing only key columns, for duplicates in one shuffle.

    Ids tend to be consecutive, so they are shuffled as 64-bit bitmaps rather than individually.
    """

    def normalize_keys(index: int, df: DataFrame) -> DataFrame:
        key = quoted(df.columns[0])
        dtypes = [dtype for _, dtype in df.dtypes]
        if dtypes == ["bigint"]:
            return df.selectExpr(
                f"{index} AS slot", "string(NULL) AS text", f"{key} AS id"
            )
        key_expr = key if dtypes == ["string"] else "to_json(struct(*))"
        return df.selectExpr(
            f"{index} AS slot", f"{key_expr} AS text", "bigint(NULL) AS id"
        )

    buckets_df = (
        union_all(
            normalize_keys(index, df) for index, df in enumerate(key_dfs.values())
        )
        .groupBy("slot", "text", bitmap_bucket("id"))
        .agg(
            expr("count(*) AS size"),
            count_distinct_in_bucket("id").alias("ids"),
            expr("min(id) id"),
        )
    )
    stats_df = buckets_df.groupBy("slot").agg(
        F.sum("size"), expr("count_if(size > greatest(ids, 1))"), F.min("id")
    )
    stats_by_index = {
        index: KeyStats(*metrics) for index, *metrics in stats_df.collect()
    }
    return {
        label: stats_by_index.get(index, KeyStats())
        for index, label in enumerate(key_dfs)
    }


def bitmap_bucket(column: str) -> Column:
    """Return the bitmap bucket of a bigint. Each bucket covers 64 consecutive integers."""
    return shiftright(column, 6)


def count_distinct_in_bucket(column: str) -> Column:
    """Count distinct values using a bitmap. Each group must lie within one ``bitmap_bucket``."""
    return expr(f"bit_count(bit_or(shiftleft(1L, int({quoted(column)} & 63))))")


def differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count the rows on either side that have no identical row on the other.

    Returns a single row with the count in ``differing_rows``.
    """
    row_hash = content_digest(left.columns).alias("content")
    counts_df = key_counts(
        ["content"], in_left=left.select(row_hash), in_right=right.select(row_hash)
    )
    return counts_df.filter("in_left = 0 OR in_right = 0").selectExpr(
        "coalesce(sum(in_left + in_right), 0) AS differing_rows"
    )


class SchemaDifference(NamedTuple):
    """A schema diff as sorted column names. ``differing_columns`` differ in type or nullability."""

    missing_in_target: list[str]
    missing_in_source: list[str]
    differing_columns: list[str]


def compare_schemas(source: StructType, target: StructType) -> SchemaDifference:
    """Compare two schemas by column name, ignoring column order."""
    source_fields = {field.name: (field.dataType, field.nullable) for field in source}
    target_fields = {field.name: (field.dataType, field.nullable) for field in target}
    return SchemaDifference(
        sorted(source_fields.keys() - target_fields.keys()),
        sorted(target_fields.keys() - source_fields.keys()),
        sorted(
            name
            for name in source_fields.keys() & target_fields.keys()
            if source_fields[name] != target_fields[name]
        ),
    )
