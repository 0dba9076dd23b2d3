"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors.

Most operators compute decisions on narrow rows and shuffle the text only once, to apply them.
``with_row_key`` adds the join key, and ``join_original_rows`` joins the full rows back on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from aerosift.functions.literals import quoted
from aerosift.operators.joins import lookup
from aerosift.sources.files import PARQUET_OPTIONS
from aerosift.sources.scratch import materialize_as_parquet

ROW_KEY = ["id_hash", "row_hash"]

# For word counts and shingling, a word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def stage(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise ``df`` in the shared scratch folder and release its upstream shuffle files."""
    return materialize_as_parquet(df, folder, PARQUET_OPTIONS)


def with_row_key(df: DataFrame, id_col: str, **derived_cols: Column) -> DataFrame:
    """Nest each row in a ``row`` struct, and add ``ROW_KEY`` and the derived columns.

    Nesting prevents name collisions between the caller's columns and an operator's own. Only rows
    that are equal in every column share a key.
    """
    hash_inputs = []
    for field in df.schema:
        data_type = field.dataType
        col = column(field.name)
        is_hashable = isinstance(data_type, AtomicType) and not isinstance(
            data_type, VariantType
        )
        hash_inputs += [col if is_hashable else col.cast("string"), col.isNull()]
    return df.select(
        struct("*").alias("row"),
        xxhash64(column(id_col)).alias("id_hash"),
        xxhash64(*hash_inputs).alias("row_hash"),
        *(value.alias(name) for name, value in derived_cols.items()),
    )


def join_original_rows(decisions: DataFrame, keyed_rows: DataFrame) -> DataFrame:
    """Join each decision to its original ``row``, deduplicating on the key to avoid fan-out."""
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy("row_hash"))
    deduplicated = keyed_rows.select("row", *ROW_KEY, row_number.alias("copy")).filter(
        "copy = 1"
    )
    return decisions.join(deduplicated.drop("copy"), ROW_KEY)


def unpack_rows(df: DataFrame, *col_names: str, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the result columns, replacing any with the same name."""
    row = F.col("row")
    for name, value in (
        {name: F.col(name) for name in col_names} | result_cols
    ).items():
        row = row.withField(quoted(name), value)
    return df.select(row.alias("row")).select("row.*")


def with_running_total(
    df: DataFrame, value: Column, by: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the preceding rows of the same group.

    The rows are sorted globally, so a large group spans many partitions. Each partition computes
    its own prefix sums, and only one subtotal per group and partition is exchanged. ``df`` is
    read twice.
    """
    position_cols = {
        "_part": spark_partition_id(),
        "_at": monotonically_increasing_id(),
    }
    sorted_rows = stage(
        df.orderBy(*by, *order).withColumns({"_value": value, **position_cols})
    )
    subtotals = sorted_rows.groupBy(*by, "_part").agg(F.sum("_value").alias("_value"))
    partition_offsets = subtotals.select(
        *by, "_part", _sum_preceding(by, "_part").alias("_base")
    )
    local_totals = sorted_rows.withColumn(
        "before", _sum_preceding([*by, "_part"], "_at")
    )
    return (
        lookup(local_totals, partition_offsets, [*by, "_part"], match_nulls=True)
        .withColumn("before", F.col("before") + F.col("_base"))
        .drop("_value", "_part", "_at", "_base")
    )


def deterministic_sample(
    df: DataFrame, key_col: str, limit: int, seed: int
) -> DataFrame:
    """Sample at most ``limit`` rows reproducibly, using a seeded hash of a unique key."""
    key_hash = xxhash64(lit(seed), key_col)
    # Pre-filter so that thousands of partitions do not each contribute ``limit`` rows.
    fraction = min(1.0, (2 * limit + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key_col)
        .limit(limit)
    )


def _sum_preceding(by: Sequence[str], order: str) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("_value").over(window), lit(0))
