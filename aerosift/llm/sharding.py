"""Split rows into equally sized shards, stratified by source.

The rows of each source are shuffled with a seed and spaced evenly over the interval from 0 to 1.
Sorting by this fractional rank interleaves the sources in proportion to their sizes, so any
contiguous range has the corpus's source distribution, including each shard and any prefix read
during training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from aerosift.llm.frames import (
    ROW_KEY,
    column,
    with_row_key,
    join_original_rows,
    with_running_total,
    stage,
    unpack_rows,
)
from aerosift.operators.joins import lookup


def assign_shards(
    documents: DataFrame,
    shards: int,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both 0-based and contiguous.

    Shard row counts differ by at most one. Rows are not grouped by text, so duplicate texts are
    distributed like any other rows.

    Edge cases: a null source is treated as a separate source. Duplicate rows and ids, including
    null ids, each get a slot. With fewer rows than shards, some shards are empty. Other columns
    pass through, except those named ``shard`` or ``slot``. An empty table gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    rows = with_row_key(documents, id_col, source=column(source_col).cast("string"))
    keys = stage(rows.drop("row"))
    num_rows = max(keys.count(), 1)

    shuffle_order = [xxhash64(lit(seed), "id_hash"), "row_hash"]
    ranked = with_running_total(keys, lit(1), by=["source"], order=shuffle_order)
    # Add per-source jitter so that rows from many small sources do not cluster around 0.5.
    jitter = xxhash64(lit(seed), "source") / 2.0**64 + 0.5
    fractional_ranks = lookup(
        ranked, keys.groupBy("source").count(), ["source"], match_nulls=True
    ).select(*ROW_KEY, ((col("before") + jitter) / col("count")).alias("fraction"))
    assignments = (
        with_running_total(
            stage(fractional_ranks), lit(1), by=[], order=["fraction", *ROW_KEY]
        )
        .withColumn("shard", expr(f"int(before * {shards} DIV {num_rows})"))
        .withColumn(
            "slot", expr(f"before - (shard * {num_rows}L + {shards - 1}) DIV {shards}")
        )
    )
    return unpack_rows(join_original_rows(assignments, rows), "shard", "slot")


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of ``assign_shards`` to a new folder as Parquet, partitioned by ``shard``.

    A shard may span several files. Reading them in file name order yields its rows in slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)
