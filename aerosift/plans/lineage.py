"""Raw layer contents and ingestion lineage: parsed values, record hashes, batches and runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, last, lit

from aerosift.functions.cells import as_number, as_time, strip_columns
from aerosift.functions.literals import literal, sql_value_at
from aerosift.functions.payloads import json_payload, record_hash
from aerosift.model import (
    COMPLETED_WITH_ERRORS,
    ENTITIES,
    FIRST_DATA_LINE,
    SUCCEEDED,
    Entity,
)
from aerosift.operators.census import (
    count_distinct_in_bucket,
    union_table_metrics,
    bitmap_bucket,
)
from aerosift.operators.joins import join_statistics, flag_key_matches, union_all
from aerosift.operators.numbering import number_rows
from aerosift.sources.tables import Tables

# Raw columns expected to contain numeric or date/time values.
TYPED_COLUMNS = (
    "departure_time",
    "arrival_time",
    "duration",
    "booking_date",
    "age",
    "date_of_birth",
    "amount",
)


def parse_typed_columns(raw_tables: Tables) -> DataFrame:
    """Unpivot ``TYPED_COLUMNS`` and return each value as stripped text, a number and a timestamp."""
    unpivoted_df = union_all(
        raw_tables[entity.raw_table]
        .withColumnRenamed(entity.row_id, "row_id")
        .unpivot(
            "row_id",
            [c for c in entity.cells if c in TYPED_COLUMNS],
            "column_name",
            "stripped",
        )
        for entity in ENTITIES
    )
    return strip_columns(unpivoted_df, ["stripped"]).select(
        "column_name",
        "row_id",
        "stripped",
        as_number("stripped").alias("number_value"),
        as_time("stripped").alias("time_value"),
    )


def with_hash_and_payload(df: DataFrame, entity: Entity) -> DataFrame:
    """Add ``record_hash`` and ``raw_payload``, computed from the entity's source columns."""
    return df.withColumns(
        {
            "record_hash": record_hash(entity.cells),
            "raw_payload": json_payload(entity.cells),
        }
    )


def compute_hashes_and_payloads(raw_tables: Tables) -> DataFrame:
    """Return the record hash and JSON payload of every raw row."""
    return union_all(
        with_hash_and_payload(raw_tables[entity.raw_table], entity).selectExpr(
            f"{literal(entity.name)} AS entity_name",
            f"{entity.row_id} AS row_id",
            "record_hash",
            "raw_payload",
        )
        for entity in ENTITIES
    )


def build_batch_manifest(raw_tables: Tables) -> DataFrame:
    """Return one row per ingestion batch, with its source row range and missing row count."""
    batch_keys = ("run_id", "sheet", "batch_id")
    source_rows = union_all(
        raw_tables[entity.raw_table]
        .withColumn("sheet", lit(sheet_index))
        .select(*batch_keys, "source_row_num", "ingestion_timestamp")
        for sheet_index, entity in enumerate(ENTITIES)
    )
    # Count distinct row numbers with 64-bit bitmaps to shuffle bitmaps instead of individual rows.
    buckets = source_rows.groupBy(*batch_keys, bitmap_bucket("source_row_num")).agg(
        count_distinct_in_bucket("source_row_num").alias("present"),
        expr("min(source_row_num) AS first_line"),
        expr("max(source_row_num) AS last_line"),
        expr("count(*) AS row_count"),
        expr("min(ingestion_timestamp) AS started_at"),
    )
    batches = buckets.groupBy(*batch_keys).agg(
        expr("min(first_line) AS source_row_start"),
        expr("max(last_line) AS source_row_end"),
        expr("sum(row_count) AS row_count"),
        expr("max(last_line) - min(first_line) + 1 - sum(present) AS missing_rows"),
        expr("min(started_at) AS started_at"),
    )
    load_order = ("sheet", "source_row_start", "batch_id")
    return number_rows(batches, ["run_id"], load_order, "batch_number").selectExpr(
        "run_id",
        f"{sql_value_at((entity.raw_table for entity in ENTITIES), 'sheet')} AS table_name",
        "batch_id",
        "batch_number",
        "source_row_start",
        "source_row_end",
        "row_count",
        "missing_rows",
        f"if(missing_rows = 0, '{SUCCEEDED}', '{COMPLETED_WITH_ERRORS}') AS status",
        "started_at",
    )


def count_stored_rows(raw_tables: Tables) -> DataFrame:
    """Return ``actual_count`` and the ``line_count`` implied by row numbers, per raw table and run."""
    row_numbers_by_table = {
        e.raw_table: raw_tables[e.raw_table].select("run_id", "source_row_num")
        for e in ENTITIES
    }
    return (
        union_table_metrics(row_numbers_by_table)
        .groupBy("table_name", "run_id")
        .agg(
            expr("count(*) AS actual_count"),
            expr(f"max(source_row_num) - {FIRST_DATA_LINE - 1} AS line_count"),
        )
    )


def get_latest_successful_run(ledger: DataFrame) -> DataFrame:
    """Return a single row with the ``latest_run_id`` among successful runs (null if there are none)."""
    successful_runs = ledger.filter(col("status") == SUCCEEDED)
    return successful_runs.selectExpr(
        "max((started_at, run_id)).run_id AS latest_run_id"
    )


def build_run_ledger_report(tables: Tables) -> DataFrame:
    """List ingestion runs with their raw row counts and the previous successful run per file hash."""
    ledger = tables["etl_runs"]
    previous_runs_window = (
        Window.partitionBy("file_hash")
        .orderBy("started_at", "run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    successful_run_id = expr(
        f"if(status = '{SUCCEEDED}' AND file_hash IS NOT NULL, run_id, NULL)"
    )
    runs = ledger.withColumn(
        "repeats_run_id", last(successful_run_id, True).over(previous_runs_window)
    )
    row_counts = (
        count_stored_rows(tables)
        .groupBy("run_id")
        .agg(expr("sum(actual_count) AS raw_rows"))
    )
    return join_statistics(
        runs.join(row_counts, "run_id", "left"), get_latest_successful_run(ledger)
    ).selectExpr(
        "run_id",
        "status",
        "double(CAST(ended_at - started_at AS decimal(19,6))) AS duration_seconds",
        "coalesce(raw_rows, 0) AS raw_rows",
        "run_id <=> latest_run_id AS is_latest_success",
        "repeats_run_id",
    )


def with_ingestion_decision(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a ``decision`` column: SKIP if the file hash has a successful run, otherwise INGEST."""
    successful_runs = ledger.filter(col("status") == SUCCEEDED)
    return flag_key_matches(files, successful_runs, ["file_hash"], "_done").selectExpr(
        "* EXCEPT (_done)", "if(_done, 'SKIP', 'INGEST') AS decision"
    )
