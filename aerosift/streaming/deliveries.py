"""Monitor an inbox, and ingest and clean each complete delivery as a separate run.

After uploading all files of a delivery, the sender writes a new JSON announcement file under
``<inbox>/complete/``. The stream reads these announcements, so it never sees a partial delivery.

- ``{"source": <path in the inbox>}`` refers to a workbook or a folder of CSV files.
- ``{"run_id": ..., "delivery": <name>}`` refers to raw rows that already have lineage columns,
  stored as Parquet in ``<inbox>/<raw table>/delivery=<name>/``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from aerosift.concurrency import map_concurrently, run_concurrently
from aerosift.errors import BadDelivery
from aerosift.jobs.cleaning import clean_run, create_output_tables, store_cleaning
from aerosift.jobs.ingestion import ingest
from aerosift.jobs.ledger import Run, find_runs, record_runs
from aerosift.model import ENTITIES, SUCCEEDED, Entity
from aerosift.operators.census import next_id
from aerosift.operators.merge import id_shift
from aerosift.plans.cleaning import CleaningPlan
from aerosift.plans.lineage import with_hash_and_payload
from aerosift.session import utc_now
from aerosift.sources.files import FileSystem, without_globs
from aerosift.sources.tables import Tables, overlay, create_small_table
from aerosift.sources.warehouse import Transaction, Warehouse, read_run_rows
from aerosift.streaming.increments import POLL_SECONDS, start_merge_stream

ANNOUNCEMENTS = "complete"
ANNOUNCEMENT_SCHEMA = "run_id string, delivery string, source string"
MAX_ANNOUNCEMENTS_PER_INCREMENT = 100


def watch_deliveries(
    inbox: str,
    references: Tables,
    warehouse: Warehouse,
    poll_seconds: float | None = POLL_SECONDS,
) -> StreamingQuery:
    """Append each announced delivery to the raw layer and clean it independently.

    Parquet deliveries in the same micro-batch share Spark jobs and a single commit, which also
    records them in the ledger. Runs already recorded as succeeded are skipped. A failure records no
    success and terminates the query, which retries the same deliveries on restart.
    """
    spark = warehouse.spark
    FileSystem(spark, inbox).make_folder(f"{inbox}/{ANNOUNCEMENTS}")
    create_output_tables(warehouse)
    with warehouse.transaction() as setup_transaction:
        for entity in ENTITIES:
            schema = f"{entity.raw_schema}, record_hash string, raw_payload string"
            setup_transaction.create(entity.raw_table, schema)
    announcements_df = (
        spark.readStream.schema(ANNOUNCEMENT_SCHEMA)
        .options(mode="FAILFAST", maxFilesPerTrigger=MAX_ANNOUNCEMENTS_PER_INCREMENT)
        .json(without_globs(f"{inbox}/{ANNOUNCEMENTS}"))
    )

    def ingest_source_files(batch_df: DataFrame) -> None:
        for (source,) in batch_df.select("source").dropna().collect():
            _ingest_and_clean(f"{inbox}/{source}", references, warehouse)

    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        deliveries = dict(batch_df.filter("source IS NULL").drop("source").collect())
        completed_runs = find_runs(transaction, "run_id", deliveries)
        if pending := {
            run_id: name
            for run_id, name in deliveries.items()
            if run_id not in completed_runs
        }:
            _store_deliveries(
                transaction,
                pending,
                _read_deliveries(spark, inbox, pending),
                references,
            )

    return start_merge_stream(
        announcements_df,
        warehouse,
        "deliveries",
        merge_batch,
        poll_seconds,
        ingest_source_files,
    )


def _ingest_and_clean(source: str, references: Tables, warehouse: Warehouse) -> None:
    run_id = ingest(warehouse, source).require_success().run_id
    snapshot = warehouse.snapshot()
    output_tables = ["quarantine_records", *(entity.clean_table for entity in ENTITIES)]
    if all(read_run_rows(snapshot, name, run_id).isEmpty() for name in output_tables):
        raw_tables = {
            e.raw_table: read_run_rows(snapshot, e.raw_table, run_id) for e in ENTITIES
        }
        clean_run(overlay(references, raw_tables), warehouse, run_id)


def _read_deliveries(
    spark: SparkSession, inbox: str, delivery_by_run: Mapping[str, str]
) -> Tables:
    """Read the raw tables for the announced runs. A delivery may omit some entities."""
    fs = FileSystem(spark, inbox)
    raw_tables, found_deliveries = {}, set()
    for entity in ENTITIES:
        folders = {
            name: f"{inbox}/{entity.raw_table}/delivery={name}"
            for name in delivery_by_run.values()
        }
        existing_folders = {
            name: folder for name, folder in folders.items() if fs.exists(folder)
        }
        found_deliveries.update(existing_folders)
        df = create_small_table(spark, [], entity.raw_schema)
        if existing_folders:
            df = spark.read.schema(df.schema).parquet(
                *map(without_globs, existing_folders.values())
            )
        raw_tables[entity.raw_table] = df.filter(col("run_id").isin(*delivery_by_run))
    if missing_runs := [
        run_id
        for run_id, name in delivery_by_run.items()
        if name not in found_deliveries
    ]:
        raise BadDelivery(
            f"{inbox} has no files for the announced run {', '.join(missing_runs)}"
        )
    return raw_tables


def _store_deliveries(
    transaction: Transaction,
    delivery_by_run: Mapping[str, str],
    raw_tables: Tables,
    references: Tables,
) -> None:
    spark = transaction.warehouse.spark
    run_ids = list(delivery_by_run)
    started_at = utc_now()

    def offset_row_ids(entity: Entity) -> DataFrame:
        """Offset sender-assigned row ids to avoid collisions with existing ids."""
        df = raw_tables[entity.raw_table]
        last_id = next_id(transaction, entity.raw_table, entity.row_id) - 1
        offset = id_shift(df.agg(F.min(entity.row_id)).first()[0], last_id)
        return df.withColumn(entity.row_id, col(entity.row_id) + offset)

    def append_raw_rows(entity: Entity) -> None:
        transaction.append(
            entity.raw_table,
            with_hash_and_payload(renumbered_tables[entity.raw_table], entity),
            run_ids,
        )

    renumbered_tables = {
        e.raw_table: df
        for e, df in zip(ENTITIES, map_concurrently(spark, offset_row_ids, ENTITIES))
    }
    cleaning_plan = CleaningPlan(
        overlay(references, renumbered_tables), scope=["run_id"]
    )
    run_concurrently(
        spark,
        lambda: store_cleaning(cleaning_plan, transaction, run_ids),
        lambda: map_concurrently(spark, append_raw_rows, ENTITIES),
    )
    runs = [
        Run(run_id, delivery_by_run[run_id], None, started_at, utc_now(), SUCCEEDED)
        for run_id in delivery_by_run
    ]
    record_runs(transaction, runs)
