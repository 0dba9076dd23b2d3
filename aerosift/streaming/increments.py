"""Apply each micro-batch of a stream to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aerosift.errors import Refused
from aerosift.model import Entity
from aerosift.operators.dedup import deduplicate_by_preference
from aerosift.operators.joins import lookup, union_all
from aerosift.sources.files import without_globs
from aerosift.sources.scratch import materialize_lookup
from aerosift.sources.warehouse import Part, Snapshot, Transaction, Warehouse

POLL_SECONDS = 30


def read_raw_stream(spark: SparkSession, entity: Entity, inbox: str) -> DataFrame:
    """Stream raw rows from the Parquet files under ``inbox``, including subdirectories."""
    reader = spark.readStream.schema(entity.raw_schema).option(
        "recursiveFileLookup", "true"
    )
    return reader.parquet(without_globs(inbox))


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    stream_name: str,
    poll_seconds: float | None,
) -> StreamingQuery:
    """Start a streaming query that triggers every ``poll_seconds``, at most once a second.

    With ``poll_seconds=None``, process all available data and stop. The checkpoint is stored
    inside the warehouse so that it is moved or deleted together with the tables it tracks.
    """
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{max(poll_seconds, 1)} seconds")
    return writer.option(
        "checkpointLocation", f"{warehouse.location}/_streams/{stream_name}"
    ).start()


def start_merge_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    merge_batch: Callable[[Transaction, DataFrame], None],
    poll_seconds: float | None,
    prepare_batch: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Start a query that merges each micro-batch into the warehouse using ``merge_batch``.

    The batch ID is committed atomically with the table changes. If the stream stops just after
    that commit and Spark replays the batch, it is skipped. ``prepare_batch`` runs before the
    transaction and must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if prepare_batch:
            prepare_batch(batch_df)
        with warehouse.transaction() as transaction:
            last_batch_id = transaction.progress.get(stream_name, -1)
            if batch_id < last_batch_id:
                raise Refused(
                    f"the checkpoint of {stream_name} is older than the tables it belongs to"
                )
            if batch_id > last_batch_id:
                merge_batch(transaction, batch_df)
                transaction.progress[stream_name] = batch_id

    return start(
        stream_df.writeStream.foreachBatch(process_batch),
        warehouse,
        stream_name,
        poll_seconds,
    )


def filter_by_incoming_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return stored rows whose key appears in the batch. A small key set needs no shuffle."""
    return lookup(
        stored_df,
        materialize_lookup(batch_df.select(key).distinct()),
        [key],
        "left_semi",
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read streaming output table with one current row per key.

    Read it through ``current``. Each micro-batch appends only changed rows, and the latest row
    per key takes precedence. Periodic compaction removes superseded rows.
    """

    name: str
    key: str

    def current(self, snapshot: Snapshot) -> DataFrame:
        """Return the table's current rows as of ``snapshot``."""
        return self._alive(snapshot[self.name])

    def with_stored(self, df: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Union ``df`` with the current stored rows for its keys, projected to its columns."""
        if self.name not in snapshot:
            return df
        existing_df = self._alive(
            filter_by_incoming_keys(snapshot[self.name], df, self.key)
        )
        return union_all([df, existing_df.select(*df.columns)])

    def upsert(
        self, transaction: Transaction, df: DataFrame, gone: str = "false"
    ) -> None:
        """Upsert rows by key, writing tombstones for those matching the SQL predicate ``gone``."""
        metadata_exprs = (
            f"{transaction.version + 1}L AS as_of_commit",
            f"{gone} AS is_gone",
        )
        transaction.append(self.name, df.selectExpr("*", *metadata_exprs))

        def merge_parts(parts: Sequence[Part]) -> DataFrame:
            return self._newest(
                transaction.read(transaction.declared_schema(self.name), parts)
            )

        transaction.compact(self.name, merge_parts)

    def _alive(self, df: DataFrame) -> DataFrame:
        return self._newest(df).filter("NOT is_gone").drop("as_of_commit", "is_gone")

    def _newest(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_preference(df, [self.key], [desc("as_of_commit")])
