"""Replay stored raw tables through the streaming jobs for backfills or testing.

Both replay functions deliver data in waves and restart the query from its checkpoint for each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, sha2, struct, to_json, xxhash64
from pyspark.sql.streaming import StreamingQuery

from aerosift.concurrency import map_concurrently
from aerosift.model import ENTITIES, Entity
from aerosift.operators.joins import union_all
from aerosift.sources.files import COMPACT_OPTIONS, FileSystem
from aerosift.sources.scratch import create_scratch_folder
from aerosift.sources.tables import Tables
from aerosift.streaming.deliveries import ANNOUNCEMENTS
from aerosift.streaming.increments import read_raw_stream


def replay_rows(
    spark: SparkSession,
    raw_tables: Tables,
    entities: Sequence[Entity],
    start_query: Callable[..., StreamingQuery],
    num_waves: int = 3,
) -> None:
    """Replay all rows of the entities, hash-partitioned into waves regardless of load order.

    ``start_query`` takes one stream per entity and starts a query that stops once caught up.
    """
    scratch_dir = create_scratch_folder(spark, "replay")
    fs = FileSystem(spark, scratch_dir)

    def stage_entity(entity: Entity) -> None:
        df = raw_tables[entity.raw_table].withColumn(
            "wave", pmod(xxhash64(entity.row_id), num_waves)
        )
        _write_partitioned(df, "wave", f"{scratch_dir}/pending/{entity.name}")
        fs.make_folder(f"{scratch_dir}/inbox/{entity.name}")

    map_concurrently(spark, stage_entity, entities)
    streams = [
        read_raw_stream(spark, e, f"{scratch_dir}/inbox/{e.name}") for e in entities
    ]
    for wave in range(num_waves):
        for entity in entities:
            pending_path = f"{scratch_dir}/pending/{entity.name}/wave={wave}"
            inbox_path = f"{scratch_dir}/inbox/{entity.name}/wave-{wave}"
            if fs.exists(pending_path):
                fs.move(pending_path, inbox_path)
            else:
                raw_tables[entity.raw_table].filter("false").write.parquet(inbox_path)
        start_query(*streams).awaitTermination()


def replay_deliveries(
    spark: SparkSession,
    raw_tables: Tables,
    start_query: Callable[[str], StreamingQuery],
    num_waves: int = 2,
) -> None:
    """Replay each run of the raw tables as a delivery to the inbox passed to ``start_query``.

    Each wave re-announces all earlier deliveries to simulate duplicate notifications.
    """
    inbox = create_scratch_folder(spark, "inbox")
    delivery_col = sha2("run_id", 256).alias("delivery")

    def write_deliveries(entity: Entity) -> None:
        df = raw_tables[entity.raw_table].select("*", delivery_col)
        _write_partitioned(df, "delivery", f"{inbox}/{entity.raw_table}")

    map_concurrently(spark, write_deliveries, ENTITIES)
    runs_df = union_all(
        raw_tables[entity.raw_table].select("run_id") for entity in ENTITIES
    ).distinct()
    json_lines = sorted(
        line
        for (line,) in runs_df.select(to_json(struct("run_id", delivery_col))).collect()
    )
    announcement = ""
    for wave in range(num_waves):
        announcement += "".join(f"{line}\n" for line in json_lines[wave::num_waves])
        FileSystem(spark, inbox).publish(
            f"{inbox}/{ANNOUNCEMENTS}/wave-{wave}.json", announcement.encode()
        )
        start_query(inbox).awaitTermination()


def _write_partitioned(df: DataFrame, partition_col: str, path: str) -> None:
    df.write.options(**COMPACT_OPTIONS).partitionBy(partition_col).parquet(path)
