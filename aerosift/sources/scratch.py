"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

from aerosift.errors import Refused
from aerosift.session import writing
from aerosift.sources.files import COMPACT_OPTIONS, FileSystem, without_globs

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, for plans that reuse it or iterate on it."""
    _get_checkpoint_dir(df.sparkSession)
    with writing(df.sparkSession):
        # Shuffle cleanup is configured when a DataFrame is created, so select() a new one.
        return df.select("*").checkpoint()


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough.

    Spark only estimates the size of a computed DataFrame, and would shuffle the other side before
    learning the actual size. This measures the size during the write and compares it with the
    session's broadcast threshold. Larger inputs fall back to a regular shuffle join.
    """
    materialized_df, can_broadcast = materialize_and_check_size(df)
    return broadcast(materialized_df) if can_broadcast else materialized_df


def materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it is small enough to broadcast."""
    observation = Observation()
    row_bytes = f"octet_length(string(struct(*))) + {8 * len(df.columns)}"
    materialized_df = materialize(
        df.observe(observation, expr(f"coalesce(sum({row_bytes}), 0) AS size"))
    )
    return materialized_df, observation.get["size"] <= _get_broadcast_threshold(
        df.sparkSession
    )


def materialize_as_parquet(
    df: DataFrame,
    folder: str | None = None,
    options: Mapping[str, str] = COMPACT_OPTIONS,
) -> DataFrame:
    """Materialize a DataFrame as Parquet, which provides column pruning and size statistics."""
    path = f"{folder or create_scratch_folder(df.sparkSession, 'table')}/rows-{uuid.uuid4().hex}"
    with writing(df.sparkSession):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(without_globs(path))


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder accessible to all executors and deleted on application exit."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    return FileSystem(spark, checkpoint_dir).new_temporary_folder(checkpoint_dir, label)


@contextmanager
def passing_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a folder from ``create_scratch_folder`` and delete it when the block exits."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        FileSystem(spark, folder).remove(folder)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get(BROADCAST_SETTING).lower()
    number, unit = re.search(r"(-?\d+)([kmgt]?)", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a one-machine session may go without."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise Refused(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        temp_root = f"file://{tempfile.gettempdir()}"
        folder = FileSystem(spark, temp_root).new_temporary_folder(
            temp_root, "aerosift"
        )
    if urlparse(folder).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(folder)
    return folder
