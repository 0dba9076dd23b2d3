"""Tests for job disk usage in a session that lacks the library's Spark settings."""

from __future__ import annotations

import time
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from aerosift.session import WRITE_SETTINGS, session_settings, writing
from aerosift.sources.scratch import materialize
from aerosift.streaming.replay import replay_deliveries
from tests.support import get_file_sizes, make_raw_tables


@pytest.fixture(autouse=True)
def default_codec(spark):
    with session_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        yield


def get_compression_codecs(folder: str) -> set[str]:
    footers = [
        pq.read_metadata(path)
        for path in get_file_sizes(folder)
        if path.suffix == ".parquet"
    ]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def list_shuffle_files(spark) -> set[Path]:
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    return {
        path
        for local_dir in disk_manager.localDirsString()
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def test_materialize_and_publish_clean_up_shuffle_files(spark, warehouse):
    existing_files = list_shuffle_files(spark)
    df = spark.range(1000).repartition(4, "id")
    materialized_df = materialize(df)
    warehouse.publish({"numbers": df})
    deadline = time.monotonic() + 20
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files(spark) <= existing_files
    assert (
        materialized_df.count() == warehouse.snapshot()["numbers"].count() == df.count()
    )


def test_settings_are_restored_after_last_overlapping_write(spark):
    def get_current_settings() -> dict:
        return {name: spark.conf.get(name, None) for name in WRITE_SETTINGS}

    original_settings = get_current_settings()
    first_write = writing(spark)
    first_write.__enter__()
    with writing(spark):
        first_write.__exit__(None, None, None)
        assert get_current_settings() == WRITE_SETTINGS
    assert get_current_settings() == original_settings


def test_warehouse_tables_use_zstd_compression(spark, warehouse):
    warehouse.publish({"numbers": spark.range(1000)})
    assert get_compression_codecs(warehouse.location) == {"ZSTD"}


def test_replayed_deliveries_use_zstd_compression(spark):
    mock_consumer = Mock()
    replay_deliveries(
        spark, make_raw_tables(spark, payments=[{"payment_id": "P1"}]), mock_consumer
    )
    assert get_compression_codecs(mock_consumer.call_args.args[0]) == {"ZSTD"}
