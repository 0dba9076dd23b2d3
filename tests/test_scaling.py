"""Tests for query plan properties that normally only show up at scale."""

from __future__ import annotations

import re
import time
from unittest.mock import Mock

import pytest

from aerosift.concurrency import computed_once, map_concurrently
from aerosift.errors import Refused
from aerosift.model import BOOKINGS, PAYMENTS
from aerosift.operators.dedup import flag_duplicates
from aerosift.operators.joins import lookup
from aerosift.plans.cleaning import CleaningPlan
from aerosift.queries.gold import dim_passengers
from aerosift.session import session_settings
from aerosift.sources.scratch import (
    materialize_lookup,
    materialize,
    create_scratch_folder,
)
from aerosift.sources.tables import TableFolder
from tests.support import get_executed_plan

# Simulate large tables: disable broadcast joins and lower AQE size thresholds to a few kilobytes.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def test_skew_join_applies_between_aggregations_on_hot_key(spark, hot_rows):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        duplicate_counts_df = (
            flag_duplicates(hot_rows, ["key"], "id")
            .filter("is_repeat")
            .groupBy("key")
            .count()
        )
        assert duplicate_counts_df.collect() == [(0, 19_999)]
    assert "skew=true" in get_executed_plan(duplicate_counts_df)


def test_hot_booking_key_uses_skew_join_and_partial_window_limit(
    spark, hot_rows, odd_folder
):
    cell_exprs = {
        "booking_id": "key",
        "booking_date": "'2025-03-01'",
        "seat_number": "id",
    }
    raw_df = hot_rows.selectExpr(
        f"id AS {BOOKINGS.row_id}",
        *(f"'x' AS {column}" for column in ("run_id", "batch_id", "source_file")),
        "id AS source_row_num",
        *(
            f"string({cell_exprs.get(cell, 'NULL')}) AS {cell}"
            for cell in BOOKINGS.cells
        ),
    )
    tables = {
        "raw_bookings": raw_df,
        "raw_payments": TableFolder(spark, odd_folder)["raw_payments"],
    }
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        clean_df = CleaningPlan(tables, fill_payments=False).accepted(BOOKINGS)
        seats_df = clean_df.select("booking_id", "seat_number")
        assert dict(seats_df.collect())["0"] == "59997"
    assert "skew=true" in get_executed_plan(seats_df)
    assert "row_number(), 1, Partial" in get_executed_plan(seats_df)


def test_full_booking_rows_are_shuffled_only_once(spark, odd_folder):
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        clean_df = CleaningPlan(
            TableFolder(spark, odd_folder), fill_payments=False
        ).accepted(BOOKINGS)
        plan = spark._jvm.PythonSQLUtils.explainString(
            clean_df._jdf.queryExecution(), "formatted"
        )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert sum("emergency_contact_name" in columns for columns in exchange_inputs) == 1


def test_estimates_are_joined_only_to_payments_with_missing_amounts(
    spark, odd_folder, monkeypatch
):
    lookup_spy = Mock(wraps=lookup)
    monkeypatch.setattr("aerosift.plans.cleaning.payments.lookup", lookup_spy)
    CleaningPlan(TableFolder(spark, odd_folder), booking_columns=()).accepted(PAYMENTS)
    left_df = lookup_spy.call_args.args[0]
    assert left_df.select("stated_amount").distinct().collect() == [(None,)]


@pytest.mark.parametrize(
    ("threshold", "broadcasts"), [("1MB", True), ("8k", False), ("-1", False)]
)
def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, hot_rows, threshold, broadcasts
):
    lookup_df = spark.range(10_000_000).filter("id < 1000").selectExpr("id AS key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        plan = get_executed_plan(
            lookup(hot_rows, materialize_lookup(lookup_df), ["key"])
        )
    assert ("BroadcastHashJoin" in plan) == broadcasts


def test_dim_passengers_prunes_unused_pii_columns_from_scan(spark, odd_folder):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(dim_passengers(spark, odd_folder))
    assert "date_of_birth:string" in plan and "email" not in plan


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3))
    assert "ReliableCheckpointRDD" in materialized_df.rdd.toDebugString().decode()
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert create_scratch_folder(spark, "test").startswith(f"file:{checkpoint_dir}")


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(Refused, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "test")


def test_concurrent_readers_share_one_computation(spark):
    class SlowComputation:
        @computed_once
        def value(self):
            time.sleep(0.05)
            return object()

    computation = SlowComputation()
    assert len(set(map_concurrently(spark, lambda _: computation.value, range(8)))) == 1


def test_map_concurrently_cancels_pending_tasks_after_failure(spark):
    started = []

    def run_task(item):
        started.append(item)
        if item == 3:
            raise OSError("stop")
        time.sleep(0.2)

    with pytest.raises(OSError):
        map_concurrently(spark, run_task, range(100))
    assert len(started) < 50
