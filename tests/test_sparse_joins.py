"""Tests for sparse joins, which avoid shuffling unmatched rows."""

from __future__ import annotations

import pytest

from aerosift.model import ENTITIES
from aerosift.operators import sparse
from aerosift.operators.joins import lookup
from aerosift.operators.sparse import SparseLookupTable
from aerosift.plans.cleaning import CleaningPlan
from aerosift.plans.tracing import build_booking_lineage
from tests.samples import make_booking, make_flight, make_passenger, make_payment
from tests.shuffles import get_max_shuffle_rows, disable_broadcast_joins
from tests.support import make_raw_tables, collect_sorted_rows


@pytest.mark.parametrize("words", [1, sparse.MAX_WORDS])
def test_sparse_lookup_matches_plain_lookup_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sparse, "MAX_WORDS", words)
    df = spark.range(2000).selectExpr("id", "string(nullif(id % 1000, 0)) AS k")
    lookup_df = spark.range(0, 1200, 10).selectExpr(
        "string(nullif(id, 0)) AS k", "id AS value"
    )
    with disable_broadcast_joins(spark):
        table = SparseLookupTable(lookup_df, ["k"])
    for match_nulls in (False, True):
        for how, join in (("left", table.add_to), ("semi", table.matching)):
            expected_df = lookup(df, lookup_df, ["k"], how, match_nulls=match_nulls)
            assert collect_sorted_rows(
                join(df, match_nulls=match_nulls)
            ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(table.missing(df)) == collect_sorted_rows(
        lookup(df, lookup_df, ["k"], "anti")
    )


@pytest.mark.parametrize(
    ("ours", "theirs"),
    [("1", "1L"), ("'a' COLLATE UNICODE_CI", "'A' COLLATE UNICODE_CI")],
)
def test_equal_keys_with_different_hashes_still_match(spark, ours, theirs):
    with disable_broadcast_joins(spark):
        table = SparseLookupTable(spark.sql(f"SELECT {ours} AS k"), ["k"])
    assert table.matching(spark.sql(f"SELECT {theirs} AS k")).count() == 1


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_rows_with_unique_ids_are_validated_without_shuffle(spark, entity):
    ids = [f"V{n % 950}" for n in range(1000)]
    tables = make_raw_tables(
        spark,
        flights=[make_flight(key) for key in ids],
        bookings=[make_booking(key) for key in ids],
        passengers=[make_passenger(key) for key in ids],
        payments=[make_payment(key, key, "10") for key in ids],
    )
    with disable_broadcast_joins(spark):
        rejected_df = CleaningPlan(tables).cleaners[entity].rejected()
        assert len(rejected_df.collect()) == 50
    assert 100 <= get_max_shuffle_rows(rejected_df, "original") < 200


def test_lineage_joins_incidents_without_shuffling_unmatched_rows(spark):
    tables = make_raw_tables(
        spark,
        bookings=[make_booking("B1")],
        passengers=[make_passenger(f"P{n % 950}") for n in range(1000)],
    )
    with disable_broadcast_joins(spark):
        lineage_df = build_booking_lineage(
            CleaningPlan({name: tables[name].coalesce(1) for name in tables})
        )
        assert sorted(row.entity_name for row in lineage_df.collect()) == [
            "bookings",
            "passengers",
        ]
    assert 0 < get_max_shuffle_rows(lineage_df, "source_file") < 1000
