"""Tests for job shuffle volume when lookup tables are too large to broadcast."""

from __future__ import annotations
from aerosift.operators.census import differing_rows
from tests.shuffles import get_max_shuffle_bytes


def test_table_comparison_shuffles_compact_row_hashes(spark):
    diff_count_df = differing_rows(spark.range(10_000), spark.range(1, 10_001))
    assert diff_count_df.collect() == [(2,)]
    assert 0 < get_max_shuffle_bytes(diff_count_df, "content") < 32 * 20_000
