"""Compare approximate queries that have no reference SQL against exact results computed in Python."""

from __future__ import annotations

import math
from collections import defaultdict

from aerosift.queries import estimates
from aerosift.queries.sql import build_reference_sql
from tests.support import open_database


def select(folder, columns, query_name, condition="true"):
    query = (
        f"SELECT {columns} FROM ({build_reference_sql(query_name)}) WHERE {condition}"
    )
    return open_database(folder).execute(query).fetchall()


def assert_close_to_distinct_counts(estimate_rows, values_by_group):
    assert {tuple(row[:-2]) for row in estimate_rows} == values_by_group.keys()
    for *group, row_count, approx_count in estimate_rows:
        exact_count = len(set(values_by_group[tuple(group)]) - {None})
        assert row_count == len(values_by_group[tuple(group)])
        assert abs(approx_count - exact_count) <= 0.04 * exact_count


def test_column_cardinalities(spark, larger_folder):
    values_by_group = defaultdict(list)
    columns = "'raw_' || entity_name, column_name, run_id, stripped"
    for table, column, run_id, value in select(larger_folder, columns, "raw_cells"):
        for run_key in (run_id, None):
            values_by_group[table, column, run_key].append(value)
    estimate_rows = estimates.approx_column_cardinality(spark, larger_folder).collect()
    assert_close_to_distinct_counts(estimate_rows, values_by_group)


def test_empty_input_returns_grand_total_estimates(spark, empty_folder):
    cardinalities = estimates.approx_column_cardinality(spark, empty_folder).collect()
    assert [tuple(row[2:]) for row in cardinalities] == [(None, 0, 0)] * 29
    assert estimates.approx_travellers_rollup(spark, empty_folder).collect() == [
        (None, None, 0, 0)
    ]
    assert estimates.approx_frequent_keys(spark, empty_folder).collect() == []
