"""Tests for the DataFrame operators, checked against plain Python on small datasets."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import collate, expr, lit
from pyspark.sql.types import StructType

from aerosift.operators import census, dedup, joins, outliers
from aerosift.operators.calendar import build_date_dimension
from aerosift.operators.components import connected_components
from aerosift.operators.sketches import frequent_values
from aerosift.session import session_settings
from aerosift.sources.tables import create_small_table
from tests.support import as_dict, collect_sorted_rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def children(spark):
    return create_small_table(
        spark, list(enumerate(["a", "a", "b", None, None], 1)), "id int, k string"
    )


@pytest.fixture
def parents(spark):
    return create_small_table(
        spark, [("a", 10), ("a", 11), (None, 12), ("c", 13)], "k string, v int"
    )


def test_lookup_matches_null_keys_only_with_match_nulls(children, parents):
    unique_parents_df = parents.filter("v != 11")
    assert as_dict(
        joins.lookup(children, unique_parents_df, ["k"], "inner"), "id", "v"
    ) == {1: 10, 2: 10}
    joined_df = joins.lookup(children, unique_parents_df, ["k"], match_nulls=True)
    assert as_dict(joined_df, "id", "v") == {1: 10, 2: 10, 3: None, 4: 12, 5: 12}


def test_key_membership_checks_do_not_duplicate_rows(children, parents):
    assert collect_sorted_rows(joins.members(children, parents, ["k"]), "id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(joins.find_orphans(children, parents, ["k"]), "id") == [
        (3,)
    ]
    flags = as_dict(
        joins.flag_key_matches(children, parents, ["k"], "known"), "id", "known"
    )
    assert flags == {1: True, 2: True, 3: False, 4: False, 5: False}
    counts_df = joins.key_counts(["k"], children=children, parents=parents)
    assert collect_sorted_rows(counts_df) == [
        (None, 2, 1),
        ("a", 2, 2),
        ("b", 1, 0),
        ("c", 0, 1),
    ]


def test_skewed_left_join_matches_plain_left_join(children, parents):
    expected = collect_sorted_rows(children.join(parents, "k", "left"), "id", "k", "v")
    assert (
        collect_sorted_rows(
            joins.skewed_left_join(children, parents, ["k"]), "id", "k", "v"
        )
        == expected
    )


def test_deduplication_keeps_first_record_per_non_null_key(children):
    flagged_df = dedup.flag_duplicates(children, ["k"], "id")
    assert collect_sorted_rows(flagged_df.filter("is_repeat"), "id") == [(2,)]
    assert collect_sorted_rows(
        dedup.deduplicate_keep_first(children, ["k"], "id"), "id"
    ) == [(1,), (3,)]
    assert collect_sorted_rows(dedup.find_duplicate_rows(children, ["k"]), "id") == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]


def test_flag_duplicates_respects_case_and_accent_insensitive_collation(spark):
    names_df = create_small_table(
        spark, [(1, "Aéro"), (2, "AERO"), (3, "Aero2")], "id int, name string"
    )
    collated_df = names_df.withColumn("name", collate("name", "UNICODE_CI_AI"))
    assert collect_sorted_rows(
        dedup.flag_duplicates(collated_df, ["name"], "id").filter("is_repeat"), "id"
    ) == [(2,)]


def test_top_n_breaks_ties_by_name(spark):
    scores_df = create_small_table(
        spark, [("b", 1), ("c", 2), ("a", 1)], "name string, score bigint"
    )
    assert collect_sorted_rows(dedup.top_n_by_score(scores_df, "score", "name", 2)) == [
        (1, "c", 2),
        (2, "a", 1),
    ]


def test_values_at_threshold_or_in_constant_groups_are_not_outliers(spark):
    groups = {
        "on the threshold": [0.1] * 9 + [0.7],
        "beyond": [0.1] * 10 + [0.7],
        "below": [0.7] * 10 + [0.1],
        "equal": [0.1] * 30,
        "alone": [5.0, None],
    }
    pairs = [(name, value) for name, values in groups.items() for value in values]
    df = create_small_table(spark, pairs, "g string, x double")
    one_sided_df = outliers.flag_outliers(df, "x", 3, ["g"])
    two_sided_df = outliers.flag_outliers(
        df, "x", 3, ["g"], sample=True, two_sided=True
    )
    assert collect_sorted_rows(one_sided_df.filter("is_outlier"), "g") == [("beyond",)]
    assert collect_sorted_rows(two_sided_df.filter("is_outlier"), "g") == [
        ("below",),
        ("beyond",),
    ]


def test_weighted_pooled_moments_are_accurate_for_large_values(spark):
    rng = random.Random(1)
    values = [
        (part % 3 + 1, part, 9e8 + rng.random())
        for part in rng.choices(range(20), k=90)
    ]
    df = create_small_table(spark, values, "copies int, part int, x double").withColumn(
        "g", lit(0)
    )
    moments_df = outliers.compute_moments(df, "x", ["g", "copies", "part"])
    pooled = outliers.mean_stddev_from_moments(
        outliers.pool_moments(moments_df, ["g"], "copies"), sample=True
    ).first()
    repeated_values = [x for copies, _, x in values for _ in range(copies)]
    assert pooled.mean == pytest.approx(statistics.mean(repeated_values), rel=1e-14)
    assert pooled.stddev == pytest.approx(statistics.stdev(repeated_values), rel=1e-5)


@pytest.mark.parametrize("settings", [{}, NO_COALESCE_SETTINGS])
def test_connected_components_of_long_chain_star_and_cycle(spark, settings):
    chain = random.Random(2).sample(range(1000, 2000), 300)
    expected_components = [chain, list(range(100)), [500, 501, 502]]
    edges = [*zip(chain, chain[1:]), *((0, leaf) for leaf in range(100))]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500), (900, 900)]
    with session_settings(spark, settings):
        labelled_df = connected_components(
            create_small_table(spark, edges, "a int, b int")
        )
    components_df = labelled_df.groupBy("component").agg(
        expr("sort_array(collect_list(node)) AS nodes")
    )
    assert collect_sorted_rows(components_df, "nodes") == sorted(
        (sorted(nodes),) for nodes in expected_components
    )


def test_connected_components_is_empty_without_edges(spark):
    assert (
        connected_components(create_small_table(spark, [], "a int, b int")).collect()
        == []
    )


def test_date_dimension_covers_full_years(spark):
    dates_df = create_small_table(
        spark, [(date(2023, 12, 31),), (None,), (date(2025, 1, 1),)], "day date"
    )
    assert build_date_dimension(dates_df, "day").distinct().count() == 365 + 366 + 365
    assert build_date_dimension(dates_df.limit(0), "day").count() == 0


@pytest.mark.parametrize("order", ["id", "xxhash64(id)"])
def test_frequent_values_stay_within_error_bounds_when_sketch_overflows(spark, order):
    key_expr = """CASE WHEN id < 400 THEN 'just enough' WHEN id < 599 THEN 'too few'
                  WHEN id < 60000 THEN 'hot' WHEN id < 200000 THEN string(id) END AS key"""
    df = (
        spark.range(230_000, numPartitions=3)
        .sortWithinPartitions(expr(order))
        .selectExpr(key_expr)
    )
    frequent_rows = frequent_values(df, ["key"], share=0.002).collect()
    expected_counts = Counter({"just enough": 400, "hot": 59401})
    assert {row.key_value for row in frequent_rows} == set(expected_counts)
    for row in frequent_rows:
        assert row.total_cells == 200_000
        assert abs(row.count_estimate - expected_counts[row.key_value]) <= 100


def test_table_reconciliation_by_content_key_stats_and_row_counts(children):
    modified_df = children.withColumn("k", expr("if(id = 4, '', k)")).filter("id != 1")
    assert collect_sorted_rows(census.differing_rows(children, children)) == [(0,)]
    assert collect_sorted_rows(census.differing_rows(children, modified_df)) == [(3,)]
    ids_df = children.selectExpr("bigint(id) AS id")
    keys_by_table = {
        "text": children.select("k"),
        "both": children,
        "ids": ids_df,
        "none": ids_df.limit(0),
    }
    assert census.compute_key_stats(keys_by_table) == {
        "text": (5, 2, None),
        "both": (5, 0, None),
        "ids": (5, 0, 1),
        "none": (0, 0, None),
    }
    assert census.row_counts({"a": children}, ["a", "b"]) == {"a": 5, "b": 0}


def test_compare_schemas_checks_name_type_and_nullability_but_not_order(spark):
    source = StructType.fromDDL("a int, b int, c int NOT NULL, d int")
    target = StructType.fromDDL("e int, c int, b bigint, a int")
    assert census.compare_schemas(source, target) == (["d"], ["e"], ["b", "c"])
