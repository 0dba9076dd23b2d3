from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import col, spark_partition_id

from aerosift.llm.components import connected_components
from aerosift.llm.frames import deterministic_sample, with_running_total, stage
from aerosift.session import session_settings
from aerosift.sources.tables import create_small_table
from tests.llm.corpus import groups


def test_running_total_spans_partitions_for_skewed_key(spark):
    rows = [("hot" if n % 3 else [None, "a"][n % 2], n, n % 7) for n in range(600)]
    df = create_small_table(spark, rows, "name string, n long, amount long")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = with_running_total(
            df, col("amount"), by=["name"], order=["n"]
        ).collect()
    totals, expected = Counter(), {}
    for name, n, amount in rows:
        expected[n] = totals[name]
        totals[name] += amount
    assert {row.n: row.before for row in actual} == expected


def test_does_not_broadcast_table_that_is_small_only_when_compressed(spark):
    spark_conf = {
        "spark.sql.sources.fileCompressionFactor": "1",
        "spark.sql.autoBroadcastJoinThreshold": "200k",
    }
    with session_settings(spark, spark_conf):
        joined_df = spark.range(0, 200_000, 1, 20).join(
            stage(spark.range(30_000)), "id", "left"
        )
        partition_ids_df = stage(joined_df.select(spark_partition_id().alias("task")))
    # A broadcast join would preserve the 20 input partitions.
    assert partition_ids_df.distinct().count() <= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        deterministic_sample(spark.range(0, 5000, 1, n), "id", 50, 1).collect()
        for n in (1, 7)
    )
    assert len(single_partition) == 50
    assert single_partition == multi_partition


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 400)]
    edges += [(rng.randrange(500, 600), rng.randrange(600, 700)) for _ in range(80)]
    labels = dict(
        connected_components(
            create_small_table(spark, [*edges, (-1, -1)], "a long, b long")
        ).collect()
    )
    expected = groups({node for edge in edges for node in edge}, edges)
    assert labels.keys() == expected.keys()
    for node, component in expected.items():
        assert {labels[member] for member in component} == {labels[node]} <= component
