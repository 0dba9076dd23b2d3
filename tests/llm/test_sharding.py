from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

from aerosift.llm.sharding import assign_shards, write_shards
from tests.llm import corpus

SOURCES = ["hot"] * 500 + ["books"] * 203 + ["news"] * 80 + [None] * 20
ROWS = [(n, f"text {n % 50}", source) for n, source in enumerate(SOURCES)]


def assert_balanced_and_contiguous(rows, num_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_shards_and_shard_prefixes_match_source_distribution(spark):
    rows = assign_shards(corpus.documents(spark, ROWS), 8).collect()
    assert_balanced_and_contiguous(rows, 8)
    for shard in range(8):
        for prefix_length in (25, 100):
            source_counts = Counter(
                row.source
                for row in rows
                if row.shard == shard and row.slot < prefix_length
            )
            for source, count in Counter(SOURCES).items():
                assert (
                    abs(source_counts[source] - count * prefix_length / len(SOURCES))
                    <= 2
                )


def test_order_depends_only_on_seed(spark):
    docs = corpus.documents(spark, ROWS)
    baseline, repartitioned, reseeded = (
        set(assign_shards(df, 3, seed=seed).collect())
        for df, seed in [(docs, 1), (docs.repartition(5), 1), (docs, 2)]
    )
    assert baseline == repartitioned != reseeded


def test_assigns_slot_to_every_edge_case_row(spark):
    docs = corpus.with_colliding_columns(
        corpus.documents(spark, corpus.EDGE_CASE_DOCUMENTS)
    )
    rows = assign_shards(docs.withColumnRenamed("meta", "shard"), 20).collect()
    assert Counter(row[:3] for row in rows) == Counter(corpus.EDGE_CASE_DOCUMENTS)
    assert corpus.preserves_colliding_columns(rows)
    assert_balanced_and_contiguous(rows, 20)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(corpus.documents(spark, []), 8).count() == 0


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(corpus.documents(spark, ROWS), 2), str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(len(ROWS) // 2))
