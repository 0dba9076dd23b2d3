from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from aerosift.llm.multi_index import (
    IndexSettings,
    MultiIndex,
    multi_sequence,
    find_nearest_neighbours,
)
from tests.llm import corpus

SMALL_TASKS = IndexSettings(shard_rows=300, block_queries=40, training_rows=1000)


def make_clustered_vectors() -> np.ndarray:
    """Generate clustered vectors with varying norms. Every third row is the same vector."""
    rng = np.random.default_rng(6)
    centroids = rng.standard_normal((30, 15))
    vectors = centroids[rng.integers(30, size=3000)] + 0.3 * rng.standard_normal(
        (3000, 15)
    )
    vectors *= rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = 2.5 * centroids[0]
    return vectors.astype(np.float32).astype(np.float64)


def find_exact_neighbours(vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    ranked_ids = np.argsort(-(vectors * vectors[query_id]).sum(axis=1), kind="stable")
    return ranked_ids[ranked_ids != query_id][:k].tolist()


def test_multi_sequence_orders_all_cells_by_summed_distance():
    row_distances = np.random.default_rng(0).random(7)
    col_distances = np.random.default_rng(1).random(5)
    assert [*multi_sequence(row_distances, col_distances)] == [
        *np.argsort(row_distances[:, None] + col_distances, axis=None)
    ]


def test_search_meets_min_recall_with_exact_scores(spark):
    vectors = make_clustered_vectors()
    df = corpus.embeddings(spark, enumerate(vectors))
    rows = find_nearest_neighbours(
        df, col("vec_id") % 20 == 0, 10, SMALL_TASKS
    ).collect()
    ground_truth = {
        (q, n)
        for q in range(0, 3000, 20)
        for n in find_exact_neighbours(vectors, q, 10)
    }
    assert len(rows) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.9 * len(ground_truth)
    assert rows[0].audited_recall >= SMALL_TASKS.min_recall
    for row in rows:
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-14
        )
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_full_scan_is_exact_and_partial_scan_meets_target_recall(spark):
    vectors = make_clustered_vectors()
    vectors_df = corpus.embeddings(spark, enumerate(vectors)).toDF("vec_id", "vector")
    queries_df = vectors_df.filter("vec_id < 60").toDF("query_id", "vector")
    index = MultiIndex.build(vectors_df, SMALL_TASKS)
    actual = [
        row.vec_id for row in sorted(index.search(queries_df, 5, index.size).collect())
    ]
    assert actual == [
        n for query_id in range(60) for n in find_exact_neighbours(vectors, query_id, 5)
    ]
    sample = queries_df.toArrow()
    assert (
        index.length_for_recall(sample, index.exact_search(sample, 5), 0.9)
        < index.size / 5
    )


def test_excludes_invalid_rows_and_ranks_remaining_candidates(spark):
    ones, twos = [1.0] * 8, [2.0] * 8
    rows = [
        (1, ones),
        (1, twos),
        (2, twos),
        (3, twos),
        (3, twos),
        (4, [-1.0] * 8),
        (None, twos),
    ]
    df = corpus.with_colliding_columns(
        corpus.embeddings(spark, rows + corpus.EDGE_CASE_VECTORS)
    )
    actual = find_nearest_neighbours(
        df, expr("vec_id = 1 OR vec_id >= 900"), 20
    ).collect()
    assert sorted(row[:4] for row in actual) == [
        (1, 1, 2, 16),
        (1, 2, 3, 16),
        (1, 3, 4, -8),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_empty_or_single_row_input_yields_no_neighbours(spark, rows):
    assert (
        find_nearest_neighbours(corpus.embeddings(spark, rows), lit(True), 3).count()
        == 0
    )
