from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from aerosift.llm.embedding_dedup import (
    GraphSearchSettings,
    find_near_duplicate_vectors,
)
from aerosift.llm.hnsw import Graph
from aerosift.llm.vectors import normalize_rows
from tests.llm import corpus


def make_near_duplicate_vectors() -> np.ndarray:
    """Generate singletons, near-threshold pairs, a chain, exact duplicates and a loose cluster.

    The cluster contains a third of the vectors.
    """
    rng = np.random.default_rng(4)

    def sample_unit_vectors(count: int) -> np.ndarray:
        return normalize_rows(rng.standard_normal((count, 32)))

    base_vectors = sample_unit_vectors(1200)
    chain = [sample_unit_vectors(1)]
    for _ in range(40):
        chain.append(normalize_rows(chain[-1] + 0.27 * sample_unit_vectors(1)))
    parts = [
        base_vectors,
        5
        * (
            base_vectors[:300]
            + rng.uniform(0.2, 0.4, (300, 1)) * sample_unit_vectors(300)
        ),
        *chain,
        np.tile(base_vectors[0], (60, 1)),
        sample_unit_vectors(1) + 0.22 * sample_unit_vectors(800),
    ]
    return rng.permutation(np.vstack(parts)).astype(np.float32)


def test_links_and_components_match_brute_force(spark):
    vectors = make_near_duplicate_vectors()
    unit_vectors = normalize_rows(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_by_node = corpus.groups(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    df = corpus.embeddings(spark, enumerate(vectors))
    rows = sorted(
        find_near_duplicate_vectors(
            df, 0.95, GraphSearchSettings(shard_rows=500)
        ).collect()
    )
    assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()
    assert [row.component_id for row in rows] == [
        min(component) for component in component_by_node.values()
    ]
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_widens_beam_until_low_quality_graph_meets_min_recall(spark):
    settings = GraphSearchSettings(degree=3, build_beam=4, first_beam=1)
    df = corpus.embeddings(spark, enumerate(make_near_duplicate_vectors()[:1000]))
    row = find_near_duplicate_vectors(df, 0.95, settings).first()
    assert row.beam > 1 and row.audited_recall >= settings.min_recall


def test_hnsw_finds_nearest_neighbours_with_narrow_beam():
    points = normalize_rows(np.random.default_rng(0).standard_normal((3200, 16)))
    nodes, queries = points[:3000], points[3000:]
    graph = Graph.build(nodes, degree=8, beam=32)
    assert [len(layer) for layer in graph.layers] == [3000, 375, 47, 6, 1]
    assert (
        graph.search(queries, 32)[0][:, 0] == (queries @ nodes.T).argmax(axis=1)
    ).mean() > 0.95


def test_handles_edge_case_vectors(spark):
    ones, basis_vector = [1.0] * 8, [1.0] + [0.0] * 7
    rows = [
        (3, ones),
        (3, ones),
        (5, [1e30] * 8),
        (None, [1e-30] * 8),
        (5, basis_vector),
        (6, [-1.0] * 8),
    ]
    df = corpus.with_colliding_columns(
        corpus.embeddings(spark, rows + corpus.EDGE_CASE_VECTORS)
    )
    expected = [(3, 3, 3, True)] * 2 + [(5, 3, 3, False), (None, 3, 3, False)]
    expected += [(i, 0, i, True) for i in [5, 6, *dict(corpus.EDGE_CASE_VECTORS)]]
    assert Counter(
        row[:4] for row in find_near_duplicate_vectors(df).collect()
    ) == Counter(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_handles_empty_or_single_row_input(spark, rows):
    actual = find_near_duplicate_vectors(corpus.embeddings(spark, rows)).collect()
    assert [row[:4] for row in actual] == [(1, 0, 1, True)] * len(rows)
