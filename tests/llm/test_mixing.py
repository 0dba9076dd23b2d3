from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from aerosift.llm.mixing import Mixture, mix_sources, plan_mix
from tests.llm import corpus

_LENGTH_RNG = random.Random(2)
ROWS = corpus.EDGE_CASE_DOCUMENTS + [
    (
        100 + n,
        corpus.generate_text(n, _LENGTH_RNG.randint(1, 300)),
        ["hot", "hot", "books", "news", None][n % 5],
    )
    for n in range(500)
]


def size(text: str | None) -> int:
    return len((text or "").encode().split())


def compute_redistributed_targets(
    sizes: Counter, weights: dict, total: float, max_repeats: int
) -> dict:
    capped_targets = {}
    while True:
        active_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (total - sum(capped_targets.values())) / (
            sum(active_weights.values()) or 1
        )
        newly_capped = {
            s: max_repeats * sizes[s]
            for s, w in active_weights.items()
            if scale * w > max_repeats * sizes[s]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in active_weights.items()
            }
        capped_targets |= newly_capped


@pytest.mark.parametrize(
    "mixture",
    [
        Mixture((5, 2, 1)),
        Mixture({"hot": 1, None: 3}, scale=0.3),
        Mixture((1,), 9, max_repeats=2),
    ],
)
def test_each_source_is_within_one_document_of_target_size(spark, mixture):
    plan = plan_mix(corpus.documents(spark, ROWS), mixture).collect()
    assert Counter((r.doc_id, r.size) for r in plan) == Counter(
        (i, size(t)) for i, t, _ in ROWS
    )
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += size(text)
    weight_spec = mixture.weights
    sorted_sources = sorted(sizes, key=lambda s: (s is None, s))
    weights = {
        source: (
            weight_spec.get(source, 0)
            if isinstance(weight_spec, dict)
            else weight_spec[n % len(weight_spec)]
        )
        for n, source in enumerate(sorted_sources)
    }
    targets = compute_redistributed_targets(
        sizes, weights, sizes.total() * mixture.scale, mixture.max_repeats
    )
    for source, target in targets.items():
        source_rows, rate = [
            row for row in plan if row.source == source
        ], target / sizes[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert {row.copies for row in source_rows if row.size} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(r.size * r.copies for r in source_rows) - target) <= max(
            r.size for r in source_rows
        )
    assert not any(row.copies for row in plan if row.size == 0)


def test_mix_preserves_columns_and_matches_plan_regardless_of_partitioning(spark):
    df = corpus.with_colliding_columns(corpus.documents(spark, ROWS))
    mixed = mix_sources(df.repartition(7), Mixture((5, 2, 1)))
    assert mixed.columns == df.columns
    mixed, plan = mixed.collect(), plan_mix(df, Mixture((5, 2, 1))).collect()
    assert corpus.preserves_colliding_columns(mixed)
    expected_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed) == expected_counts


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_corpus_yields_empty_mix(spark, rows):
    assert mix_sources(corpus.documents(spark, rows), Mixture((1,))).count() == 0
