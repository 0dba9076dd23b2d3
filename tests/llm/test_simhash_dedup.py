from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from aerosift.llm.simhash_dedup import (
    find_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from aerosift.sources.tables import create_small_table
from tests.llm import corpus
from tests.support import get_executed_plan

NEAR_DUPLICATES = [
    (100 + n, corpus.edited(corpus.generate_text(n % 3, 900), n), "web")
    for n in range(45)
]


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + shingle_words]), 42)
        for start in starts
    ]
    return sum(
        1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes)
    )


def cluster_by_brute_force(rows, shingle_words: int, max_distance: int) -> list[tuple]:
    fingerprints = [fingerprint(text, shingle_words) for _, text, _ in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return [
        (
            rows[n][0],
            fingerprints[n],
            min({rows[m][0] for m in group} - {None}, default=None),
        )
        for n, group in corpus.groups(range(len(rows)), edges).items()
    ]


@pytest.mark.parametrize("shingle_words, max_distance", [(3, 2), (5, 5)])
def test_groups_match_brute_force(spark, shingle_words, max_distance):
    rows = corpus.EDGE_CASE_DOCUMENTS + NEAR_DUPLICATES
    groups_df = find_near_duplicate_groups(
        corpus.documents(spark, rows),
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    expected = cluster_by_brute_force(rows, shingle_words, max_distance)
    assert Counter((i, f % 2**64, c) for i, f, c in groups_df.collect()) == Counter(
        expected
    )
    assert len({c for _, _, c in expected}) < len({f for _, f, _ in expected}) - 10


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_finds_all_similar_pairs_with_skewed_segment(spark, max_distance):
    rng = random.Random(max_distance)
    base = rng.getrandbits(64)
    fingerprints = {base ^ (rng.getrandbits(10) << 22) for _ in range(300)}
    fingerprints |= {
        base ^ sum(1 << k for k in rng.sample(range(64), n % 4)) for n in range(300)
    }
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    fingerprints_df = create_small_table(
        spark, [(value,) for value in signed], "fingerprint long"
    )
    pairs = find_similar_fingerprints(fingerprints_df, max_distance).collect()
    assert {tuple(sorted((a % 2**64, b % 2**64))) for a, b in pairs} == {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    }


def test_fingerprint_variants_are_not_broadcast_for_small_input(spark):
    pairs_df = find_similar_fingerprints(
        spark.range(2000).selectExpr("xxhash64(id) AS fingerprint"), 2
    )
    assert pairs_df.collect() == []
    joins = re.findall(
        r"(\w+Join) \[low#\w+, segment#\w+, bit#", get_executed_plan(pairs_df)
    )
    assert set(joins) == {"SortMergeJoin"}


def test_keeps_exactly_one_complete_row_per_group(spark):
    rows = corpus.EDGE_CASE_DOCUMENTS + NEAR_DUPLICATES
    docs = corpus.with_colliding_columns(corpus.documents(spark, rows))
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    deduped = deduped.collect()
    assert corpus.preserves_colliding_columns(deduped)
    # Two different texts share doc_id 7, and each is the representative of its own group.
    expected_ids = Counter(
        {group_id for _, _, group_id in cluster_by_brute_force(rows, 3, 2)}
    ) + Counter([7])
    assert Counter(row.doc_id for row in deduped) == expected_ids


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(corpus.documents(spark, [])).count() == 0
