from __future__ import annotations

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from aerosift.llm.packing import (
    best_fit_decreasing,
    lower_bound,
    pack_documents,
    pack_lengths,
    sequences,
)
from aerosift.llm.tokenizing import DocumentTokenizer
from aerosift.sources.tables import create_small_table
from tests.llm import corpus


def compute_min_bins(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {(*loads, first)} | {
        tuple(sorted((*loads[:n], load + first, *loads[n + 1 :])))
        for n, load in enumerate(loads)
        if load + first <= capacity
    }
    return min(compute_min_bins(rest, capacity, candidate) for candidate in candidates)


def sequence_lengths(pieces) -> Counter:
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    return token_counts


@settings(deadline=None, database=None, max_examples=300)
@given(st.data(), st.integers(1, 24))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(data, capacity):
    lengths = np.array(
        data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=7))
    )
    bin_ids, offsets = best_fit_decreasing(lengths, capacity)
    assert (offsets + lengths <= capacity).all()
    optimum = compute_min_bins(lengths.tolist(), capacity)
    volume_bound = -(-lengths.sum() // capacity)
    assert (
        volume_bound <= lower_bound(lengths, capacity) <= optimum <= len(set(bin_ids))
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert lower_bound(np.full(30, 34), 100) == 15
    assert lower_bound(np.array([60] * 10 + [45] * 10), 100) == 15


def test_exchanges_reduce_sequence_count_and_certificates_cover_all_sequences(spark):
    lengths = np.random.default_rng(0).integers(1, 700, 1600).tolist()
    items_df = create_small_table(
        spark, list(enumerate(lengths)), "item long, length long"
    )
    sequence_counts = []
    for exchanges in (0, 3):
        placements, certificates = pack_lengths(
            items_df, 1000, partition_pieces=50, exchanges=exchanges
        )
        placements, certificates = placements.collect(), certificates.collect()
        assert sorted((row.item, row.length) for row in placements) == list(
            enumerate(lengths)
        )
        token_counts = sequence_lengths(placements)
        assert max(token_counts.values()) <= 1000
        assert sum(row.sequences for row in certificates) == len(token_counts)
        assert all(row.lower_bound <= row.sequences for row in certificates)
        sequence_counts.append(len(token_counts))
    assert all(
        row.lower_bound == row.sequences for row in certificates if row.exchange < 3
    )
    assert sequence_counts[1] < sequence_counts[0]


def test_packing_preserves_all_token_ids_of_edge_case_rows(spark):
    rows = corpus.EDGE_CASE_DOCUMENTS + [
        (100 + n, corpus.generate_text(n, n), "web") for n in range(120)
    ]
    df = corpus.with_colliding_columns(corpus.documents(spark, rows))
    packing = pack_documents(
        df, DocumentTokenizer(spark, corpus.tokenizer_path(), 0), 256
    )
    pieces = packing.pieces.collect()
    assert Counter(
        (p.doc_id, p.piece, p.start, p.length, *np.frombuffer(p.ids, "<u2").tolist())
        for p in pieces
    ) == Counter(
        (
            doc_id,
            start // 256,
            start,
            len(ids[start : start + 256]),
            *ids[start : start + 256],
        )
        for doc_id, ids in (
            (doc_id, corpus.tokenize_reference(text, 0)) for doc_id, text, _ in rows
        )
        for start in range(0, len(ids), 256)
    )
    token_counts = sequence_lengths(pieces)
    assert max(token_counts.values()) <= 256
    assert len(token_counts) <= 1.01 * token_counts.total() / 256
    ids_by_sequence = {
        row.sequence_id: row.ids for row in sequences(packing.pieces).collect()
    }
    assert all(
        ids_by_sequence[p.sequence_id][2 * p.offset :].startswith(p.ids) for p in pieces
    )


def test_empty_input_yields_no_pieces(spark):
    tokenizer = DocumentTokenizer(spark, corpus.tokenizer_path(), 0)
    assert pack_documents(corpus.documents(spark, []), tokenizer).pieces.count() == 0
