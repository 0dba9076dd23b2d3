from __future__ import annotations

from collections import Counter
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerosift.llm import simple8b, tokenizing
from aerosift.llm.token_files import (
    IDS_PER_BLOCK,
    read_block,
    read_token_files,
    write_token_files,
)
from aerosift.llm.tokenizing import DocumentTokenizer
from aerosift.session import session_settings
from tests.llm import corpus

_IDS = st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))
_RUNS = st.tuples(_IDS, st.sampled_from([1, 1, 2, 7, 61, 250])).map(
    lambda run: [run[0]] * run[1]
)
_BLOCKS = st.lists(_RUNS, min_size=1, max_size=12).map(lambda runs: [*chain(*runs)])


def encode_blocks(*blocks: list[int]) -> tuple[np.ndarray, np.ndarray]:
    return simple8b.encode(
        np.array([*chain(*blocks)], "<u4"), np.array([*map(len, blocks)])
    )


@settings(deadline=None, database=None)
@given(st.lists(_BLOCKS, min_size=1, max_size=5))
def test_simple8b_round_trips_arbitrary_blocks(blocks):
    ids, lengths = simple8b.decode(*encode_blocks(*blocks))
    assert ids.tolist() == [*chain(*blocks)]
    assert lengths.tolist() == [*map(len, blocks)]


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_fills_one_word(selector):
    count = int(simple8b.COUNTS[selector])
    width = int(simple8b.WIDTHS[selector])
    code = min(max(2**width - 1, 1), 2**32)
    payload = sum(code << slot * width for slot in range(count)) if width else 0
    assert encode_blocks([code - 1] * count)[0].tolist() == [payload << 4 | selector]


def test_rare_large_ids_are_escaped_without_increasing_bit_width():
    words, sizes = encode_blocks(([5] * 19 + [40_000]) * 20)
    assert sizes.tolist() == [20, 7]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_encoding_matches_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 40)
    tokenizer = DocumentTokenizer(spark, corpus.tokenizer_path(name), end_id=7)
    fragments = (
        st.sampled_from([" ", "\n", "'s", "Σ", "́", "<|endoftext|>", "the"]) | st.text()
    )

    @settings(deadline=None, database=None)
    @given(
        st.lists(st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=5)
    )
    def assert_matches_reference(texts):
        ids, offsets = tokenizer.encode(pa.array(texts))
        actual = [ids[start:stop].tolist() for start, stop in pairwise(offsets)]
        assert actual == [corpus.tokenize_reference(text, 7, name) for text in texts]

    assert_matches_reference()


def test_letter_and_symbol_encoding_matches_reference_tokenizer(spark):
    text = " ".join(f"{c} A{c}b Ab{c} é{c}. x.{c}" for c in map(chr, range(0x600)))
    ids, _ = DocumentTokenizer(spark, corpus.tokenizer_path(), end_id=7).encode(
        pa.array([text])
    )
    assert ids.tolist() == corpus.tokenize_reference(text, 7)


def test_token_files_store_complete_documents_in_id_order(spark, tmp_path):
    rows = corpus.EDGE_CASE_DOCUMENTS + [
        (300 - n, corpus.generate_text(n, 3 * n), "web") for n in range(200)
    ]
    docs = corpus.with_colliding_columns(corpus.documents(spark, rows))
    tokenizer = DocumentTokenizer(spark, corpus.tokenizer_path(), 2)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(docs, tokenizer, str(tmp_path))
    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert Counter(
        (r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in stored
    ) == Counter(
        (doc_id, *corpus.tokenize_reference(text, 2)) for doc_id, text, _ in rows
    )
    assert [r.doc_id for r in stored] == [
        *sorted(r[0] for r in rows if r[0]),
        None,
        None,
    ]
    assert [r.start for r in stored] == [
        0,
        *np.cumsum([r.n_tokens for r in stored])[:-1],
    ]

    longest_doc = (
        spark.read.parquet(str(tmp_path / "data")).orderBy("n_tokens").tail(1)[0]
    )
    expected = corpus.tokenize_reference(corpus.EDGE_CASE_DOCUMENTS[-1][1], 2)[
        5 * IDS_PER_BLOCK : 6 * IDS_PER_BLOCK
    ]
    assert read_block(longest_doc.words, longest_doc.offsets, 5).tolist() == expected


def test_empty_input_writes_empty_token_files(spark, tmp_path):
    tokenizer = DocumentTokenizer(spark, corpus.tokenizer_path(), 2)
    write_token_files(corpus.documents(spark, []), tokenizer, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0
