"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Hashable, Iterable, Sequence
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from aerosift.sources.tables import create_small_table

_VOCABULARY_RNG = random.Random(0)
VOCABULARY = [
    "".join(
        _VOCABULARY_RNG.choices(
            "abcdefghijklmnopqrstuvwxyzéñ", k=_VOCABULARY_RNG.randint(2, 9)
        )
    )
    for _ in range(3000)
]

# Column names used internally by the operators.
INTERNAL_COLUMN_NAMES = """row id_hash row_hash copy copies size count before fraction line lines line_no words
hash weight fingerprint component item part start length ids label key vector node cell _value
_part _key_0 a b removed text_hash a.b""".split()


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def edited(text: str, seed: int, edits: int = 1) -> str:
    """Return the text with random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        position = rng.randrange(len(words))
        num_deleted, num_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[position : position + num_deleted] = rng.choices(
            VOCABULARY, k=num_inserted
        )
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (1, None, "web"),
    (2, "", "web"),
    (3, " \t\r\n\x0b\x0c ", None),
    (4, "One", None),
    (5, "ÉCOLE ΟΔΟΣ İstanbul J̌ é ́x 漢字　かな 🙂 it's 12,50\x1f\x00", "é"),
    (6, "before <|endoftext|> after<|startoftext|><|ENDOFTEXT|>", "Web"),
    (7, generate_text(7, 40), "web"),
    (7, generate_text(7, 40), "web"),
    (7, generate_text(8, 40), "books"),
    (8, generate_text(7, 40), "books"),
    (None, generate_text(9, 30), "books"),
    (None, None, None),
    (-(2**63), generate_text(10, 2), ""),
    (2**63 - 1, generate_text(11, 30_000), "web"),
]

EDGE_CASE_VECTORS = [
    (900, None),
    (901, []),
    (902, [0.0] * 8),
    (903, [1.0] * 7 + [None]),
    (904, [1.0] * 7 + [float("nan")]),
    (905, [1.0] * 7 + [float("-inf")]),
    (906, [1.0] * 5),
    (907, [1.0] * 8 + [None]),
]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text[, source])`` tuples."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return create_small_table(
        spark, padded_rows, "doc_id long, text string, source string"
    ).repartition(3)


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    records = [(i, v.tolist() if isinstance(v, np.ndarray) else v) for i, v in rows]
    return create_small_table(
        spark, records, "vec_id long, embedding array<float>"
    ).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    colliding_cols = [lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES]
    return df.select("*", *colliding_cols, create_map(lit("k"), lit(1)).alias("meta"))


def preserves_colliding_columns(rows: Iterable) -> bool:
    return all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)


def groups(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def tokenize_reference(
    text: str | None, end_id: int, name: str = "word_bpe_49k.json"
) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids + [end_id]


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))
