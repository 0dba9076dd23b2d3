"""Score text quality with a k-nearest-neighbour classifier.

Terms capture both content and style: words, word shapes (``Aa``, ``a,``, ``A!!``) and repetition
counts. Term weights are projected onto the top singular vectors of the labelled examples (latent
semantic analysis). The example vectors are broadcast, and texts are compared against all of them
in blocks. Scoring takes a single pass over the corpus and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aerosift.llm.examples import sample_labelled_examples
from aerosift.llm.frames import text_or_empty
from aerosift.llm.tasks import (
    WordBatch,
    distinct,
    lengths_to_offsets,
    ship_package,
    split_batches,
    with_scores,
)

NUM_WORD_TERMS = 1790
NUM_SHAPE_TERMS = 256
NUM_TERMS = NUM_WORD_TERMS + NUM_SHAPE_TERMS + 2

# Number of texts per matrix multiplication with the example vectors.
TEXTS_PER_BLOCK = 128

# A word shape collapses each run of uppercase letters, other letters or digits to one symbol.
_SHAPE_REPLACEMENTS = {
    r"\p{Lu}+": "A",
    r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}\p{M}]+": "a",
    r"\p{N}+": "0",
}

# Similarities within this tolerance are ties, so rounding error cannot affect neighbour selection.
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN classifier holding the LSA ``basis`` and the examples' unit ``vectors`` and labels."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 8192,
        dimensions: int = 48,
        neighbours: int = 7,
        seed: int = 0,
        label_col: str = "quality",
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> QualityClassifier:
        """Fit on at most ``max_examples`` labelled documents, which bounds the model size.

        Null, conflicting and unmatched labels are ignored; see ``sample_labelled_examples``.
        """
        ship_package(documents.sparkSession)
        examples = sample_labelled_examples(
            documents,
            labels,
            label_col,
            max_examples,
            seed=seed,
            id_col=id_col,
            text_col=text_col,
        ).selectExpr("xxhash64(doc_id) AS key", "label", "text")
        schema = "key long, label double, terms array<short>, weights array<float>"
        sparse = examples.mapInArrow(_sparse_weights, schema).toArrow().sort_by("key")
        weights = np.zeros((len(sparse), NUM_TERMS), np.float32)
        indices = pc.list_parent_indices(sparse["terms"]), pc.list_flatten(
            sparse["terms"]
        )
        weights[indices[0].to_numpy(), indices[1].to_numpy()] = pc.list_flatten(
            sparse["weights"]
        )
        basis = _top_singular_vectors(weights, dimensions, seed)
        vectors = _l2_normalize((weights @ basis).astype(np.float64))
        return cls(
            basis.astype(np.float64), vectors, sparse["label"].to_numpy(), neighbours
        )

    def score(
        self, documents: DataFrame, threshold: float = 0.7, *, text_col: str = "text"
    ) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``) to each row.

        The score is the similarity-weighted fraction of positive examples among the text's nearest
        neighbours. All examples tied with the k-th neighbour are included.

        Edge cases: null, empty or whitespace-only text scores 0. A text with no similar examples
        gets the overall positive rate, or 1 if there are no examples. Texts are never truncated,
        and duplicate rows get the same score. Other columns pass through unless their names clash
        with the output columns. An empty table gives an empty result.
        """
        return with_scores(
            documents, text_or_empty(text_col), self.score_texts, threshold
        )

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        weights = term_weights(texts)
        scores = np.ones(len(texts))
        if len(self.labels):
            latent = _l2_normalize(weights @ self.basis)
            for start in range(0, len(texts), TEXTS_PER_BLOCK):
                block = slice(start, start + TEXTS_PER_BLOCK)
                scores[block] = self._vote(latent[block])
        return np.where(weights.any(axis=1), scores, 0.0)

    def _vote(self, block: np.ndarray) -> np.ndarray:
        similarities = block @ self.vectors.T
        kth_index = max(len(self.labels) - self.neighbours, 0)
        cutoffs = np.partition(similarities, kth_index, axis=1)[:, kth_index, None]
        text_indices, example_indices = np.nonzero(
            similarities > np.maximum(cutoffs - _EPSILON, _EPSILON)
        )
        weights = similarities[text_indices, example_indices]
        positive = np.bincount(
            text_indices, weights * self.labels[example_indices], len(block)
        )
        total = np.bincount(text_indices, weights, len(block))
        return np.divide(
            positive,
            total,
            out=np.full(len(block), self.labels.mean()),
            where=total > 0,
        )


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return a unit vector of square-rooted term counts per text, or zeros if it has no words."""
    words = WordBatch.of(texts)
    text_indices = words.owners
    codes = words.codes
    num_texts = len(texts)
    shapes = words.spellings
    for pattern, symbol in _SHAPE_REPLACEMENTS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shapes = shapes.dictionary_encode()

    def count_terms(vocab_hashes: np.ndarray, num_terms: int) -> np.ndarray:
        flat_indices = text_indices * num_terms + (vocab_hashes % num_terms)[codes]
        return np.bincount(flat_indices, minlength=num_texts * num_terms).reshape(
            num_texts, num_terms
        )

    same_text = text_indices[1:] == text_indices[:-1]
    adjacent_repeats = np.bincount(
        text_indices[1:][same_text & (codes[1:] == codes[:-1])], minlength=num_texts
    )
    vocab_size = max(len(words.spellings), 1)
    bigrams = distinct(
        ((text_indices[1:] * vocab_size + codes[:-1]) * vocab_size + codes[1:])[
            same_text
        ]
    )
    bigram_repeats = np.maximum(words.counts - 1, 0) - np.bincount(
        bigrams // vocab_size**2, minlength=num_texts
    )
    counts = np.column_stack(
        [
            count_terms(_hash_strings(pc.utf8_lower(words.spellings)), NUM_WORD_TERMS),
            count_terms(
                _hash_strings(shapes.dictionary)[shapes.indices.to_numpy()],
                NUM_SHAPE_TERMS,
            ),
            adjacent_repeats,
            bigram_repeats,
        ]
    )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _sparse_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        weights = term_weights(batch["text"]).astype(np.float32)
        text_indices, term_indices = np.nonzero(weights)
        offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(batch)))
        yield pa.record_batch(
            {
                "key": batch["key"],
                "label": batch["label"],
                "terms": pa.ListArray.from_arrays(
                    offsets, term_indices.astype(np.int16)
                ),
                "weights": pa.ListArray.from_arrays(
                    offsets, weights[text_indices, term_indices]
                ),
            }
        )


def _top_singular_vectors(
    weights: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Estimate the top right singular vectors by randomised range finding (Halko et al., 2011)."""
    sketch = np.random.default_rng(seed).standard_normal(
        (NUM_TERMS, dimensions + 16), np.float32
    )
    for _ in range(3):
        sketch = weights.T @ np.linalg.qr(weights @ sketch)[0]
    return np.linalg.svd(sketch, full_matrices=False)[0][:, :dimensions]


def _hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(crc32, encoded), np.int64, len(encoded))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )
