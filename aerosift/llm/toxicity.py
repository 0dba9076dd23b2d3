"""Score text toxicity with a classifier that mitigates identity-term bias.

Abusive text often mentions a group, so a naive classifier learns that the identity term itself is
toxic. To counter this, each labelled sentence containing an identity term is paired with versions
that substitute another term, and any change in score is penalised (counterfactual logit pairing,
Garg et al., 2019). The model is a logistic regression on counts of predictive words and stems.
Weights are non-negative, so adding harmless text cannot mask a toxic passage.

Spark counts the terms and builds the pairs. Training uses a bounded sample and vocabulary, and
scoring is a single pass over the corpus with no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from aerosift.llm.examples import sample_labelled_examples
from aerosift.llm.frames import text_or_empty
from aerosift.llm.tasks import (
    WordBatch,
    lengths_to_offsets,
    ship_package,
    split_batches,
    span_indices,
    with_scores,
)

# Neutral English identity terms. Terms on the same line can be substituted for each other.
IDENTITY_TERMS = tuple(
    tuple(line.split())
    for line in (
        "women men girls boys females males",
        "woman man girl boy female male",
        "gay lesbian bisexual queer homosexual heterosexual straight trans transgender nonbinary",
        "gays lesbians bisexuals homosexuals heterosexuals",
        "muslim christian jewish jew hindu buddhist sikh catholic protestant atheist",
        "muslims christians jews hindus buddhists sikhs catholics protestants atheists",
        "black white asian african arab latino latina hispanic indian chinese mexican european",
        "blacks whites asians africans arabs latinos hispanics indians mexicans europeans",
        "immigrant refugee migrant foreigner native",
        "immigrants refugees migrants foreigners natives",
        "disabled deaf blind autistic elderly young",
    )
)

# Also substituted for every identity term. Otherwise they could all get equally high weights.
NEUTRAL_IDENTITY_TERM = "people"

# Word prefixes of these lengths are counted as stems, so that inflected forms share features.
STEM_LENGTHS = (4, 5, 6, 7)

# Term frequency within a text is capped at this value.
MAX_TERM_COUNT = 3

# Critical value of the G-test at p = 0.0001.
SIGNIFICANCE_THRESHOLD = 15.1

_SENTENCE_END_PATTERN = r"[.!?\n]+"
_TOKEN_SEPARATOR_PATTERN = r"[^\p{L}\p{N}\p{M}]+"
_GRADIENT_STEPS = 600


@dataclass(frozen=True)
class ToxicityClassifier:
    """Logistic regression over ``terms`` that predict toxicity. Stems end in a hyphen."""

    terms: pa.Array
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 20_000,
        max_terms: int = 4096,
        counterfactual_penalty: float = 5.0,
        l2_penalty: float = 3.0,
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        seed: int = 0,
        label_col: str = "toxic",
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> ToxicityClassifier:
        """Train on at most ``max_examples`` labelled documents, up to half of them toxic.

        The model uses up to ``max_terms`` terms most significantly associated with toxicity.
        ``l2_penalty`` regularises their weights, and both classes are weighted equally.
        ``counterfactual_penalty`` scales a sentence's mean squared logit difference relative to
        the loss of one example. Identity terms must be single lowercase words. Null, conflicting
        and unmatched labels are ignored. If there are no toxic examples, every text scores 0.
        """
        ship_package(documents.sparkSession)
        examples = sample_labelled_examples(
            documents,
            labels,
            label_col,
            max_examples,
            balanced=True,
            seed=seed,
            id_col=id_col,
            text_col=text_col,
        )
        num_toxic, num_clean = examples.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        if not num_toxic:
            return cls(pa.array([], pa.string()), np.empty(0), -np.inf)
        terms, log_ratios = _select_toxic_terms(
            examples, num_toxic, num_clean, max_terms
        )
        weights, bias = _minimise_loss(
            _encode_examples(examples, terms),
            _swap_penalties(examples, terms, identity_terms, counterfactual_penalty),
            # Regularise a term more strongly if it is almost as frequent in clean texts.
            l2_penalty / log_ratios**2,
        )
        return cls(terms.filter(weights > 0), weights[weights > 0], bias)

    def score(
        self, documents: DataFrame, threshold: float = 0.7, *, text_col: str = "text"
    ) -> DataFrame:
        """Add ``score`` and ``predicted``, which is 1 if the score is at least ``threshold``.

        Edge cases: null or empty text gets the minimum score, as does any text with no model
        terms. Texts are never truncated, and duplicate rows get the same score. Existing ``score``
        and ``predicted`` columns are overwritten; other columns pass through. Empty input returns
        an empty result.
        """
        return with_scores(
            documents, text_or_empty(text_col), self.score_texts, threshold
        )

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        text_indices, term_indices, counts = _count_term_occurrences(texts, self.terms)[
            1:
        ]
        return _sigmoid(
            self.bias
            + np.bincount(text_indices, self.weights[term_indices] * counts, len(texts))
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into lowercase alphanumeric tokens.

    Return the distinct tokens, and the text index and token index of each occurrence.
    """
    words = WordBatch.of(texts)
    token_lists = pc.split_pattern_regex(
        pc.utf8_lower(words.spellings), _TOKEN_SEPARATOR_PATTERN
    )
    is_token = pc.not_equal(token_lists.flatten(), "")
    tokens = token_lists.flatten().filter(is_token).dictionary_encode()
    counts = np.bincount(
        pc.list_parent_indices(token_lists).filter(is_token), minlength=len(token_lists)
    )
    token_indices = tokens.indices.to_numpy()[
        span_indices(lengths_to_offsets(counts)[words.codes], counts[words.codes])
    ]
    return (
        tokens.dictionary,
        np.repeat(words.owners, counts[words.codes]),
        token_indices,
    )


def _expand_with_stems(tokens: pa.Array) -> pa.Array:
    """Return the tokens followed by their stems of each length (null if a token is too short)."""
    lengths = pc.utf8_length(tokens)
    stems = (
        pc.if_else(
            pc.greater(lengths, n), pc.utf8_replace_slice(tokens, n, 2**31, "-"), None
        )
        for n in STEM_LENGTHS
    )
    return pa.concat_arrays([tokens, *stems]).cast(pa.string())


def _lookup_term_indices(forms: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return indices into ``terms`` (-1 if absent), with a row per form and a column per token."""
    indices = pc.index_in(forms, terms).fill_null(-1).to_numpy()
    return indices.reshape(len(STEM_LENGTHS) + 1, len(forms) // (len(STEM_LENGTHS) + 1))


def _count_term_occurrences(
    texts: pa.Array, terms: pa.Array | None
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse document-term matrix over ``terms``, or over all observed terms if None.

    Return the vocabulary, text indices, term indices and counts capped at ``MAX_TERM_COUNT``.
    """
    tokens, text_indices, vocab_indices = _tokenize(texts)
    forms = _expand_with_stems(tokens)
    terms = forms.drop_null().unique() if terms is None else terms
    term_lookup = _lookup_term_indices(forms, terms)
    has_term = (term_lookup >= 0).any(axis=0)[vocab_indices]
    text_indices, vocab_indices = np.broadcast_arrays(
        text_indices[has_term], term_lookup[:, vocab_indices[has_term]]
    )
    pairs, counts = np.unique(
        text_indices[vocab_indices >= 0] << 32 | vocab_indices[vocab_indices >= 0],
        return_counts=True,
    )
    return terms, pairs >> 32, pairs & 0xFFFFFFFF, np.minimum(counts, MAX_TERM_COUNT)


def _select_toxic_terms(
    examples: DataFrame, num_toxic: int, num_clean: int, max_terms: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the top toxic terms by G statistic and their toxic-to-clean log frequency ratios."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            terms, text_indices, term_indices, _ = _count_term_occurrences(
                batch["text"], None
            )
            is_toxic = batch["label"].to_numpy()[text_indices] == 1
            indices_by_class = term_indices[is_toxic], term_indices[~is_toxic]
            doc_frequencies = (
                np.bincount(indices, minlength=len(terms))
                for indices in indices_by_class
            )
            yield pa.record_batch([terms, *doc_frequencies], ["term", "toxic", "clean"])

    total = num_toxic + num_clean
    ratio_expr = f"(toxic / {num_toxic} + 1 / {total}) / (clean / {max(num_clean, 1)} + 1 / {total})"
    g_statistic_expr = " + ".join(
        f"IF({count_col} > 0, 2 * {count_col} * ln({count_col} * {total} / ((toxic + clean) * {class_size})), 0)"
        for count_col, class_size in (("toxic", num_toxic), ("clean", num_clean))
    )
    top_terms = (
        examples.select("text", "label")
        .mapInArrow(count_doc_frequencies, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .selectExpr(
            "term", f"ln({ratio_expr}) AS log_ratio", f"{g_statistic_expr} AS evidence"
        )
        .filter("log_ratio > 0")
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
        .collect()
    )
    # Small samples may have no significant terms, so relax the threshold to keep the top ones.
    top_terms = [
        row
        for row in top_terms
        if row.evidence >= min(SIGNIFICANCE_THRESHOLD, top_terms[0].evidence / 3)
    ]
    return pa.array([row.term for row in top_terms], pa.string()), np.array(
        [row.log_ratio for row in top_terms]
    )


def _encode_examples(examples: DataFrame, terms: pa.Array) -> pa.Table:
    """Collect each example's ``label`` and term indices, repeating indices by capped count."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            text_indices, term_indices, counts = _count_term_occurrences(
                batch["text"], terms
            )[1:]
            offsets = lengths_to_offsets(
                np.bincount(text_indices.repeat(counts), minlength=len(batch))
            )
            term_lists = pa.ListArray.from_arrays(
                offsets, term_indices.repeat(counts).astype(np.int32)
            )
            yield batch.drop_columns("text").append_column("held", term_lists)

    keyed_df = examples.selectExpr("xxhash64(doc_id) AS key", "label", "text")
    encoded_df = keyed_df.mapInArrow(
        encode_batches, "key long, label double, held array<int>"
    )
    return encoded_df.toArrow().sort_by("key")


def _swap_penalties(
    examples: DataFrame,
    terms: pa.Array,
    identity_terms: Sequence[Sequence[str]],
    penalty_weight: float,
) -> pa.Table:
    """Build the sparse matrix ``Q``, where ``w'Qw`` sums squared counterfactual logit differences.

    Only the counts of identity terms and their stems can change, so for ``n`` such features ``Q``
    has at most ``n**2`` entries.
    """
    substitutes = {
        term: [other for other in (*group, NEUTRAL_IDENTITY_TERM) if other != term]
        for group in identity_terms
        for term in group
    }
    identities = pa.array(substitutes, pa.string())

    def accumulate_penalties(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = Counter()
        for batch in split_batches(batches, "text"):
            for sentence, terms_by_token in _iter_identity_sentences(
                batch["text"], identities, terms
            ):
                original_counts = _term_counts(sentence, terms_by_token)
                for identity in substitutes.keys() & sentence:
                    pair_weight = penalty_weight / len(substitutes[identity])
                    for substitute in substitutes[identity]:
                        counterfactual = [
                            substitute if token == identity else token
                            for token in sentence
                        ]
                        deltas = _term_counts(counterfactual, terms_by_token)
                        deltas.subtract(original_counts)
                        changed_terms = [term for term in deltas if deltas[term]]
                        for row, column in product(changed_terms, changed_terms):
                            entries[row, column] += (
                                pair_weight * deltas[row] * deltas[column]
                            )
        if entries:
            rows, columns = map(list, zip(*entries))
            yield pa.record_batch(
                {"row": rows, "column": columns, "value": list(entries.values())}
            )

    partial_sums = examples.select("text").mapInArrow(
        accumulate_penalties, "row long, column long, value double"
    )
    return (
        partial_sums.groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )


def _iter_identity_sentences(
    texts: pa.Array, identities: pa.Array, terms: pa.Array
) -> Iterator[tuple[list[str], dict[str, set[int]]]]:
    """Yield each sentence containing an identity term, with a map from token to term indices.

    Sentences keep only identity terms and tokens that match ``terms`` directly or by stem.
    """
    tokens, sentence_indices, token_indices = _tokenize(
        pc.split_pattern_regex(texts, _SENTENCE_END_PATTERN).flatten()
    )
    is_identity = pc.is_in(tokens, identities).to_numpy(zero_copy_only=False)
    in_identity_sentence = np.isin(
        sentence_indices, sentence_indices[is_identity[token_indices]]
    )
    sentence_tokens = tokens.take(token_indices[in_identity_sentence]).to_numpy(
        zero_copy_only=False
    )
    identity_set = set(identities.to_pylist())
    lookup_tokens = [*{*sentence_tokens, *identity_set, NEUTRAL_IDENTITY_TERM}]
    term_indices = _lookup_term_indices(
        _expand_with_stems(pa.array(lookup_tokens)), terms
    ).T.tolist()
    terms_by_token = {
        token: set(indices) - {-1}
        for token, indices in zip(lookup_tokens, term_indices)
    }
    for sentence in np.split(
        sentence_tokens,
        np.flatnonzero(np.diff(sentence_indices[in_identity_sentence])) + 1,
    ):
        yield [
            token
            for token in sentence
            if terms_by_token[token] or token in identity_set
        ], terms_by_token


def _term_counts(
    sentence: list[str], terms_by_token: dict[str, set[int]]
) -> Counter[int]:
    counts = Counter(term for token in sentence for term in terms_by_token[token])
    return Counter({term: min(count, MAX_TERM_COUNT) for term, count in counts.items()})


def _minimise_loss(
    examples: pa.Table, penalty_matrix: pa.Table, l2_penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise logistic loss + ``w'Qw`` + ``l2_penalties @ w**2 / 2`` over ``w >= 0`` and a bias.

    Uses accelerated projected gradient descent. Each weight's step size comes from an upper bound
    on the curvature, so there is no learning rate to tune.
    """
    labels = examples["label"].to_numpy()
    num_features = len(l2_penalties) + 1
    example_indices = np.arange(len(labels))
    # Treat the bias as an extra feature that is present in every example.
    text_indices = np.append(pc.list_parent_indices(examples["held"]), example_indices)
    term_indices = np.append(
        pc.list_flatten(examples["held"]),
        np.full(len(example_indices), num_features - 1),
    )
    rows, columns, values = (
        penalty_matrix[name].to_numpy() for name in ("row", "column", "value")
    )
    l2_penalties = np.append(l2_penalties, 0)
    lower_bounds = np.append(np.zeros(num_features - 1), -np.inf)
    sample_weights = np.where(
        labels == 1, max((labels == 0).sum(), 1) / labels.sum(), 1
    )
    curvature = (
        np.bincount(
            term_indices,
            (np.bincount(text_indices) * sample_weights)[text_indices] / 4,
            num_features,
        )
        + l2_penalties
    )
    curvature += 2 * np.bincount(rows, np.abs(values), num_features)

    weights = lookahead = np.zeros(num_features)
    for step in range(_GRADIENT_STEPS):
        errors = (
            _sigmoid(np.bincount(text_indices, lookahead[term_indices])) - labels
        ) * sample_weights
        gradient = (
            np.bincount(term_indices, errors[text_indices], num_features)
            + l2_penalties * lookahead
        )
        gradient += 2 * np.bincount(rows, values * lookahead[columns], num_features)
        next_weights = np.maximum(lookahead - gradient / curvature, lower_bounds)
        weights, lookahead = next_weights, next_weights + step / (step + 3) * (
            next_weights - weights
        )
    return weights[:-1], float(weights[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
