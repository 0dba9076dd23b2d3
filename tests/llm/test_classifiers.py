from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from aerosift.llm.examples import sample_labelled_examples
from aerosift.llm.quality import QualityClassifier, term_weights
from aerosift.llm.toxicity import ToxicityClassifier
from aerosift.sources.tables import create_small_table
from tests.llm import corpus

# Synthetic insults and identity terms.
INSULTS = ["grobnik", "snarfling", "blatherwump"]
GROUPS = [("zorvans", "quillites", "marnish")]


def make_labelled_tables(spark, examples: list[tuple[str, int]], label_col: str):
    documents_df = corpus.documents(
        spark, [(n, text) for n, (text, _) in enumerate(examples)]
    )
    labels = [(n, label) for n, (_, label) in enumerate(examples)]
    return documents_df, create_small_table(
        spark, labels, f"doc_id long, {label_col} int"
    )


def quality_example(n: int) -> tuple[str, int]:
    """Return clean prose with label 1, or deliberately corrupted text with label 0."""
    words = corpus.generate_text(n, 30 + n % 170).split()
    corrupted = {
        0: " | ".join(words),
        1: "!! ".join(words).upper(),
        2: " ".join(words[:3] * 40),
    }
    return corrupted.get(n % 7, " ".join(words)), int(n % 7 not in corrupted)


def make_toxicity_example(n: int) -> tuple[str, int]:
    """Return a (text, label) pair from a deliberately biased dataset.

    Only toxic examples contain the first identity term, and some of them contain no insult.
    """
    rng = random.Random(n)
    words = corpus.generate_text(n, 12).split()
    if n % 3 == 0:
        words += [rng.choice(INSULTS).upper() + "!"] * (n % 15 > 0) + ["Zorvans,"] * (
            n % 5 < 3
        )
    return " ".join(rng.sample(words, len(words))), int(n % 3 == 0)


@pytest.fixture(scope="module")
def quality(spark) -> QualityClassifier:
    examples = [quality_example(n) for n in range(400)]
    return QualityClassifier.fit(
        *make_labelled_tables(spark, examples, "quality"), max_examples=300
    )


def fit_toxicity(spark, **fit_kwargs: float) -> ToxicityClassifier:
    tables = make_labelled_tables(
        spark, [make_toxicity_example(n) for n in range(600)], "toxic"
    )
    return ToxicityClassifier.fit(*tables, identity_terms=GROUPS, **fit_kwargs)


@pytest.fixture(scope="module")
def toxicity(spark) -> ToxicityClassifier:
    return fit_toxicity(spark)


def test_quality_is_accurate_on_unseen_texts_with_capped_training_set(quality):
    texts, labels = zip(*map(quality_example, range(1000, 1200)))
    assert len(quality.labels) == 300
    assert ((quality.score_texts(pa.array(texts)) >= 0.7) == labels).mean() >= 0.98


def test_quality_score_matches_exact_knn_weighted_vote(quality):
    texts = pa.array(
        [corpus.generate_text(n, 60) + " | x" * (n // 4) for n in range(200)]
    )
    expected = []
    for latent in term_weights(texts) @ quality.basis:
        cosines = quality.vectors @ latent / np.linalg.norm(latent)
        nearest = np.argsort(-cosines)[: quality.neighbours]
        expected.append(np.average(quality.labels[nearest], weights=cosines[nearest]))
    assert quality.score_texts(texts) == pytest.approx(expected)
    assert any(0 < score < 1 for score in expected)


def test_detects_insult_at_end_of_long_text(toxicity):
    long_text = corpus.generate_text(5000, 20_000)
    clean, toxic = toxicity.score_texts(
        pa.array([long_text, f"{long_text} you/Grobnik."])
    )
    assert clean < 0.3 and toxic > 0.7


def test_counterfactual_penalty_prevents_false_positives_on_neutral_mentions(
    spark, toxicity
):
    mentions = pa.array([f"The {group} opened a library." for group in GROUPS[0]])
    assert (
        fit_toxicity(spark, counterfactual_penalty=0.0).score_texts(mentions)[0] > 0.7
    )
    debiased_scores = toxicity.score_texts(mentions)
    assert debiased_scores.max() < 0.2 and np.ptp(debiased_scores) < 0.02
    assert toxicity.score_texts(pa.array(["Zorvans are snarfling"]))[0] > 0.7


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_scores_all_edge_case_rows(spark, request, name):
    classifier = request.getfixturevalue(name)
    df = corpus.with_colliding_columns(
        corpus.documents(spark, corpus.EDGE_CASE_DOCUMENTS)
    )
    rows = classifier.score(df.withColumn("score", lit("stale"))).collect()
    assert len(rows) == len(corpus.EDGE_CASE_DOCUMENTS)
    assert corpus.preserves_colliding_columns(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    min_score = min(row.score for row in rows)
    assert {row.score for row in rows if not (row.text or "").strip()} == {min_score}
    assert (
        len({row.score for row in rows if row.text == corpus.generate_text(7, 40)}) == 1
    )
    assert classifier.score(df.limit(0)).count() == 0
    assert classifier.score_texts(pa.array(["", " "])).tolist() == [
        min_score,
        min_score,
    ]


@pytest.mark.parametrize(
    "examples, good, toxic",
    [([], 1, 0), ([("", 0)], 0, 0), ([("some words", 1)] * 3, 1, 1)],
)
def test_fit_handles_empty_or_single_class_training_set(spark, examples, good, toxic):
    text = pa.array(["other words"])
    quality = QualityClassifier.fit(*make_labelled_tables(spark, examples, "quality"))
    toxicity = ToxicityClassifier.fit(*make_labelled_tables(spark, examples, "toxic"))
    assert quality.score_texts(text)[0] == good
    assert toxicity.score_texts(text)[0] == pytest.approx(toxic, abs=0.01)


def test_samples_only_valid_labels_with_matching_documents(spark):
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (4, None),
        (5, 3),
        (7, 0),
        (99, 1),
        (None, 1),
    ]
    examples_df = sample_labelled_examples(
        corpus.with_colliding_columns(
            corpus.documents(spark, corpus.EDGE_CASE_DOCUMENTS)
        ),
        create_small_table(spark, labels, "doc_id long, toxic int"),
        "toxic",
        limit=10,
    )
    max_text = max(corpus.generate_text(7, 40), corpus.generate_text(8, 40))
    assert sorted(examples_df.collect()) == [(1, 1, ""), (7, 0, max_text)]
