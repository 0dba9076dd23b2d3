"""Sample size-limited training sets of labelled texts for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast

from aerosift.llm.frames import deterministic_sample, column, stage, text_or_empty
from aerosift.operators.joins import members, union_all


def sample_labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    limit: int,
    *,
    balanced: bool = False,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return at most ``limit`` materialised rows of ``doc_id``, full ``text`` and ``label``.

    If ``balanced``, each class gets half of the limit. A label is valid if it is 0 or 1, its id
    has no conflicting label, and a document has that id. If several documents share an id, the
    lexicographically greatest text is used.
    """
    texts = documents.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    consistent_labels = (
        labels.select(column(id_col), column(label_col).cast("double"))
        .toDF("doc_id", "label")
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    valid_labels = stage(members(consistent_labels, texts, ["doc_id"]))
    strata = (
        [valid_labels.filter(f"label = {label}") for label in (0, 1)]
        if balanced
        else [valid_labels]
    )
    sampled_labels = union_all(
        deterministic_sample(stratum, "doc_id", limit // len(strata), seed)
        for stratum in strata
    )
    examples = texts.join(broadcast(sampled_labels), "doc_id")
    return stage(examples.groupBy("doc_id", "label").agg(F.max("text").alias("text")))
