"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Each document has an expected copy count of ``target / source size``. The cumulative sum of these
counts, shifted by one random offset per source, assigns each document an interval. The document is
sampled once per integer in that interval, so its copy count is its expectation rounded up or down.
Documents are sorted by size, so a source misses its target by less than its longest document.

Edge cases: a null text has no words, and a document without words is never sampled. A null source
is treated as a separate source. Duplicate rows and ids, including null ids, are separate documents;
ties in size are broken by a seeded hash of the id. Empty input returns an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from aerosift.llm.frames import (
    ROW_KEY,
    WORD_PATTERN,
    column,
    with_row_key,
    join_original_rows,
    with_running_total,
    stage,
    text_or_empty,
    unpack_rows,
)
from aerosift.operators.joins import lookup
from aerosift.sources.tables import create_small_table

# Decimal sums are exact, so the result cannot depend on how the rows are partitioned.
_COPIES_TYPE = "decimal(18, 12)"


@dataclass(frozen=True)
class Mixture:
    """Target composition of a mixed corpus. Sizes are word counts.

    ``weights`` maps sources to weights, and unlisted sources get zero. A sequence is instead
    assigned cyclically to the sources in code point order, nulls last. A budget of ``scale`` times
    the corpus size is split by weight. Each target is capped at ``max_repeats`` times its source's
    size; the excess is redistributed to the other sources, or dropped if all are capped.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.scale < 0 or self.max_repeats < 1:
            raise ValueError(
                "a mixture needs weights and a scale from 0, and max_repeats from 1"
            )


def plan_mix(
    documents: DataFrame,
    mixture: Mixture,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many times each row is sampled, without shuffling any text.

    The columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.
    """
    return _plan_copies(
        _with_word_counts(documents, id_col, text_col, source_col), mixture
    ).drop(*ROW_KEY)


def mix_sources(
    documents: DataFrame,
    mixture: Mixture,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row as many times as ``plan_mix`` specifies, with all columns unchanged."""
    keyed_rows = _with_word_counts(documents, id_col, text_col, source_col)
    sampled = join_original_rows(
        _plan_copies(keyed_rows, mixture)
        .filter("copies > 0")
        .select(*ROW_KEY, "copies"),
        keyed_rows,
    )
    return unpack_rows(sampled.select("row", explode(sequence(lit(1), "copies"))))


def _with_word_counts(
    documents: DataFrame, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    return with_row_key(
        documents,
        id_col,
        doc_id=column(id_col),
        source=column(source_col).cast("string"),
        size=regexp_count(text_or_empty(text_col), lit(WORD_PATTERN)).cast("long"),
    )


def _plan_copies(keyed_rows: DataFrame, mixture: Mixture) -> DataFrame:
    doc_sizes = stage(keyed_rows.drop("row"))
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(stage(_with_weights(sources, mixture.weights)), mixture)
    expected_copies = when(
        col("size") > 0, col("target") / col("source_size")
    ).otherwise(0)
    seed = lit(mixture.seed)
    running_totals = with_running_total(
        lookup(doc_sizes, targets, ["source"], match_nulls=True),
        expected_copies.cast(_COPIES_TYPE),
        by=["source"],
        order=["size", xxhash64(seed, "id_hash"), "row_hash"],
    )
    offset = (pmod(xxhash64(seed, "source"), lit(10**9)) / 10**9).cast(_COPIES_TYPE)
    start = (col("before") + offset).cast("decimal(30, 12)")
    copies = floor(start + expected_copies.cast(_COPIES_TYPE)) - floor(start)
    return running_totals.withColumn("copies", copies.cast("int")).select(
        *ROW_KEY, "doc_id", "source", "size", "source_size", "target", "copies"
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        schema = "source string, weight double"
        source_weights = create_small_table(
            sources.sparkSession, list(weights.items()), schema
        )
        return lookup(sources, source_weights, ["source"], match_nulls=True).fillna(
            {"weight": 0.0}
        )
    ranked = with_running_total(
        sources, lit(1), by=[], order=[asc_nulls_last("source")]
    )
    weight_array = lit([float(weight) for weight in weights])
    weight_index = (col("before") % len(weights)).cast("int")
    return ranked.withColumn("weight", get(weight_array, weight_index)).drop("before")


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``target`` by raising the words per unit of weight until no further source is capped."""
    max_words = col("source_size") * float(mixture.max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= max_words
        remaining_words, uncapped_weight = sources.agg(
            F.sum("source_size") * mixture.scale
            - F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(28, 14)"))).cast(
                "double"
            ),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(max_words, col("weight") * words_per_weight)
            )
        words_per_weight = remaining_words / uncapped_weight
