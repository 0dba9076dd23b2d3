"""Near-duplicate document detection with SimHash, using single-bit wildcard segment variants.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least
one segment differs in at most one bit. Masking that bit makes the two segments equal, so an
equi-join on the masked variants finds every such pair. The join keys are much longer than those
from exact matching on ``d + 1`` segments.

Edge cases: null text is treated as empty, and all texts without words have fingerprint zero.
Each row is fingerprinted from its own text, even if its id is duplicated or null. A group's id is
null only if all its ids are null. Empty input returns an empty result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    translate,
    xxhash64,
)

from aerosift.llm import simhash
from aerosift.llm.components import connected_components, map_to_components
from aerosift.llm.frames import (
    ROW_KEY,
    WORD_PATTERN,
    column,
    with_row_key,
    join_original_rows,
    stage,
    text_or_empty,
    unpack_rows,
)
from aerosift.operators.joins import lookup

# Target fingerprints per salt bucket (lane). Salting spreads a hot segment value across tasks.
LANE_SIZE = 64


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each row.

    The fingerprint is computed from the XXH64 hashes of all shingles, including repeats, after
    lowercasing A-Z. A text with fewer than ``shingle_words`` words forms a single shingle.
    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest id in the connected component. Duplicate rows are kept; other columns are dropped.
    """
    members = _assign_components(
        _with_document_keys(documents, id_col, text_col), shingle_words, max_distance
    )
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return (
        lookup(members, component_ids.hint("merge"), ["component"])
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("doc_id", "fingerprint", "component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, with all columns unchanged.

    The row with the smallest id is kept. Ties are broken by a hash of the whole row.
    """
    keyed_df = _with_document_keys(documents, id_col, text_col)
    min_key = F.min(struct(isnull("doc_id"), "doc_id", *ROW_KEY)).alias("first")
    representatives = (
        _assign_components(keyed_df, shingle_words, max_distance)
        .groupBy("component")
        .agg(min_key)
    )
    return unpack_rows(
        join_original_rows(
            representatives.select(*(f"first.{key}" for key in ROW_KEY)), keyed_df
        )
    )


def find_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return pairs ``(a, b)`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    Every pair is found, and may appear once per segment. Spark's size estimates ignore the rows
    added by explode, so joins on exploded data use a merge hint to prevent a broadcast.
    """
    if not 0 <= max_distance < simhash.BITS:
        raise ValueError(f"max_distance must be between 0 and {simhash.BITS - 1}")
    segment_structs = [
        struct(
            lit(bit_range.start).alias("segment"),
            lit(len(bit_range)).alias("width"),
            simhash.extract_bits("fingerprint", bit_range).alias("value"),
        )
        for bit_range in simhash.split_bit_ranges(max_distance // 2 + 1)
    ]
    segments = (
        fingerprints.select("fingerprint")
        .distinct()
        .select("*", inline(array(*segment_structs)))
    )
    value_counts = stage(
        segments.groupBy("segment", "width", "value").agg(count("*").alias("holders"))
    )
    exact_matches = value_counts.filter("holders > 1").selectExpr(
        "segment", "value AS low", "value"
    )
    salt_counts = value_counts.select(
        "segment", "value", ceil(col("holders") / LANE_SIZE).alias("lanes")
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return lookup(df, salt_counts.filter("lanes > 1"), ["segment", "value"]).fillna(
            {"lanes": 1}
        )

    replicated_df = lookup(
        segments.selectExpr("segment", "value AS low", "fingerprint AS a"),
        with_salt_count(
            _find_one_bit_pairs(value_counts).unionByName(exact_matches)
        ).hint("merge"),
        ["segment", "low"],
        "inner",
    ).withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
    salted_df = with_salt_count(segments).selectExpr(
        "segment",
        "value",
        "pmod(xxhash64(fingerprint), lanes) AS lane",
        "fingerprint AS b",
    )
    return (
        replicated_df.join(salted_df.hint("merge"), ["segment", "value", "lane"])
        .filter("low != value OR a < b")
        .filter(simhash.hamming_distance("a", "b") <= max_distance)
        .select("a", "b")
    )


def _find_one_bit_pairs(segment_values: DataFrame) -> DataFrame:
    """Find segment values ``low`` and ``value`` that differ in one bit, which is set in ``value``.

    Only distinct values are indexed, so each variant comes from at most two values: one with the
    masked bit clear and one with it set. The join therefore has no hot keys.
    """
    variants = segment_values.select(
        "*", explode(sequence(lit(0), col("width") - 1)).alias("bit")
    )
    variants = variants.selectExpr(
        "segment",
        "bit",
        "value & ~shiftleft(1L, bit) AS low",
        "getbit(value, bit) AS blanked",
    )
    bit_clear_df, bit_set_df = (
        variants.filter(f"blanked = {bit_value}").drop("blanked")
        for bit_value in (0, 1)
    )
    matches = bit_clear_df.join(bit_set_df.hint("merge"), ["low", "segment", "bit"])
    return matches.selectExpr("segment", "low", "low | shiftleft(1L, bit) AS value")


def _with_document_keys(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return with_row_key(
        documents, id_col, doc_id=column(id_col), text=text_or_empty(text_col)
    )


def _assign_components(
    df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each distinct row with its count (``copies``), fingerprint and ``component``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def hash_shingle(start: Column) -> tuple[Column, Column]:
        words = (get("words", start + k) for k in range(shingle_words))
        return xxhash64(concat_ws(" ", *words)), lit(1)

    lowercase_text = translate("text", ascii_uppercase, ascii_lowercase)
    tokenized_df = df.withColumn(
        "words", regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0)
    )
    num_shingles = greatest(
        size("words") - shingle_words + 1, least(size("words"), lit(1))
    )
    fingerprints = stage(
        simhash.compute_fingerprints(
            tokenized_df, ["doc_id", *ROW_KEY], num_shingles, hash_shingle
        )
    )
    components = connected_components(
        find_similar_fingerprints(fingerprints, max_distance)
    )
    return map_to_components(fingerprints, "fingerprint", components, into="component")
