"""SimHash fingerprints (Charikar, STOC 2002) as a Spark aggregate."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
)

BITS = 64

# Number of features pre-summed in packed one-byte counters before the aggregation.
_FEATURES_PER_BUNDLE = 4
_BYTE_LOW_BITS_MASK = 0x0101010101010101

# Each 64-bit sum packs the vote counts for two fingerprint bits, one per 32-bit half.
_HALF_LOW_BITS_MASK = (1 << 32) + 1


def compute_fingerprints(
    df: DataFrame,
    group_cols: Sequence[str],
    num_features: Column,
    get_feature: Callable[[Column], tuple[Column, Column]],
    rank_templates: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's SimHash ``fingerprint`` and its row count, ``copies``.

    Each row has ``num_features`` features, and ``get_feature`` returns the hash and weight at a
    given position. A bit is set if the hashes with that bit set account for over half the group's
    total weight, which must stay below 2**31. No single weight may exceed 31. Votes are aggregated
    map-side, so individual features are never shuffled.

    ``rank_templates`` are SQL expressions over a feature's ``{hash}`` and ``{weight}``. The minimum
    of the k-th expression is returned as ``least_<k>``. They are also evaluated on a few padding
    positions past the last feature, with weight 0.
    """
    bundle_starts = sequence(
        lit(0), greatest(num_features - 1, lit(0)), lit(_FEATURES_PER_BUNDLE)
    )
    slots = range(_FEATURES_PER_BUNDLE)
    lanes = range(BITS // 2)
    feature_cols = []
    for n in slots:
        position = col("_start") + n
        feature_hash, weight = get_feature(position)
        weight = coalesce(when(position < num_features, weight), lit(0)).cast("long")
        feature_cols += [feature_hash.alias(f"_hash_{n}"), weight.alias(f"_weight_{n}")]

    def build_sum_sql(template: str) -> str:
        return " + ".join(template.format(n=n) for n in slots)

    def build_min_agg(template: str) -> Column:
        terms = (
            template.format(hash=f"_hash_{n}", weight=f"_weight_{n}") for n in slots
        )
        return expr(f"min(least({', '.join(terms)}))")

    min_aggs = {
        f"least_{k}": build_min_agg(template)
        for k, template in enumerate(rank_templates)
    }
    bundles = df.withColumn("_start", explode(bundle_starts)).select(
        *group_cols, "_start", *feature_cols
    )
    partial_sums = bundles.selectExpr(
        "*",
        build_sum_sql("_weight_{n}") + " AS _weight",
        *(
            build_sum_sql(
                f"(_hash_{{n}} >> {k} & {_BYTE_LOW_BITS_MASK}) * _weight_{{n}}"
            )
            + f" AS _bytes_{k}"
            for k in range(8)
        ),
    )
    votes = partial_sums.groupBy(*group_cols).agg(
        *(
            expr(
                f"sum(_bytes_{k % 8} >> {k - k % 8} & {0xFF * _HALF_LOW_BITS_MASK}) AS _votes_{k}"
            )
            for k in lanes
        ),
        # Adding this bias to a vote count sets bit 30 if and only if the count is a majority.
        expr(
            f"({(1 << 30) - 1} - (sum(_weight) >> 1)) * {_HALF_LOW_BITS_MASK} AS _bias"
        ),
        expr("count_if(_start = 0) AS copies"),
        *(min_agg.alias(name) for name, min_agg in min_aggs.items()),
    )
    fingerprint_sql = " | ".join(
        f"(((_votes_{k} + _bias) >> 30 & {_HALF_LOW_BITS_MASK}) << {k})" for k in lanes
    )
    return votes.select(
        *group_cols, "copies", expr(fingerprint_sql).alias("fingerprint"), *min_aggs
    )


def split_bit_ranges(num_parts: int) -> list[range]:
    """Split a fingerprint's bit positions into ``num_parts`` ranges, as evenly as possible."""
    return [
        range(*bounds)
        for bounds in pairwise(
            BITS * part // num_parts for part in range(num_parts + 1)
        )
    ]


def extract_bits(fingerprint_col: str, bit_range: range) -> Column:
    """Extract a contiguous range of bits as an integer."""
    left_aligned = shiftleft(fingerprint_col, BITS - bit_range.stop)
    return shiftrightunsigned(left_aligned, BITS - len(bit_range))


def hamming_distance(left: str, right: str) -> Column:
    """Count the bits that differ between two fingerprints."""
    return bit_count(col(left).bitwiseXOR(col(right)))
