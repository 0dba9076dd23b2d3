"""Joins with a low match rate, using a Bloom filter to avoid shuffling unmatched rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from aerosift.functions.literals import quoted
from aerosift.operators.joins import lookup, union_all
from aerosift.sources.scratch import materialize, materialize_and_check_size

# Each key sets three bits of one 64-bit word. At this load, the false positive rate is about 1%.
KEYS_PER_WORD = 4

# The filter is broadcast, so its size is capped. More keys only raise the false positive rate.
MAX_WORDS = 1 << 19


class SparseLookupTable:
    """A materialized lookup ``table`` that matches few input rows, such as duplicated ids.

    A small table is broadcast. For a larger one, only a Bloom filter of its keys is broadcast, and
    rows it rules out bypass the shuffle. The rest are joined exactly, so the result is the same as
    ``lookup``. The input may be evaluated twice and must be deterministic.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        materialized_df, is_small = materialize_and_check_size(table)
        self.table = broadcast(materialized_df) if is_small else materialized_df
        self.keys = keys
        self._bitmap = None
        if not is_small:
            num_words = min(materialized_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)
            hash_expr = f"xxhash64({', '.join(map(quoted, keys))})"
            bit_masks = (
                f"shiftleft(1L, int({hash_expr} >> {shift} & 63))"
                for shift in (0, 6, 12)
            )
            self._word = expr(f"({hash_expr} >>> 18) % {num_words}")
            self._bits = expr("|".join(bit_masks))
            bitmap_df = (
                materialized_df.groupBy(self._word)
                .agg(bit_or(self._bits))
                .toDF("_word", "_bits")
            )
            self._bitmap = broadcast(materialize(bitmap_df))

    def add_to(
        self,
        df: DataFrame,
        details_df: DataFrame | None = None,
        *,
        match_nulls: bool = False,
    ) -> DataFrame:
        """Left join ``df`` to the lookup table, or to ``details_df`` if provided.

        The keys in ``details_df`` must be a subset of the lookup table's keys.
        """
        return self._join(
            df, self.table if details_df is None else details_df, "left", match_nulls
        )

    def matching(self, df: DataFrame, *, match_nulls: bool = False) -> DataFrame:
        """Return the rows whose key exists in the lookup table."""
        return lookup(
            self.candidates(df), self.table, self.keys, "semi", match_nulls=match_nulls
        )

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the lookup table."""
        return self._join(df, self.table, "anti", match_nulls=False)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose key exists in the lookup table."""
        return self._split(df)[0]

    def split(self, df: DataFrame) -> list[DataFrame]:
        """Split ``df`` into a superset of the null-safe key matches and all remaining rows."""
        if len(splits := self._split(df)) == 2:
            return splits
        join_types = ("semi", "anti")
        return [
            lookup(df, self.table, self.keys, how, match_nulls=True)
            for how in join_types
        ]

    def _join(
        self, df: DataFrame, table: DataFrame, how: str, match_nulls: bool
    ) -> DataFrame:
        candidates_df, *unmatched_dfs = self._split(df)
        return union_all(
            [
                lookup(candidates_df, table, self.keys, how, match_nulls=match_nulls),
                *unmatched_dfs,
            ]
        )

    def _split(self, df: DataFrame) -> list[DataFrame]:
        """Return candidates and definite non-matches, or ``[df]`` if no Bloom filter applies."""
        if self._bitmap is None or not self._hashes_alike(df):
            return [df]
        joined_df = df.join(self._bitmap, self._word == col("_word"), "left")
        may_match = col("_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        return [
            joined_df.filter(condition).drop("_word", "_bits")
            for condition in (may_match, ~may_match)
        ]

    def _hashes_alike(self, df: DataFrame) -> bool:
        """Check that equal keys are guaranteed to have equal hashes on both sides.

        Keys of different types, or with a collation, can compare equal but hash differently.
        """
        table_dtypes, input_dtypes = (
            side.select(*map(quoted, self.keys)).dtypes for side in (self.table, df)
        )
        return table_dtypes == input_dtypes and all(
            dtype in ("string", "int", "bigint") for _, dtype in table_dtypes
        )
