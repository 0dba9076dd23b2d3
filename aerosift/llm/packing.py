"""Pack documents into fixed-length sequences and report optimality bounds for the packing.

Only documents longer than a sequence are split. The pieces are hashed into partitions of bounded
size, and each partition is packed with best-fit decreasing. Dual feasible functions (Fekete and
Schepers, 2001) then give a lower bound on the number of sequences the partition needs. A partition
that meets this bound is final. The others keep their full sequences and merge their remaining
pieces with those of adjacent partitions, to be repacked and checked again. Packing uses only the
lengths; the token ids are materialised once and joined to their placements at the end.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from aerosift.llm.frames import column, stage, text_or_empty
from aerosift.llm.tasks import ship_package, split_batches, span_indices, to_binary
from aerosift.llm.tokenizing import DocumentTokenizer
from aerosift.operators.joins import union_all

# Number of partitions whose leftover pieces are merged in each exchange (repacking round).
PARTITIONS_PER_POOL = 4

# Maximum number of steps in the staircase functions used for the lower bound.
MAX_STEPS = 12

_PLACEMENT_SCHEMA = "item long, length long, sequence_id long, offset long, partition long, loose boolean"


class PackingResult(NamedTuple):
    """Piece placements and their per-partition optimality certificates.

    ``certificates`` has one row per final partition: the ``exchange`` that formed it (0 for the
    initial pass), its id, its count of ``sequences`` and its ``lower_bound``. If the last two are
    equal, the packing of that partition is optimal.
    """

    pieces: DataFrame
    certificates: DataFrame


def pack_documents(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = 2048,
    *,
    partition_pieces: int = 20_000,
    exchanges: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> PackingResult:
    """Tokenise texts without truncation and pack them in sequences of at most ``capacity`` tokens.

    Each piece has ``doc_id``, a 0-based ``piece`` index, its ``start`` in the document, ``length``,
    ``ids`` as bytes of the tokenizer's ``dtype``, ``sequence_id``, and ``offset`` in the sequence.

    Edge cases: a null or empty text yields only the end token. Duplicate rows and ids, including
    null ids, are each packed in full. Other columns are ignored. An empty table gives no pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            token_ids, doc_offsets = tokenizer.encode(batch["text"])
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = span_indices(np.zeros_like(piece_counts), piece_counts)
            piece_offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary(token_ids, piece_offsets),
                }
            )

    texts = documents.select(
        column(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    pieces = texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )
    pieces = stage(pieces.withColumn("item", monotonically_increasing_id()))
    placements, certificates = pack_lengths(
        pieces, capacity, partition_pieces, exchanges
    )
    return PackingResult(
        pieces.join(placements.drop("length"), "item").drop("item"), certificates
    )


def pack_lengths(
    items: DataFrame, capacity: int, partition_pieces: int, exchanges: int
) -> PackingResult:
    """Assign a ``sequence_id`` and an ``offset`` to each item.

    ``items`` must be materialised and have a unique ``item`` and a ``length``. A task holds about
    ``partition_pieces`` lengths, and at most ``PARTITIONS_PER_POOL ** n`` times as many after n
    exchanges. Each sequence takes the id of its first item.
    """
    ship_package(items.sparkSession)
    num_partitions = max(-(-items.count() // partition_pieces), 1)
    pending = items.selectExpr(
        "item",
        "length",
        "item AS sequence_id",
        "0L AS offset",
        f"pmod(xxhash64(item), {num_partitions}) AS partition",
    )
    final_dfs = []
    for exchange in range(exchanges + 1):
        is_last = (
            exchange == exchanges or num_partitions <= PARTITIONS_PER_POOL**exchange
        )
        packed = stage(_repack_partitions(pending, capacity, release=not is_last))
        final_dfs.append(
            packed.filter("NOT loose").withColumn("exchange", lit(exchange))
        )
        merged_partition = expr(f"partition DIV {PARTITIONS_PER_POOL}")
        pending = packed.filter("loose").withColumn("partition", merged_partition)
        if is_last or pending.isEmpty():
            break
    placements = union_all(final_dfs)
    certificates = placements.groupBy("exchange", "partition").agg(
        count_if(col("offset") == 0).alias("sequences"),
        F.max("lower_bound").alias("lower_bound"),
    )
    return PackingResult(
        placements.select("item", "length", "sequence_id", "offset"), certificates
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and its offset in the bin."""
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    free_spaces: list[int] = []
    bins_by_free_space = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit = bisect_left(free_spaces, length)
        if best_fit == len(free_spaces):
            free_space, bin_id = capacity, item
        else:
            free_space = free_spaces[best_fit]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit]
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if remaining := free_space - length:
            if not bins_by_free_space[remaining]:
                insort(free_spaces, remaining)
            bins_by_free_space[remaining].append(bin_id)
    return bin_ids, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual feasible function transforms lengths so that any set that fitted in a bin still fits, so
    the transformed total bounds the bin count. Each function used here first drops lengths below a
    cutoff and rounds up to a full bin those that leave less free space than the cutoff, then
    applies a staircase function.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    cutoffs = np.arange(1, (capacity + 1) // 2 + 1)
    large_counts = len(lengths) - np.cumsum(counts)[capacity - cutoffs]
    step_functions = [(sizes, capacity)]
    for steps in range(1, MAX_STEPS + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        step_functions.append(
            (np.where(remainder, quotient * capacity, sizes * steps), capacity * steps)
        )
    bound = 0
    for values, scaled_capacity in step_functions:
        totals = np.cumsum(values * counts)
        medium_totals = totals[capacity - cutoffs] - totals[cutoffs - 1]
        bound = max(
            bound, int((large_counts - (-medium_totals // scaled_capacity)).max())
        )
    return bound


def _repack_partitions(pending: DataFrame, capacity: int, release: bool) -> DataFrame:
    def repack(partition: pa.Table) -> pa.Table:
        return _repack_partition(partition, capacity, release)

    return pending.groupBy("partition").applyInArrow(
        repack, f"{_PLACEMENT_SCHEMA}, lower_bound long"
    )


def _repack_partition(partition: pa.Table, capacity: int, release: bool) -> pa.Table:
    """Repack a partition, keeping the existing placements if they use fewer sequences."""
    partition = partition.sort_by("item")
    items, lengths, sequence_ids, offsets = (
        partition[name].to_numpy()
        for name in ("item", "length", "sequence_id", "offset")
    )
    first_item_indices, new_offsets = best_fit_decreasing(lengths, capacity)
    if (new_offsets == 0).sum() <= (offsets == 0).sum():
        sequence_ids = items[first_item_indices]
        offsets = new_offsets
    bins = np.unique(sequence_ids, return_inverse=True)[1]
    is_full = np.bincount(bins, lengths) == capacity
    bound = lower_bound(lengths, capacity)
    needs_repack = np.zeros(len(items), bool)
    if release and len(is_full) > bound:
        needs_repack = ~is_full[bins]
        bound = int(is_full.sum())
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "partition": partition["partition"],
            "loose": needs_repack,
            "lower_bound": np.full(len(items), bound),
        }
    )
