"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, min_by, xxhash64

from aerosift.operators.joins import lookup
from aerosift.sources.scratch import materialize_lookup, materialize

# Number of Arrow batches a task processes at a time: a million edges at the default batch size.
BATCHES_AT_ONCE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, given undirected edges ``(a, b)``.

    The label is one of the component's nodes. Each iteration merges every node into the
    lowest-hash node reachable from it within any task, which considers at least its direct
    neighbours. This shrinks any graph by a constant factor, so a chain of n nodes takes O(log n)
    progressively cheaper iterations. The edges of a high-degree node are spread over many tasks.
    """
    remaining_edges = _drop_self_loops(edges)
    mappings = []
    while not remaining_edges.isEmpty():
        mapping_df = materialize_lookup(
            _choose_representatives(remaining_edges, seed=len(mappings))
        )
        mappings.append(mapping_df)
        remaining_edges = _drop_self_loops(
            _relabel_nodes(
                _relabel_nodes(remaining_edges, "a", mapping_df), "b", mapping_df
            )
        )
    labels_df = (
        mappings.pop() if mappings else remaining_edges.toDF("node", "component")
    )
    for mapping_df in reversed(mappings):
        labels_df = _relabel_nodes(mapping_df, "component", labels_df)
    return materialize(labels_df)


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("a != b"))


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_AT_ONCE)):
            endpoints = pa.concat_arrays(
                [batch[endpoint] for endpoint in "ab" for batch in chunk]
            )
            hashes = np.concatenate(
                [batch[f"hash_{endpoint}"] for endpoint in "ab" for batch in chunk]
            )
            hash_order = np.argsort(hashes)
            nodes = endpoints.take(hash_order).dictionary_encode()
            a, b = nodes.indices.to_numpy()[np.argsort(hash_order)].reshape(2, -1)
            parent = np.arange(len(nodes.dictionary))
            while (parent[a] != parent[b]).any():
                np.minimum.at(
                    parent,
                    np.maximum(parent[a], parent[b]),
                    np.minimum(parent[a], parent[b]),
                )
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            yield pa.record_batch(
                {"a": nodes.dictionary, "b": nodes.dictionary.take(parent)}
            )

    hashed_edges = edges.withColumns(
        {f"hash_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    keyed_edges = hashed_edges.withColumn("centre", least("hash_a", "hash_b"))
    local_roots_df = keyed_edges.hint("rebalance", "centre").mapInArrow(
        find_local_roots, edges.schema
    )
    return local_roots_df.groupBy(col("a").alias("node")).agg(
        min_by("b", xxhash64(lit(seed), "b")).alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    joined_df = lookup(df, mapping_df.toDF(column, "_merged"), [column])
    return joined_df.withColumn(column, coalesce("_merged", column)).drop("_merged")
