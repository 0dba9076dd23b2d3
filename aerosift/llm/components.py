"""Connected components using only DataFrame operations, for jobs that must avoid Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from aerosift.llm.frames import stage
from aerosift.operators.joins import lookup

# The graph shrinks quickly, so coalesce to avoid thousands of empty tasks in later iterations.
EDGES_PER_TASK = 50_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each linked ``node`` in the undirected edges ``(a, b)`` with its ``component``.

    A component is identified by one of its nodes. Each iteration contracts every node into the
    neighbour with the smallest hash, until no edges remain. Reseeding the hash shrinks any graph
    by a constant factor, so chains take a logarithmic number of iterations. Each seed is used for
    two iterations, which is what it takes to collapse a star of any size.
    """
    remaining_edges = stage(edges.filter("a != b").select("a", "b"))
    contractions: list[DataFrame] = []
    while edge_count := remaining_edges.count():
        seed = lit(len(contractions) // 2)
        num_partitions = -(-edge_count // EDGES_PER_TASK)
        a_if_smaller = when(xxhash64(seed, "a") < xxhash64(seed, "b"), col("a"))
        candidates = remaining_edges.select(
            explode(array("a", "b")).alias("node"),
            coalesce(a_if_smaller, "b").alias("offer"),
        )
        representative = min_by("offer", xxhash64(seed, "offer")).alias("component")
        contractions.append(
            stage(
                candidates.groupBy("node").agg(representative).coalesce(num_partitions)
            )
        )
        contracted_edges = map_to_components(
            map_to_components(remaining_edges, "a", contractions[-1]),
            "b",
            contractions[-1],
        ).filter("a != b")
        canonical_edges = contracted_edges.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        remaining_edges = stage(canonical_edges.distinct().coalesce(num_partitions))
    if len(contractions) < 2:
        return (
            contractions[0]
            if contractions
            else remaining_edges.toDF("node", "component")
        )
    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = map_to_components(contraction, "component", labels)
    return stage(labels)


def map_to_components(
    df: DataFrame, node_col: str, labels: DataFrame, into: str | None = None
) -> DataFrame:
    """Replace the node ids in ``node_col`` with component ids, or write them to ``into`` if given.

    A node without a label is its own component.
    """
    labelled = lookup(df, labels.toDF(node_col, "_label"), [node_col])
    return labelled.withColumn(into or node_col, coalesce("_label", node_col)).drop(
        "_label"
    )
