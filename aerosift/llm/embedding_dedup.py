"""Find near-duplicate embeddings using one HNSW graph per shard.

1. Identical vectors are deduplicated, then hash-partitioned into shards of bounded size.
2. One task per shard builds its graph. Edges that meet the similarity threshold form shard-local
   connected components, called *islands*.
3. One task per shard pair queries each graph with the other shard's vectors. It first audits
   recall against brute force, increasing the beam width until the audit passes.
4. Each hit makes two whole islands a candidate pair, whose cosine similarities are verified in
   double precision. A large cluster of near-duplicates is therefore counted in full, even if it
   exceeds the beam width. Tasks return counts and one edge per island pair, never all the pairs
   in a cluster.
5. Spark computes connected components from the edges.

Every vector is queried against every shard, so the cost grows with vectors times shards. Use
shards as large as executor memory allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    xxhash64,
)

from aerosift.llm.components import connected_components, map_to_components
from aerosift.llm.frames import column, stage
from aerosift.llm.hnsw import NO_NODE, Graph
from aerosift.llm.tasks import distinct, lengths_to_offsets, ship_package
from aerosift.llm.vectors import to_matrix, normalize_rows, filter_valid_vectors
from aerosift.operators.joins import lookup

MIN_SHARDS = 4

# Maximum number of similarities or beam entries that a task holds in memory at once.
_BLOCK_CELLS = 1 << 21

# Graph search uses single precision, so accept candidates just below the threshold.
_ROUNDING_TOLERANCE = 1e-4

_DIGEST_COLUMNS = ["digest_0", "digest_1"]


@dataclass(frozen=True)
class GraphSearchSettings:
    """Settings for building the graphs and auditing their recall.

    An audit samples ``audit_queries`` real vectors and generates as many synthetic queries whose
    similarity to a node is exactly the threshold. These are the hardest matches to find, and keep
    the audit meaningful when duplicates are rare. Both query sets must reach ``min_recall``. Each
    link is then searched for from both endpoints, so the final recall is higher still.
    """

    shard_rows: int = 32_768
    degree: int = 16
    build_beam: int = 32
    first_beam: int = 12
    min_recall: float = 0.97
    audit_queries: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.degree < 2
            or min(self.shard_rows, self.first_beam, self.audit_queries) < 1
        ):
            raise ValueError("degree must be 2 or more, and the other sizes positive")


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: GraphSearchSettings = GraphSearchSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if the search finds their cosine similarity to be at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and that id is marked ``kept``.
    ``audited_recall`` and ``beam`` are the job's lowest passing recall and largest beam width.

    Edge cases: vectors that are null, zero, non-finite or of an unexpected dimension have no
    links. Duplicate rows link to each other and get the same result. Rows that share only an id
    are evaluated separately. A null id is never kept. Other columns are dropped. Empty input
    returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ship_package(embeddings.sparkSession)
    df = embeddings.select(
        column(id_col).alias("vec_id"), column(vector_col).alias("vector")
    )
    # Hashing skips null elements, so include the size to keep such vectors from matching others.
    df = df.withColumns(
        {d: xxhash64(lit(d), size("vector"), "vector") for d in _DIGEST_COLUMNS}
    )
    nodes = stage(
        filter_valid_vectors(df)
        .groupBy(*_DIGEST_COLUMNS, "vector")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    search_results = stage(_search_all_shards(nodes, threshold, settings))
    recall, beam = search_results.agg(F.min("recall"), F.max("beam")).first()

    link_counts = search_results.groupBy("node").agg(F.sum("links").alias("links"))
    labels = connected_components(
        search_results.selectExpr("node AS a", "partner AS b")
    )
    labelled = stage(
        map_to_components(
            lookup(nodes.drop("vector"), link_counts, ["node"]), "node", labels
        )
    )
    component_ids = labelled.groupBy("node").agg(
        F.min("first_id").alias("component_id")
    )
    annotated = lookup(df, lookup(labelled, component_ids, ["node"]), _DIGEST_COLUMNS)
    component_id = coalesce("component_id", "vec_id")
    return annotated.select(
        "vec_id",
        expr("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
        lit(beam).cast("int").alias("beam"),
    )


def _search_all_shards(
    nodes: DataFrame, threshold: float, settings: GraphSearchSettings
) -> DataFrame:
    """Build a graph per shard and search every shard pair.

    Each output row holds a node's ``links`` count, an edge to a ``partner``, or audit metrics.
    """
    num_shards = max(-(-nodes.count() // settings.shard_rows), MIN_SHARDS)

    def build_graph(shard: pa.Table) -> pa.Table:
        return _GraphShard.build(shard.sort_by("digest_1"), threshold, settings)

    def search_shard_pair(pair: pa.Table) -> pa.Table:
        tables = (
            pair.filter(pc.equal(pair["shard"], s)) for s in np.unique(pair["shard"])
        )
        return _find_shard_edges(
            [_GraphShard(table.sort_by("digest_1")) for table in tables],
            threshold,
            settings,
        )

    sharded = nodes.selectExpr(
        f"int(pmod(digest_0, {num_shards})) AS shard",
        "digest_1",
        "node",
        "copies",
        "vector",
    )
    schema = f"{sharded.schema.toDDL()}, neighbours array<int>, island long"
    by_shard = sharded.repartitionById(num_shards, "shard").groupBy("shard")
    graphs = stage(by_shard.applyInArrow(build_graph, schema))
    high_shard = greatest("shard", "other")
    low_shard = least("shard", "other")
    return (
        graphs.withColumn("other", explode(sequence(lit(0), lit(num_shards - 1))))
        .withColumn("pair", shiftright(high_shard * (high_shard + 1), 1) + low_shard)
        .repartitionById(num_shards * (num_shards + 1) // 2, "pair")
        .groupBy("pair")
        .applyInArrow(
            search_shard_pair,
            "node long, links long, partner long, recall double, beam long",
        )
    )


class _GraphShard:
    """A shard's graph, deserialised inside a task. Nodes are indexed by row position."""

    def __init__(self, table: pa.Table) -> None:
        self.nodes, self.copies, self.islands = (
            table[name].to_numpy() for name in ("node", "copies", "island")
        )
        self.vectors = normalize_rows(to_matrix(table["vector"]))
        lengths = pc.list_value_length(table["neighbours"]).to_numpy()
        adjacency = (
            pc.list_flatten(table["neighbours"]).to_numpy().reshape(-1, lengths.min())
        )
        layer_counts = lengths // lengths.min()
        offsets = lengths_to_offsets(layer_counts)[:-1]
        layers = [
            adjacency[offsets[layer_counts > layer] + layer]
            for layer in range(layer_counts[0])
        ]
        self.graph = Graph(self.vectors.astype(np.float32), layers)

    @staticmethod
    def build(
        shard: pa.Table, threshold: float, settings: GraphSearchSettings
    ) -> pa.Table:
        """Append each node's ``neighbours``, concatenated by layer, and its ``island`` root."""
        vectors = normalize_rows(to_matrix(shard["vector"]))
        layers = Graph.build(vectors, settings.degree, settings.build_beam).layers
        node_indices = np.concatenate([np.arange(len(layer)) for layer in layers])
        neighbours = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(node_indices)) * 2 * settings.degree,
            np.vstack(layers)[np.argsort(node_indices, kind="stable")].ravel(),
        )
        is_similar = [
            np.einsum("ij,ij->i", vectors, vectors[targets]) >= threshold
            for targets in layers[0].T
        ]
        src, slots = np.nonzero(np.column_stack(is_similar) & (layers[0] != NO_NODE))
        dst = layers[0][src, slots]
        islands = np.arange(len(vectors))
        while (islands[src] != islands[dst]).any():
            roots = islands[src], islands[dst]
            np.minimum.at(islands, np.maximum(*roots), np.minimum(*roots))
            while (islands != islands[islands]).any():
                islands = islands[islands]
        return shard.append_column("neighbours", neighbours).append_column(
            "island", [islands]
        )

    @cached_property
    def _by_island(self) -> tuple[np.ndarray, np.ndarray]:
        return np.argsort(self.islands, kind="stable"), lengths_to_offsets(
            np.bincount(self.islands)
        )

    def members(self, island: int) -> np.ndarray:
        order, offsets = self._by_island
        return order[offsets[island] : offsets[island + 1]]

    def hits(self, queries: np.ndarray, threshold: float, beam: int) -> np.ndarray:
        """Return the matching query-island pairs, packed as ``query << 32 | island``.

        A beam at least as wide as the shard falls back to brute force, which passes any audit.
        """
        batch_hits = []
        batch_size = max(_BLOCK_CELLS // beam, 1)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            if beam < len(self.nodes):
                nodes, similarities = self.graph.search(batch, beam)
                query_indices, ranks = np.nonzero(
                    similarities >= threshold - _ROUNDING_TOLERANCE
                )
                matched_nodes = nodes[query_indices, ranks]
            else:
                query_indices, matched_nodes = np.nonzero(
                    batch @ self.vectors.T >= threshold - _ROUNDING_TOLERANCE
                )
            batch_hits.append(
                distinct(query_indices + start << 32 | self.islands[matched_nodes])
            )
        return np.concatenate(batch_hits)

    def audited_beam(
        self, queries: np.ndarray, threshold: float, settings: GraphSearchSettings
    ) -> tuple[int, float]:
        """Return the first beam width to pass on sampled and synthetic queries, and its recall."""
        rng = np.random.default_rng(settings.seed)
        sampled = queries[rng.permutation(len(queries))[: settings.audit_queries]]
        anchors = self.vectors[
            rng.integers(len(self.nodes), size=settings.audit_queries)
        ]
        orthogonal = rng.standard_normal(anchors.shape)
        orthogonal -= anchors * np.einsum("ij,ij->i", orthogonal, anchors)[:, None]
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), _ROUNDING_TOLERANCE
        )
        cosine = min(threshold + 1e-9, 1)
        synthetic = anchors * cosine + orthogonal * np.sqrt(1 - cosine**2)
        audits = [
            (query_set, *self._true_hits(query_set, threshold))
            for query_set in (sampled, synthetic)
        ]

        beam = settings.first_beam
        while True:
            recall = 1 - max(
                weights[
                    ~np.isin(ground_truth, self.hits(query_set, threshold, beam))
                ].sum()
                for query_set, ground_truth, weights in audits
            )
            if recall >= settings.min_recall or beam >= len(self.nodes):
                return beam, recall
            beam += -(-beam // 2)

    def _true_hits(
        self, queries: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return brute-force hits and their recall weights, weighting matched queries equally."""
        query_indices, matched_nodes = np.nonzero(queries @ self.vectors.T >= threshold)
        ground_truth, link_counts = np.unique(
            query_indices << 32 | self.islands[matched_nodes], return_counts=True
        )
        links_per_query = np.bincount(query_indices)
        return ground_truth, link_counts / links_per_query[ground_truth >> 32] / max(
            np.count_nonzero(links_per_query), 1
        )


def _find_shard_edges(
    shards: list[_GraphShard], threshold: float, settings: GraphSearchSettings
) -> pa.Table:
    """Find the links between two shards, or within a single shard."""
    left, right = shards[0], shards[-1]
    candidates, audits = [], []
    for query_shard, index_shard in zip(shards, reversed(shards)):
        beam, recall = index_shard.audited_beam(
            query_shard.vectors, threshold, settings
        )
        audits.append({"recall": float(recall), "beam": beam})
        hits = index_shard.hits(query_shard.vectors, threshold, beam)
        endpoints = query_shard.islands[hits >> 32], hits & 0xFFFFFFFF
        if left is right:
            endpoints = np.minimum(*endpoints), np.maximum(*endpoints)
            candidates.append(left.islands << 32 | left.islands)
        candidates.append(
            endpoints[0] << 32 | endpoints[1]
            if query_shard is left
            else endpoints[1] << 32 | endpoints[0]
        )
    pairs = distinct(np.concatenate(candidates))
    left_islands = pairs >> 32
    right_islands = pairs & 0xFFFFFFFF
    if left is right:
        has_pairs = (left_islands != right_islands) | (
            np.bincount(left.islands)[left_islands] > 1
        )
        left_islands = left_islands[has_pairs]
        right_islands = right_islands[has_pairs]

    link_counts = [np.zeros(len(shard.nodes), np.int64) for shard in shards]
    is_linked = np.zeros(len(left_islands), bool)
    for pair_index, (left_island, right_island) in enumerate(
        zip(left_islands.tolist(), right_islands.tolist())
    ):
        for left_nodes, right_nodes, link_mask in _verify_candidate_pairs(
            left, left_island, right, right_island, threshold
        ):
            link_counts[0][left_nodes] += link_mask @ right.copies[right_nodes]
            link_counts[-1][right_nodes] += left.copies[left_nodes] @ link_mask
            is_linked[pair_index] |= link_mask.any()

    results = [
        pa.table({"node": shard.nodes[counts > 0], "links": counts[counts > 0]})
        for shard, counts in zip(shards, link_counts)
    ]
    edges = [
        (left.nodes[left_islands[is_linked]], right.nodes[right_islands[is_linked]])
    ]
    if left is right:
        non_roots = np.flatnonzero(left.islands != np.arange(len(left.nodes)))
        edges.append((left.nodes[non_roots], left.nodes[left.islands[non_roots]]))
    results += [pa.table({"node": src, "partner": dst}) for src, dst in edges]
    return pa.concat_tables(
        [*results, pa.Table.from_pylist(audits)], promote_options="default"
    )


def _verify_candidate_pairs(
    left: _GraphShard,
    left_island: int,
    right: _GraphShard,
    right_island: int,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield two islands' node indices and link masks in batches, counting each pair once."""
    left_nodes = left.members(left_island)
    right_nodes = right.members(right_island)
    batch_size = max(_BLOCK_CELLS // len(right_nodes), 1)
    for start in range(0, len(left_nodes), batch_size):
        batch = left_nodes[start : start + batch_size]
        link_mask = left.vectors[batch] @ right.vectors[right_nodes].T >= threshold
        if left is right and left_island == right_island:
            link_mask &= batch[:, None] < right_nodes
        yield batch, right_nodes, link_mask
