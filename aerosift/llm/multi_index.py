"""Maximum inner product search with an inverted multi-index (Babenko and Lempitsky, 2012).

Vectors are augmented with one extra coordinate so that they all have the same norm, which reduces
maximum inner product search to nearest neighbour search. The two halves of each augmented vector
are quantised separately, and each pair of centroids defines a *cell*. A query probes cells in order
of summed distance until it has enough candidates, which are then reranked by exact inner product.

Entries are laid out by cell in equally sized shards, so a large cell spans several shards. A query
is routed only to the shards that contain its cells. The number of candidates is calibrated, and
the resulting recall is validated against a brute-force search of the whole table.

Edge cases: rows with a null id are dropped, as are vectors that are null, zero, non-finite or of
a mismatched dimension. Rows are deduplicated by id, keeping the smallest vector in array order.
Score ties are broken by id. Other columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    count,
    desc,
    hypot,
    lit,
    row_number,
)

from aerosift.llm.frames import deterministic_sample, column, stage
from aerosift.llm.tasks import lengths_to_offsets, ship_package
from aerosift.llm.vectors import to_matrix, normalize_rows, filter_valid_vectors
from aerosift.operators.joins import lookup
from aerosift.sources.tables import create_small_table

# Limit per codebook. The cell size table, which every query needs, has at most this many squared.
MAX_CENTROIDS = 1024

_KMEANS_ITERATIONS = 12
_QUERY_BATCH_SIZE = 256
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Index configuration. ``training_rows`` and ``audit_queries`` limit what the driver collects.

    Each task reranks a shard of about ``shard_rows`` entries for about ``block_queries`` queries.
    """

    cell_rows: int = 32
    shard_rows: int = 8192
    block_queries: int = 16_384
    training_rows: int = 32_768
    audit_queries: int = 512
    min_recall: float = 0.93
    seed: int = 0


def find_nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int,
    settings: IndexSettings = IndexSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each row matching ``is_query``.

    A query never matches itself. If there are fewer than ``k`` other rows, all are returned.

    The output has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product in
    double precision. ``audited_recall`` is measured on queries held out from calibration. While it
    is below ``min_recall``, the search is retried with twice as many candidates.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = embeddings.sparkSession
    ship_package(spark)
    rows = embeddings.select(
        column(id_col).cast("long").alias("vec_id"),
        column(vector_col).alias("vector"),
        is_query.alias("is_query"),
    )
    entries = stage(
        filter_valid_vectors(rows.dropna(subset="vec_id"))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
    )
    queries = entries.filter("is_query").selectExpr("vec_id AS query_id", "vector")
    audit_sample = deterministic_sample(
        queries, "query_id", settings.audit_queries, settings.seed
    ).toArrow()
    if not len(audit_sample):
        schema = (
            "query_id long, rank int, vec_id long, score double, audited_recall double"
        )
        return create_small_table(spark, [], schema)

    index = MultiIndex.build(entries.drop("is_query"), settings)
    ground_truth = index.exact_search(audit_sample, k)
    is_calibration = pc.is_in(
        ground_truth["query_id"], audit_sample["query_id"].combine_chunks()[1::2]
    )
    target_recall = (1 + settings.min_recall) / 2
    min_candidates = max(
        index.length_for_recall(
            audit_sample, ground_truth.filter(is_calibration), target_recall
        ),
        k + 1,
    )
    held_out = ground_truth.filter(pc.invert(is_calibration)).select(
        ["query_id", "vec_id"]
    )
    expected = broadcast(spark.createDataFrame(held_out))
    while True:
        neighbours = stage(index.search(queries, k, min_candidates))
        num_missed = (
            len(held_out)
            - neighbours.join(expected, held_out.column_names, "left_semi").count()
        )
        recall = 1 - num_missed / max(len(held_out), 1)
        if recall >= settings.min_recall or min_candidates >= index.size:
            return neighbours.withColumn("audited_recall", lit(recall))
        min_candidates *= 2


@dataclass(frozen=True)
class Codebooks:
    """The centroids for each half of the vector space, and the maximum indexed vector norm."""

    halves: list[np.ndarray]
    radius: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, centroids: int, seed: int
    ) -> Codebooks:
        halves = np.array_split(_lift_to_unit_sphere(sample, radius), 2, axis=1)
        return cls([_kmeans(half, centroids, seed) for half in halves], radius)

    @property
    def cell_count(self) -> int:
        return len(self.halves[0]) * len(self.halves[1])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self._distances(_lift_to_unit_sphere(vectors, self.radius))
        return first.argmin(axis=1) * second.shape[1] + second.argmin(axis=1)

    def traversals(self, queries: np.ndarray) -> Iterator[Iterator[int]]:
        """Return an iterator per query over all cells, in ascending order of distance."""
        return map(
            multi_sequence,
            *self._distances(np.pad(normalize_rows(queries), ((0, 0), (0, 1)))),
        )

    def _distances(self, augmented: np.ndarray) -> Iterator[np.ndarray]:
        return map(
            _squared_distances, np.array_split(augmented, 2, axis=1), self.halves
        )


def multi_sequence(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """Yield cell ids ``i * len(second) + j`` in ascending order of ``first[i] + second[j]``.

    The heap holds only the next cell of each row reached so far, so a traversal that stops early
    never evaluates most cells.
    """
    rows = np.argsort(first, kind="stable")
    columns = np.argsort(second, kind="stable")
    row_dists = first[rows].tolist()
    col_dists = second[columns].tolist()
    rows = (rows * len(second)).tolist()
    columns = columns.tolist()
    heap = [(row_dists[0] + col_dists[0], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield rows[i] + columns[j]
        if j + 1 < len(col_dists):
            heapq.heappush(heap, (row_dists[i] + col_dists[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(row_dists):
            heapq.heappush(heap, (row_dists[i + 1] + col_dists[0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: ``entries`` with their cell ids, and the entry count per cell."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    settings: IndexSettings

    @classmethod
    def build(cls, entries: DataFrame, settings: IndexSettings) -> MultiIndex:
        """Index a non-empty, materialised DataFrame with unique ``vec_id`` and valid ``vector``."""
        norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
        num_entries, radius = entries.agg(count("*"), F.max(norm)).first()
        sample = deterministic_sample(
            entries, "vec_id", settings.training_rows, settings.seed
        ).toArrow()
        num_centroids = min(
            math.ceil(math.sqrt(num_entries / settings.cell_rows)), MAX_CENTROIDS
        )
        codebooks = Codebooks.fit(
            to_matrix(sample["vector"]), radius, num_centroids, settings.seed
        )

        @arrow_udf("long")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(codebooks.cells(to_matrix(vectors)))

        entries = stage(entries.withColumn("cell", assign_cell("vector")))
        cell_counts = entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(codebooks.cell_count, np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(entries, codebooks, sizes, settings)

    @property
    def size(self) -> int:
        return int(self.cell_sizes.sum())

    def search(self, queries: DataFrame, k: int, min_candidates: int) -> DataFrame:
        """Return each query's top ``k``, probing its nearest cells for ``min_candidates`` or more."""
        spark = queries.sparkSession
        shard_rows = math.ceil(
            self.size / math.ceil(self.size / self.settings.shard_rows)
        )
        cell_offsets = lengths_to_offsets(self.cell_sizes)
        layout = spark.sparkContext.broadcast((self.codebooks, cell_offsets))

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codebooks = layout.value[0]
            offsets = layout.value[1].tolist()
            for batch in batches:
                for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                    query_batch = batch.slice(start, _QUERY_BATCH_SIZE)
                    yield _build_probes(
                        query_batch, codebooks, offsets, shard_rows, min_candidates
                    )

        def rerank(probes: pa.Table, entries: pa.Table) -> pa.Table:
            return _rerank(probes, entries, k)

        probes = stage(
            queries.mapInArrow(
                route_queries, f"{queries.schema.toDDL()}, shard long, cells array<int>"
            )
        )
        block_counts = probes.groupBy("shard").agg(
            ceil(count("*") / self.settings.block_queries).alias("blocks")
        )
        salted_probes = lookup(probes, block_counts, ["shard"], "inner").selectExpr(
            "* EXCEPT (shard)",
            "shard AS asked",
            "pmod(xxhash64(query_id), blocks) AS block",
        )
        replicated_entries = lookup(
            self._in_shards(shard_rows), block_counts, ["shard"], "inner"
        ).selectExpr("* EXCEPT (blocks)", "explode(sequence(0, blocks - 1)) AS block")
        cogrouped = salted_probes.groupBy("asked", "block").cogroup(
            replicated_entries.groupBy("shard", "block")
        )
        return _rank_neighbours(cogrouped.applyInArrow(rerank, _NEIGHBOUR_SCHEMA), k)

    def exact_search(self, queries: pa.Table, k: int) -> pa.Table:
        """Find the exact neighbours and their cells for a bounded set of queries, in one scan."""
        query_arrays = queries["query_id"].to_numpy(), to_matrix(queries["vector"])

        def scan_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.sort_by("vec_id")
                entry_arrays = batch["vec_id"].to_numpy(), to_matrix(batch["vector"])
                top_k = _select_top_k(
                    query_arrays[1] @ entry_arrays[1].T, *query_arrays, *entry_arrays, k
                )
                positions = np.searchsorted(entry_arrays[0], top_k["vec_id"])
                yield top_k.append_column("cell", batch["cell"].take(positions))

        return _rank_neighbours(
            self.entries.mapInArrow(scan_entries, f"{_NEIGHBOUR_SCHEMA}, cell long"), k
        ).toArrow()

    def length_for_recall(
        self, queries: pa.Table, ground_truth: pa.Table, recall: float
    ) -> int:
        """Estimate the number of candidates per query needed to reach ``recall``."""
        true_cells = defaultdict(list)
        for query_id, cell in zip(
            ground_truth["query_id"].to_pylist(), ground_truth["cell"].to_pylist()
        ):
            true_cells[query_id].append(cell)
        sizes, depths = self.cell_sizes.tolist(), []
        traversals = self.codebooks.traversals(to_matrix(queries["vector"]))
        for query_id, cells in zip(queries["query_id"].to_pylist(), traversals):
            remaining_cells = set(true_cells[query_id])
            num_candidates = 0
            while remaining_cells:
                if (cell := next(cells)) in remaining_cells:
                    remaining_cells.remove(cell)
                    depths += [num_candidates + 1] * true_cells[query_id].count(cell)
                num_candidates += sizes[cell]
        return int(np.quantile(depths or [self.size], recall, method="higher"))

    def _in_shards(self, shard_rows: int) -> DataFrame:
        """Assign each entry a ``shard`` by hashing its id into its cell's offset range."""
        sizes = self.cell_sizes
        layout = {
            "cell": np.arange(len(sizes)),
            "start": lengths_to_offsets(sizes)[:-1],
            "size": sizes,
        }
        cells = broadcast(self.entries.sparkSession.createDataFrame(pa.table(layout)))
        shard_expr = f"(start + pmod(xxhash64(vec_id), size)) DIV {shard_rows} AS shard"
        return self.entries.join(cells, "cell").selectExpr(
            "vec_id", "vector", "cell", shard_expr
        )


def _build_probes(
    queries: pa.RecordBatch,
    codebooks: Codebooks,
    cell_offsets: list[int],
    shard_rows: int,
    min_candidates: int,
) -> pa.RecordBatch:
    """Return one row per query and probed shard, listing the cells to search in that shard."""
    query_indices, shards, cell_lists = [], [], []
    for query_index, cells in enumerate(
        codebooks.traversals(to_matrix(queries["vector"]))
    ):
        cells_by_shard = defaultdict(list)
        num_candidates = 0
        for cell in cells:
            start = cell_offsets[cell]
            stop = cell_offsets[cell + 1]
            if start < stop:
                for shard in range(start // shard_rows, (stop - 1) // shard_rows + 1):
                    cells_by_shard[shard].append(cell)
                if (num_candidates := num_candidates + stop - start) >= min_candidates:
                    break
        query_indices += [query_index] * len(cells_by_shard)
        shards += cells_by_shard
        cell_lists += cells_by_shard.values()
    probes = queries.take(query_indices).append_column(
        "shard", pa.array(shards, pa.int64())
    )
    return probes.append_column("cells", pa.array(cell_lists, pa.list_(pa.int32())))


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Score each query against the entries in its probed cells and keep its top ``k``."""
    results = []
    if len(probes) and len(entries):
        entries = entries.sort_by("vec_id")
        entry_arrays = entries["vec_id"].to_numpy(), to_matrix(entries["vector"])
        entries_by_cell = dict(_positions_by_value(entries["cell"].to_numpy()))
        for batch in probes.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
            query_arrays = batch["query_id"].to_numpy(), to_matrix(batch["vector"])
            query_indices = np.repeat(
                np.arange(len(batch)), pc.list_value_length(batch["cells"])
            )
            scores = np.full((len(batch), len(entries)), -np.inf)
            for cell, positions in _positions_by_value(
                batch["cells"].flatten().to_numpy()
            ):
                if cell in entries_by_cell:
                    rows = query_indices[positions]
                    columns = entries_by_cell[cell]
                    scores[rows[:, None], columns] = (
                        query_arrays[1][rows] @ entry_arrays[1][columns].T
                    )
            results.append(_select_top_k(scores, *query_arrays, *entry_arrays, k))
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_batches(results, schema)


def _select_top_k(
    scores: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    vec_ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Select the top ``k`` entries per query, excluding self-matches.

    ``vec_ids`` must be sorted in ascending order. A score of ``-inf`` marks an unprobed entry.

    Rounding error in a matrix product varies by position, so all candidates near or above the k-th
    score are rescored with a fixed order of operations. This makes identical vectors tie exactly.
    """
    scores[query_ids[:, None] == vec_ids] = -np.inf
    kth_index = max(len(vec_ids) - k, 0)
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    cutoffs = np.partition(scores, kth_index, axis=1)[:, kth_index] - tolerance
    top_ids, top_scores = [], []
    for query, row, cutoff in zip(
        queries, scores, np.maximum(cutoffs, np.finfo(float).min)
    ):
        candidates = np.flatnonzero(row >= cutoff)
        products = (vectors[candidates] * query).sum(axis=1)
        order = np.argsort(-products, kind="stable")[:k]
        top_ids.append(vec_ids[candidates[order]])
        top_scores.append(products[order])
    return pa.record_batch(
        {
            "query_id": np.repeat(query_ids, [len(ids) for ids in top_ids]),
            "vec_id": np.concatenate(top_ids),
            "score": np.concatenate(top_scores),
        }
    )


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), *candidates.columns[1:]
    ).filter(f"rank <= {k}")


def _positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    unique_values, group_starts = np.unique(values[order], return_index=True)
    return zip(unique_values.tolist(), np.split(order, group_starts[1:]))


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _kmeans(points: np.ndarray, num_clusters: int, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(seed).permutation(np.unique(points, axis=0))[
        :num_clusters
    ]
    chunks = np.array_split(points, -(-len(points) // 4096))
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [_squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        for cluster, members in _positions_by_value(assignments):
            centroids[cluster] = points[members].mean(axis=0)
    return centroids
