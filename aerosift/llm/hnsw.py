"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard.

The nodes are unit vectors in random order, so each upper layer can simply be a prefix of the one
below. Queries traverse the graph in lockstep and nodes are inserted in batches, so NumPy can
vectorise each step across a whole batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from aerosift.llm.tasks import span_indices

NO_NODE = -1

_INSERT_BATCH_SIZE = 512
_SEARCH_BATCH_SIZE = 256
_DESCENT_BEAM_WIDTH = 2

# A beam entry packs a distance, a node and an "expanded" bit into a single sortable integer.
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass
class Graph:
    """An HNSW index. ``layers`` holds adjacency lists, bottom layer first, with a row per node."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Graph:
        """Build a graph with ``degree`` links per new node and at most ``2 * degree`` per node."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > 1:
            layer_sizes.append(-(-layer_sizes[-1] // degree))
        graph = cls(
            vectors.astype(np.float32), [np.full((1, 2 * degree), NO_NODE, np.int32)]
        )
        for size in reversed(layer_sizes[:-1]):
            num_inserted = len(graph.layers[0])
            adjacency = np.pad(
                graph.layers[0],
                ((0, size - num_inserted), (0, 0)),
                constant_values=NO_NODE,
            )
            graph.layers.insert(0, adjacency)
            while num_inserted < size:
                new_nodes = np.arange(
                    num_inserted,
                    min(num_inserted + min(num_inserted, _INSERT_BATCH_SIZE), size),
                )
                graph._insert(new_nodes, degree, beam)
                num_inserted += len(new_nodes)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``beam`` nodes found per query and their similarities, nearest first."""
        nodes = np.empty((len(queries), beam), np.int32)
        similarities = np.empty((len(queries), beam), np.float32)
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            batch_slice = slice(start, start + _SEARCH_BATCH_SIZE)
            batch = queries[batch_slice].astype(np.float32)
            entry_points = np.zeros((len(batch), 1), np.int32)
            for adjacency in self.layers[-2:0:-1]:
                entry_points = self._walk(
                    adjacency, batch, entry_points, _DESCENT_BEAM_WIDTH
                )[0]
            nodes[batch_slice], similarities[batch_slice] = self._walk(
                self.layers[0], batch, entry_points, beam
            )
        return nodes, similarities

    def _walk(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        frontier: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search a layer, expanding each query's nearest unexpanded node until none remain."""
        # Each query has a row of visited flags. NO_NODE maps to a leading sentinel, always set.
        stride = len(adjacency) + 1
        visited = np.zeros(len(queries) * stride, bool)
        visited[::stride] = True
        final_beams = np.empty((len(queries), beam), np.int64)
        active = np.arange(len(queries))
        beams = np.full((len(queries), beam), _EMPTY_SLOT)
        while active.size:
            flag_indices = frontier + (active * stride + 1)[:, None]
            distances = 2 - self._cosines(queries, frontier)
            entries = distances.view(np.int32).astype(np.int64) << 32 | frontier << 1
            entries[visited[flag_indices]] = _EMPTY_SLOT
            visited[flag_indices] = True
            beams = np.sort(np.hstack([beams, entries]), axis=1)[:, :beam]
            nearest = np.arange(len(beams)), (beams & 1).argmin(axis=1)
            selected = beams[nearest]
            beams[nearest] = selected | 1
            if (done := selected & 1 == 1).any():
                final_beams[active[done]] = beams[done]
                active, queries = active[~done], queries[~done]
                beams, selected = beams[~done], selected[~done]
            frontier = adjacency[(selected & 0xFFFFFFFF) >> 1]
        is_empty = final_beams == _EMPTY_SLOT
        similarities = 2 - (final_beams >> 32).astype(np.int32).view(np.float32)
        nodes = ((final_beams & 0xFFFFFFFF) >> 1).astype(np.int32)
        return np.where(is_empty, NO_NODE, nodes), np.where(
            is_empty, -np.inf, similarities
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.matmul(self.vectors.take(nodes, axis=0), queries[:, :, None])[:, :, 0]

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        adjacency = self.layers[0]
        vectors = self.vectors[new_nodes]
        # Search cannot reach earlier nodes in this batch yet, so add them as candidates directly.
        batch_similarities = np.where(
            np.tri(len(new_nodes), k=-1, dtype=bool), vectors @ vectors.T, -np.inf
        )
        batch_neighbours = new_nodes[
            np.argsort(-batch_similarities, axis=1)[:, : degree // 2]
        ]
        batch_neighbours[batch_neighbours >= new_nodes[:, None]] = NO_NODE
        neighbours = self._diverse(
            new_nodes,
            np.hstack([self.search(vectors, beam)[0], batch_neighbours]),
            degree,
        )
        adjacency[new_nodes, : neighbours.shape[1]] = neighbours

        sources, slots = np.nonzero(neighbours != NO_NODE)
        by_target = np.lexsort((slots, neighbours[sources, slots]))
        targets, counts = np.unique(neighbours[sources, slots], return_counts=True)
        rows = np.repeat(np.arange(len(targets)), counts)
        slots = span_indices((adjacency[targets] != NO_NODE).sum(axis=1), counts)
        candidates = np.pad(
            adjacency[targets], ((0, 0), (0, degree // 2)), constant_values=NO_NODE
        )
        in_bounds = slots < candidates.shape[1]
        candidates[rows[in_bounds], slots[in_bounds]] = new_nodes[
            sources[by_target][in_bounds]
        ]
        needs_pruning = candidates[:, 2 * degree] != NO_NODE
        candidates[needs_pruning, : 2 * degree] = self._diverse(
            targets[needs_pruning], candidates[needs_pruning], 2 * degree
        )
        adjacency[targets] = candidates[:, : 2 * degree]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select each node's neighbours with the HNSW diversity heuristic.

        Candidates closer to the node than to any already selected neighbour come first. Pruned
        candidates fill the remaining slots.
        """
        selected = candidates[:, :max_neighbours].copy()
        for start in range(0, len(nodes), _SEARCH_BATCH_SIZE):
            batch_slice = slice(start, start + _SEARCH_BATCH_SIZE)
            batch = candidates[batch_slice]
            similarities = self._cosines(self.vectors[nodes[batch_slice]], batch)
            similarities[batch == NO_NODE] = -np.inf
            order = np.argsort(-similarities, axis=1)
            batch, similarities = (
                np.take_along_axis(x, order, axis=1) for x in (batch, similarities)
            )
            vectors = self.vectors.take(batch, axis=0)
            dominates = vectors @ vectors.transpose(0, 2, 1) > similarities[:, None, :]
            pruned = batch == NO_NODE
            for rank in range(batch.shape[1] - 1):
                pruned[:, rank + 1 :] |= (
                    dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
                )
            preferred = np.argsort(pruned, axis=1, kind="stable")[:, :max_neighbours]
            selected[batch_slice] = np.take_along_axis(batch, preferred, axis=1)
        return selected
