"""A hierarchical navigable small-world graph over one shard of unit vectors (Malkov and Yashunin, 2018).

Searches are batched, expanding one node per query per step, so the inner loops are vectorized in NumPy.
"""

from __future__ import annotations

import numpy as np

from barcast.llm.arrays import lengths_to_offsets, sorted_distinct
from barcast.llm.components import merge_labels

NO_NODE = -1
SEARCH_BATCH_SIZE = 512


class HnswGraph:
    """HNSW index where each layer holds ``NO_NODE``-padded adjacency lists for the first ``len(layer)`` vectors.

    The vectors must be in random order, so that each layer is a random sample of the one below.
    Node 0 is on every layer and serves as the entry point.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build a graph with ``degree`` neighbours per inserted node, growing to twice that on the bottom layer."""
        layers = [np.full((len(vectors), 2 * degree), NO_NODE, np.int32)]
        while len(layers[-1]) > degree:
            layers.append(
                np.full((len(layers[-1]) // degree, degree), NO_NODE, np.int32)
            )
        graph = cls(vectors, layers)
        for start in range(0, len(vectors), SEARCH_BATCH_SIZE):
            graph._insert(
                np.arange(start, min(start + SEARCH_BATCH_SIZE, len(vectors))),
                degree,
                beam,
            )
        return graph

    def search(
        self, queries: np.ndarray, beam: int, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, node) index pairs from each query's final beam with similarity >= ``min_cosine``."""
        pairs = []
        for start in range(0, len(queries), SEARCH_BATCH_SIZE):
            batch = queries[start : start + SEARCH_BATCH_SIZE].astype(np.float32)
            nodes = np.zeros((len(batch), 1), np.int32)
            for layer in reversed(self.layers):
                nodes, cosines = self._explore(
                    layer, batch, nodes, beam if layer is self.layers[0] else 1
                )
            rows, columns = np.nonzero(cosines >= min_cosine)
            pairs.append(np.stack([start + rows, nodes[rows, columns]]))
        return tuple(np.hstack(pairs))

    def pockets(self, min_cosine: float) -> np.ndarray:
        """Label each node with the minimum node id reachable over edges with similarity >= ``min_cosine``."""
        labels = np.arange(len(self.vectors))
        base_layer = self.layers[0]
        for start in range(0, len(base_layer), SEARCH_BATCH_SIZE):
            batch = slice(start, start + SEARCH_BATCH_SIZE)
            rows, columns = np.nonzero(
                self._cosines(self.vectors[batch], base_layer[batch]) >= min_cosine
            )
            labels = merge_labels(
                labels, start + rows, base_layer[batch][rows, columns]
            )
        return labels

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam search on one layer: expand each query's best unexpanded node until none is left in its beam."""
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        nodes[:, : entry_points.shape[1]] = entry_points
        cosines = self._cosines(queries, nodes)
        unexpanded = cosines.copy()
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        np.put_along_axis(visited, nodes, True, axis=1)
        while len(active := np.flatnonzero(unexpanded.max(axis=1) > -np.inf)):
            best = unexpanded[active].argmax(axis=1)
            unexpanded[active, best] = -np.inf
            neighbours = layer[nodes[active, best]]
            neighbours[visited[active[:, None], neighbours]] = NO_NODE
            visited[active[:, None], neighbours] = True
            neighbour_cosines = self._cosines(queries[active], neighbours)
            top_k = np.hstack([cosines[active], neighbour_cosines]).argpartition(
                -beam, axis=1
            )[:, -beam:]
            for state, updates in (
                (nodes, neighbours),
                (cosines, neighbour_cosines),
                (unexpanded, neighbour_cosines),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], updates]), top_k, axis=1
                )
        return nodes, cosines

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        queries = self.vectors[new_nodes]
        nodes = np.full((len(new_nodes), 1), 0 if new_nodes[0] else NO_NODE, np.int32)
        for layer in reversed(self.layers):
            count = np.count_nonzero(new_nodes < len(layer))
            nodes, cosines = self._explore(layer, queries, nodes, beam if count else 1)
            if count:
                # Nodes in the same batch cannot find each other in the graph yet, so compare them directly.
                batch_cosines = queries[:count] @ queries[:count].T
                np.fill_diagonal(batch_cosines, -np.inf)
                candidates = np.hstack(
                    [nodes[:count], np.tile(new_nodes[:count], (count, 1))]
                )
                selected = self._diverse(
                    candidates,
                    np.hstack([cosines[:count], batch_cosines]),
                    beam,
                    degree,
                )
                rows, columns = np.nonzero(selected != NO_NODE)
                self._link(layer, new_nodes[rows], selected[rows, columns])

    def _link(self, layer: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        """Add bidirectional edges, pruning adjacency lists that overflow to a diverse subset."""
        n_nodes, max_degree = layer.shape
        endpoints = sorted_distinct(np.concatenate([left, right]))
        rows, columns = np.nonzero(layer[endpoints] != NO_NODE)
        existing_edges = endpoints[rows] * n_nodes + layer[endpoints[rows], columns]
        edges = sorted_distinct(
            np.concatenate(
                [existing_edges, left * n_nodes + right, right * n_nodes + left]
            )
        )
        source_idx = endpoints.searchsorted(edges // n_nodes)
        neighbours = edges % n_nodes
        degrees = np.bincount(source_idx, minlength=len(endpoints))
        adjacency = np.full(
            (len(endpoints), degrees.max(initial=max_degree)), NO_NODE, np.int32
        )
        adjacency[
            source_idx, np.arange(len(edges)) - lengths_to_offsets(degrees)[source_idx]
        ] = neighbours
        layer[endpoints] = adjacency[:, :max_degree]
        to_prune = degrees.argsort(kind="stable")[
            np.count_nonzero(degrees <= max_degree) :
        ]
        for start in range(0, len(to_prune), SEARCH_BATCH_SIZE // 4):
            batch = to_prune[start : start + SEARCH_BATCH_SIZE // 4]
            candidates = adjacency[batch, : degrees[batch].max()]
            cosines = self._cosines(self.vectors[endpoints[batch]], candidates)
            layer[endpoints[batch]] = self._diverse(
                candidates, cosines, 2 * max_degree, max_degree
            )

    def _diverse(
        self,
        nodes: np.ndarray,
        cosines: np.ndarray,
        max_candidates: int,
        max_neighbours: int,
    ) -> np.ndarray:
        """Select each row's neighbours using the HNSW diversity heuristic.

        Candidates are ranked by similarity, but those closer to a selected neighbour than to the query go last.
        """
        nearest = np.argsort(-cosines, axis=1)[:, :max_candidates]
        cosines = np.take_along_axis(cosines, nearest, axis=1)
        preferred = cosines > -np.inf
        nodes = np.where(preferred, np.take_along_axis(nodes, nearest, axis=1), NO_NODE)
        vectors = self.vectors[nodes]
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        for i in range(nodes.shape[1]):
            preferred[:, i + 1 :] &= ~(preferred[:, i, None] & dominates[:, i, i + 1 :])
        return np.take_along_axis(
            nodes,
            np.argsort(~preferred, axis=1, kind="stable")[:, :max_neighbours],
            axis=1,
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        cosines[nodes == NO_NODE] = -np.inf
        return cosines
