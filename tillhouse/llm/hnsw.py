"""A NumPy hierarchical navigable small world (HNSW) index over the unit vectors of one shard.

Follows Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search
Using Hierarchical Navigable Small World Graphs" (2018). Insertions and searches run in
vectorized batches. A missing node is encoded as -1 and has a similarity of negative infinity.
"""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.ragged import concat_ranges

_BATCH_SIZE = 512
# Maximum number of vector elements gathered in one step.
_MAX_GATHER_SIZE = 4_000_000


@dataclass(frozen=True)
class Graph:
    """An HNSW graph. ``layers[0]`` lists the neighbors of all ``vectors``; each higher layer covers a shorter prefix."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int = 12, beam: int = 32) -> "Graph":
        """Index unit vectors, which must be in random order so that every prefix is an unbiased sample."""
        layers = [np.full((len(vectors), 2 * degree), -1, np.int32)]
        while len(layers[-1]) > degree:
            layers.append(np.full((len(layers[-1]) // degree, degree), -1, np.int32))
        graph = cls(vectors.astype(np.float32), layers)
        num_inserted = 1
        while num_inserted < len(vectors):
            new_nodes = np.arange(
                num_inserted,
                min(
                    2 * num_inserted,
                    num_inserted + graph._rows_at_once(2 * degree),
                    len(vectors),
                ),
            )
            graph._insert(new_nodes, degree, beam)
            num_inserted += len(new_nodes)
        return graph

    def search(
        self, queries: np.ndarray, beam: int, hints: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` approximate nearest neighbors of each query and their similarities.

        ``hints`` gives each query an additional entry point in the bottom layer.
        """
        results = []
        batch_size = self._rows_at_once(self.layers[0].shape[1])
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(np.float32)
            entry_points = np.zeros((len(batch), 1), np.int32)
            for layer in self.layers[:0:-1]:
                entry_points, _ = self._walk(layer, batch, entry_points, 1)
            if hints is not None:
                batch_hints = hints[start : start + batch_size, None]
                entry_points = np.hstack(
                    [
                        entry_points,
                        np.where(batch_hints == entry_points, -1, batch_hints),
                    ]
                )
            results.append(self._walk(self.layers[0], batch, entry_points, beam))
        nodes, similarities = zip(*results)
        return np.concatenate(nodes), np.concatenate(similarities)

    def _rows_at_once(self, width: int) -> int:
        return max(
            1, min(_BATCH_SIZE, _MAX_GATHER_SIZE // (width * self.vectors.shape[1]))
        )

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes < 0, -np.inf, dot_products)

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first search on one layer, expanding the best open node in the beam until none remain."""
        nodes = np.full((len(queries), max(beam, entry_points.shape[1])), -1, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        nodes[:, : entry_points.shape[1]], scores[:, : entry_points.shape[1]] = (
            entry_points,
            self._similarities(queries, entry_points),
        )
        is_open = nodes >= 0
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active[:, None], nodes] = True
        while len(active):
            rows = active[:, None]
            best = np.where(is_open[active], scores[active], -np.inf).argmax(axis=1)
            is_open[active, best] = False
            neighbors = layer[nodes[active, best]]
            neighbors[visited[rows, neighbors]] = -1
            visited[rows, neighbors] = True

            candidate_scores = np.hstack(
                [scores[active], self._similarities(queries[active], neighbors)]
            )
            top_idx = np.argpartition(candidate_scores, neighbors.shape[1], axis=1)[
                :, neighbors.shape[1] :
            ]
            top_idx += candidate_scores.shape[1] * np.arange(len(active))[:, None]
            scores[active] = candidate_scores.take(top_idx)
            nodes[active] = np.hstack([nodes[active], neighbors]).take(top_idx)
            is_open[active] = np.hstack([is_open[active], neighbors >= 0]).take(top_idx)
            active = active[is_open[active].any(axis=1)]
        return nodes, scores

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        entry_points = np.zeros((len(new_nodes), 1), np.int32)
        for layer in reversed(self.layers):
            layer_nodes = new_nodes[new_nodes < len(layer)]
            neighbors, scores = self._walk(
                layer,
                self.vectors[new_nodes],
                entry_points,
                beam if len(layer_nodes) else 1,
            )
            entry_points = np.take_along_axis(
                neighbors, scores.argmax(axis=1)[:, None], axis=1
            )
            if len(layer_nodes):
                # The batch is not in the graph yet, so find candidate neighbors within it by brute force.
                pairwise_scores = (
                    self.vectors[layer_nodes] @ self.vectors[layer_nodes].T
                )
                peers = layer_nodes[np.argsort(-pairwise_scores, axis=1)[:, :degree]]
                candidates = np.hstack(
                    [
                        neighbors[: len(layer_nodes)],
                        np.where(peers == layer_nodes[:, None], -1, peers),
                    ]
                )
                layer[layer_nodes, :degree] = self._select(
                    layer_nodes, candidates, degree
                )
                self._link_back(layer, layer_nodes, degree)

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray, degree: int) -> None:
        """Add the reverse of each new edge and prune neighbor lists that exceed the layer's maximum degree."""
        sources = np.repeat(new_nodes, degree)
        targets = layer[new_nodes, :degree].ravel()
        is_missing = (targets >= 0) & ~(layer[targets] == sources[:, None]).any(axis=1)
        order = np.flatnonzero(is_missing)[
            np.argsort(targets[is_missing], kind="stable")
        ]
        sources = sources[order]
        targets = targets[order]
        max_degree = layer.shape[1]
        batch_ids, slots = np.divmod(
            concat_ranges(0, np.unique(targets, return_counts=True)[1]), degree
        )
        for batch_id in np.unique(batch_ids):
            in_batch = batch_ids == batch_id
            nodes, rows = np.unique(targets[in_batch], return_inverse=True)
            candidates = np.hstack(
                [layer[nodes], np.full((len(nodes), degree), -1, np.int32)]
            )
            candidates[rows, max_degree + slots[in_batch]] = sources[in_batch]
            candidates = -np.sort(-candidates, axis=1)
            needs_pruning = candidates[:, max_degree] >= 0
            layer[nodes] = candidates[:, :max_degree]
            layer[nodes[needs_pruning]] = self._select(
                nodes[needs_pruning], candidates[needs_pruning], max_degree
            )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbors, preferring candidates closer to the node than to any already selected neighbor.

        This preserves edges that lead out of dense clusters. Remaining slots go to the nearest pruned candidates.
        """
        selected = np.empty((len(nodes), count), np.int32)
        batch_size = self._rows_at_once(candidates.shape[1])
        for start in range(0, len(nodes), batch_size):
            span = slice(start, start + batch_size)
            scores = self._similarities(self.vectors[nodes[span]], candidates[span])
            order = np.argsort(-scores, axis=1)
            ranked = np.take_along_axis(candidates[span], order, 1)
            scores = np.take_along_axis(scores, order, 1)
            ranked_vectors = self.vectors.take(ranked, axis=0)
            occludes = (
                ranked_vectors @ ranked_vectors.transpose(0, 2, 1).copy()
                > scores[:, None, :]
            )
            is_pruned = ranked < 0
            for rank in range(ranked.shape[1] - 1):
                is_pruned[:, rank + 1 :] |= (
                    occludes[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
                )
            selected[span] = np.take_along_axis(
                ranked, np.argsort(is_pruned, axis=1, kind="stable")[:, :count], 1
            )
        return selected
