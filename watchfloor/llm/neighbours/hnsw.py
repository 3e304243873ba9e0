"""Hierarchical navigable small-world (HNSW) graph for one shard, using inner product similarity.

Inserts and searches are vectorized over batches. (Malkov and Yashunin, 2018; batched insertion
as in Manohar et al., "ParlayANN", 2024.)
"""

from dataclasses import dataclass

import numpy as np

from watchfloor.llm.arrays import is_run_start

NO_NODE = -1
MAX_NODES = 1 << 22

# A beam entry packs distance, node id and an "unexpanded" bit into an int that sorts nearest first.
_DISTANCE_SHIFT = 24
_EMPTY_ENTRY = np.iinfo(np.int64).max - 1

_VALUES_PER_BATCH = 1 << 15
# Norms are clipped to within this factor of the median so that inner products fit in float32.
_MAX_STRETCH = 1e15


@dataclass(frozen=True)
class Graph:
    """HNSW graph. `layers[l]` holds `NO_NODE`-padded adjacency lists for a prefix of the nodes.

    Layer 0 holds all nodes, and node 0 is in every layer. `points` are the vectors in float32,
    scaled to a median norm of 1, which preserves the order of inner products.
    """

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray, layers: list[np.ndarray]) -> "Graph":
        """Create a graph from existing layers. Vectors must be finite and non-zero."""
        unit_vectors, norms = _normalize_vectors(vectors)
        scale = (norms / np.median(norms)).clip(1 / _MAX_STRETCH, _MAX_STRETCH)
        return cls(unit_vectors * scale.astype(np.float32), layers)

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build a graph from distinct, shuffled vectors, promoting one in `degree` at each layer."""
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(sizes[-1] // degree)
        widths = [2 * degree] + [degree] * (len(sizes) - 1)
        empty_layers = [
            np.full(shape, NO_NODE, dtype=np.int32) for shape in zip(sizes, widths)
        ]
        graph = cls.of(vectors, empty_layers)

        inserted = 1
        for level in reversed(range(len(sizes))):
            while inserted < sizes[level]:
                # Nodes in a batch can't link to each other, so keep it small relative to the graph.
                end = min(inserted + min(1 + inserted // 8, graph._batch), sizes[level])
                graph._insert(np.arange(inserted, end), level, degree, beam)
                inserted = end
        return cls(graph.points, [_add_ring_edges(graph.layers[0]), *graph.layers[1:]])

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` nearest nodes found per query, nearest first, padded with `NO_NODE`."""
        unit_queries = _normalize_vectors(queries)[0]
        results = []
        for start in range(0, len(unit_queries), self._batch):
            batch = unit_queries[start : start + self._batch]
            results.append(
                self._search_layer(batch, self._descend(batch, 0), self.layers[0], beam)
            )
        return np.concatenate(results)

    @property
    def _batch(self) -> int:
        return int(np.clip(_VALUES_PER_BATCH // self.points.shape[1], 16, 512))

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        entry_points = np.zeros((len(queries), 1), dtype=np.int64)
        for layer in reversed(self.layers[level + 1 :]):
            entry_points = self._search_layer(queries, entry_points, layer, 1)
        return entry_points

    def _search_layer(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        layer: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run best-first search, expanding each beam's nearest unexpanded node until none remain."""
        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        visited = np.zeros((len(queries), len(layer) + 1), dtype=bool)
        visited[:, NO_NODE] = True
        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            row, column = np.nonzero(~visited[active[:, None], candidates])
            query = active[row]
            node = candidates[row, column].astype(np.int64)
            visited[query, node] = True
            products = np.einsum(
                "ij,ij->i", queries.take(query, 0), self.points.take(node, 0)
            )
            new_entries = np.full(candidates.shape, _EMPTY_ENTRY)
            new_entries[row, column] = (
                _encode_distances(products) << _DISTANCE_SHIFT | node << 1 | 1
            )

            merged = np.sort(np.hstack([beams[active], new_entries]), axis=1)[
                :, :beam_width
            ]
            best = (np.arange(len(active)), (merged & 1).argmax(axis=1))
            selected = merged[best]
            merged[best] &= ~1
            beams[active] = merged
            has_unexpanded = selected & 1 == 1
            active = active[has_unexpanded]
            candidates = layer[_decode_node_ids(selected[has_unexpanded])]
        return np.where(beams == _EMPTY_ENTRY, NO_NODE, _decode_node_ids(beams))

    def _insert(self, nodes: np.ndarray, level: int, degree: int, beam: int) -> None:
        queries = self.points[nodes]
        candidates = self._descend(queries, level)
        for layer in reversed(self.layers[: level + 1]):
            candidates = self._search_layer(
                queries, candidates, layer, max(beam, degree)
            )
            layer[nodes, :degree] = self._select(nodes, candidates, degree, degree)
            self._link_back(layer, nodes, degree)

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray, degree: int) -> None:
        """Add reverse edges to the new nodes and prune any adjacency list that overflows."""
        row, column = np.nonzero(layer[nodes] != NO_NODE)
        order = np.argsort(layer[nodes[row], column], kind="stable")
        source = nodes[row[order]]
        target = layer[nodes[row], column][order]
        is_group_start = is_run_start(target)
        neighbours = target[is_group_start]
        group_idx = np.cumsum(is_group_start) - 1
        position = np.arange(len(target)) - np.flatnonzero(is_group_start)[group_idx]
        reverse_edges = np.full(
            (len(neighbours), position.max() + 1), NO_NODE, dtype=np.int32
        )
        reverse_edges[group_idx, position] = source

        width = layer.shape[1]
        candidates = -np.sort(-np.hstack([layer[neighbours], reverse_edges]), axis=1)
        counts = (candidates != NO_NODE).sum(axis=1)
        layer[neighbours] = candidates[:, :width]
        by_count = np.argsort(counts)
        overflow_rows = by_count[counts[by_count] > width]
        for start in range(0, len(overflow_rows), self._batch):
            rows = overflow_rows[start : start + self._batch]
            batch_candidates = candidates[rows, : counts[rows].max()]
            layer[neighbours[rows]] = self._select(
                neighbours[rows], batch_candidates, degree, width
            )

    def _select(
        self,
        nodes: np.ndarray,
        candidates: np.ndarray,
        min_degree: int,
        max_degree: int,
    ) -> np.ndarray:
        """Select up to `max_degree` candidates, each nearer to the node than to any selected before.

        This diversifies edge directions. The nearest pruned candidates fill up to `min_degree`.
        """
        points = self.points[candidates]
        rows = np.arange(len(nodes))
        scores = (points @ self.points[nodes, :, None])[:, :, 0]
        scores[candidates == NO_NODE] = -np.inf
        eligible = candidates != NO_NODE
        selected = np.zeros(candidates.shape, dtype=bool)
        for _ in range(max_degree):
            best = np.where(eligible, scores, -np.inf).argmax(axis=1)
            selected[rows, best] |= eligible[rows, best]
            eligible &= (points @ points[rows, best, :, None])[:, :, 0] <= scores
            eligible[rows, best] = False

        ranked = np.take_along_axis(
            candidates, np.lexsort((-scores, ~selected))[:, :max_degree], axis=1
        )
        counts = np.maximum(selected.sum(axis=1, keepdims=True), min_degree)
        return np.where(np.arange(max_degree) < counts, ranked, NO_NODE)


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float32 unit vectors and a column of the original L2 norms."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return (vectors / max_abs / scaled_norms).astype(np.float32), scaled_norms * max_abs


def _encode_distances(products: np.ndarray) -> np.ndarray:
    """Encode float32 inner products as integer keys that sort the largest product first."""
    bits = products.view(np.int32).astype(np.int64)
    return np.where(bits < 0, bits & 0x7FFFFFFF, -bits)


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & ((1 << _DISTANCE_SHIFT) - 1)) >> 1


def _add_ring_edges(layer: np.ndarray) -> np.ndarray:
    """Link each node to the next, since pruning can leave some nodes unreachable."""
    successors = np.roll(np.arange(len(layer), dtype=np.int32), -1)[:, None]
    is_linked = (layer == successors).any(axis=1, keepdims=True)
    return np.hstack([layer, np.where(is_linked, NO_NODE, successors)])
