"""Directed proximity graph for one shard, built with robust pruning (Subramanya et al., 2019).

Points are inserted in batches. A greedy search from the entry points finds candidate neighbours,
pruning selects a diverse subset, and reverse edges are added from the selected neighbours. All
searches in a batch advance in lockstep, so each step is vectorized in NumPy.
"""

from dataclasses import dataclass

import numpy as np

from batchspectra.llm import arrays

N_ENTRY_POINTS = 16
_LOW_32_MASK = 0xFFFFFFFF
# Limits the number of values gathered per step: batch size * neighbours * dimensions.
_VALUES_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class GraphSettings:
    """Build settings: ``degree`` limits a node's out-edges, and ``beam`` is the search beam width.

    A candidate is pruned if a selected neighbour is ``alpha`` times closer to it than the node is.
    """

    degree: int = 40
    beam: int = 64
    alpha: float = 1.2


class ProximityGraph:
    """Points and their out-edges. Sentinel node ``blank`` (``len(points)``) pads unused edge slots.

    The first few points are the entry points, so the input should be in random order.
    """

    def __init__(self, points: np.ndarray, edges: np.ndarray):
        self.blank = len(points)
        scaled = _scale_to_float32(points)
        directions = _scale_to_float32(points, axis=1)
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        self.points, self.directions = np.pad(
            [scaled, directions], [(0, 0), (0, 1), (0, 0)]
        )
        self.edges = np.vstack([edges, np.full_like(edges[:1], self.blank)])
        self.batch_size = int(
            np.clip(_VALUES_PER_CHUNK // edges[0].size // points[0].size, 16, 512)
        )

    def search(
        self, queries: np.ndarray, width: int, n_inserted: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``width`` nodes found by inner product, and all expanded nodes.

        Each beam entry packs a score sort key, a node id and an "expanded" bit into one integer.
        """
        queries, rows = _scale_to_float32(queries, axis=1), np.arange(len(queries))
        empty_entry = np.int64(0x7FFFFFFF << 32 | self.blank << 1 | 1)
        beams = np.full((len(queries), width), empty_entry)
        is_seen = np.zeros((len(queries), self.blank + 1), bool)
        is_seen[:, self.blank] = True
        frontier = np.tile(
            np.arange(min(N_ENTRY_POINTS, n_inserted)), (len(queries), 1)
        )
        expanded = []
        while len(rows):
            scores = (self.points[frontier] @ queries[rows, :, None])[..., 0]
            entries = _descending_sort_keys(scores) << 32 | frontier << 1
            entries[is_seen[rows[:, None], frontier]] = empty_entry
            is_seen[rows[:, None], frontier] = True
            merged = np.sort(np.hstack([beams[rows], entries]))[:, :width]
            beams[rows] = merged

            best = (merged & 1).argmin(axis=1)
            has_unexpanded = beams[rows, best] & 1 == 0
            rows = rows[has_unexpanded]
            best = best[has_unexpanded]
            beams[rows, best] |= 1
            expanded.append(np.full(len(queries), self.blank))
            expanded[-1][rows] = (beams[rows, best] & _LOW_32_MASK) >> 1
            frontier = self.edges[expanded[-1][rows]]
        return (beams & _LOW_32_MASK) >> 1, np.column_stack(expanded)

    def beam_search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Return ``width`` nodes per query, best first, padded with the sentinel node."""
        batches = np.split(
            queries, range(self.batch_size, len(queries), self.batch_size)
        )
        return np.vstack(
            [self.search(batch, width, self.blank)[0] for batch in batches]
        )

    def prune(
        self, nodes: np.ndarray, candidates: np.ndarray, limit: int, alpha: float
    ) -> None:
        """Select at most ``limit`` out-edges for each node from its distinct candidates.

        Candidates are selected nearest first unless a selected neighbour occludes them. The first
        pass is strict, which leaves room for long-range edges; the second is relaxed by ``alpha``.
        """
        rows = np.arange(len(nodes))
        dists = self._distances(
            self.directions[candidates], self.directions[nodes, None]
        )[..., 0]
        dists[(candidates == self.blank) | (candidates == nodes[:, None])] = np.inf
        order = dists.argsort(axis=1, kind="stable")
        candidates = candidates[rows[:, None], order]
        dists = dists[rows[:, None], order]
        directions = self.directions[candidates]
        pairwise_dists = self._distances(directions, directions)

        self.edges[nodes] = self.blank
        degrees = np.zeros(len(nodes), np.int64)
        min_dists = np.full(dists.shape, np.inf, np.float32)
        for slack in (1.0, alpha**2):
            active = rows[degrees < limit]
            while len(active):
                is_eligible = slack * min_dists[active] > dists[active]
                nearest = is_eligible.argmax(axis=1)
                has_candidate = is_eligible[np.arange(len(active)), nearest]
                active = active[has_candidate]
                nearest = nearest[has_candidate]
                self.edges[nodes[active], degrees[active]] = candidates[active, nearest]
                min_dists[active] = np.minimum(
                    min_dists[active], pairwise_dists[active, nearest]
                )
                dists[active, nearest] = np.inf
                degrees[active] += 1
                active = active[degrees[active] < limit]

    def link_back(self, nodes: np.ndarray, limit: int, alpha: float) -> None:
        """Add reverse edges for the new nodes, then prune nodes that exceed the maximum degree."""
        sources = np.repeat(nodes, self.edges.shape[1])
        targets = self.edges[nodes].ravel()
        order = np.argsort(targets, kind="stable")[
            : np.count_nonzero(targets != self.blank)
        ]
        offsets = arrays.run_offsets(targets[order])
        targets = targets[order[offsets[:-1]]]
        n_new = np.diff(offsets)

        max_degree = self.edges.shape[1]
        n_old = (self.edges[targets] != self.blank).sum(axis=1)
        adjacency = np.full((len(targets), max_degree + n_new.max()), self.blank)
        adjacency[:, :max_degree] = self.edges[targets]
        adjacency[arrays.parent_indices(n_new), arrays.ranges(n_old, n_new)] = sources[
            order
        ]
        self.edges[targets] = adjacency[:, :max_degree]
        # Batch nodes of similar degree to minimize the padding caused by long adjacency lists.
        degrees = n_old + n_new
        overfull = np.argsort(degrees, kind="stable")[
            np.count_nonzero(degrees <= max_degree) :
        ]
        for start in range(0, len(overfull), self.batch_size // 4):
            batch = overfull[start : start + self.batch_size // 4]
            self.prune(
                targets[batch], adjacency[batch, : degrees[batch[-1]]], limit, alpha
            )

    @staticmethod
    def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return half the squared Euclidean distances between batches of unit vectors."""
        return np.maximum(1 - points @ others.transpose(0, 2, 1), 0)


def _descending_sort_keys(scores: np.ndarray) -> np.ndarray:
    """Map float32 scores to integer keys that sort the highest score first."""
    bits = scores.view(np.int32)
    return (~(bits ^ ((bits >> 31) & 0x7FFFFFFF))).astype(np.int64)


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale vectors to fit in float32, preserving the inner product ranking."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def build_edges(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build each vector's out-edges for maximum inner product search.

    The inner product is not a metric, so candidates are pruned by the distances between their
    normalized vectors. A final edge links each node to the next, so every node is reachable.
    """
    n = len(vectors)
    graph = ProximityGraph(vectors, np.full((n, settings.degree), n, np.int32))
    # Prune below the maximum degree so that not every later reverse edge triggers another prune.
    limit = max(settings.degree * 3 // 4, 1)
    n_inserted = 1
    while n_inserted < n:
        nodes = np.arange(
            n_inserted, min(n_inserted + min(n_inserted // 4 + 1, graph.batch_size), n)
        )
        _, visited = graph.search(vectors[nodes], settings.beam, n_inserted)
        graph.prune(nodes, visited, limit, settings.alpha)
        graph.link_back(nodes, limit, settings.alpha)
        n_inserted += len(nodes)
    successors = np.roll(np.arange(n, dtype=np.int32), -1)
    successors[(graph.edges[:n] == successors[:, None]).any(axis=1)] = n
    return np.column_stack([graph.edges[:n], successors])
