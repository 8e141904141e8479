"""Nearest-neighbour search graph for one shard of vectors (Subramanya et al., "DiskANN", 2019).

Points are inserted in batches. Greedy search finds candidate neighbours for each point, robust
pruning keeps a diverse subset, and reverse edges are added. Searches are vectorised across a batch.

The inner product is not a distance metric, so the graph is built on the sphere inversion of the
vectors (Zhou et al., 2019). This moves the high-norm vectors, which are the top results for most
queries, to the well-connected centre of the graph.
"""

from dataclasses import dataclass

import numpy as np

from skysift.llm.arrays import concat_ranges, sorted_distinct

_BATCH = 256
_ENTRY_POINTS = 16
# Norms and squared distances below this are treated as floating-point error.
_SHORTEST = 1e-7


@dataclass(frozen=True)
class GraphSettings:
    """Shard size and graph construction parameters."""

    shard_size: int = 8192
    degree: int = 32
    build_beam: int = 64
    # An edge is pruned if a selected neighbour is closer to its destination by this factor.
    alpha: float = 1.2


class Graph:
    """Vectors and their adjacency lists, which are padded with the node count as a sentinel."""

    def __init__(
        self, vectors: np.ndarray, edges: np.ndarray, entry_points: np.ndarray
    ):
        scaled = vectors / np.abs(vectors).max()
        self.vectors = np.pad(scaled, ((0, 1), (0, 0))).astype(np.float32)
        self.edges = np.vstack([edges, np.full(edges.shape[1], len(vectors))])
        self.entries = entry_points
        self.none = len(vectors)

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return each query's approximate top nodes by inner product, using beam search."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        return self.walk(self.vectors, scaled.astype(np.float32), beam_width)[0]

    def walk(
        self, points: np.ndarray, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a maximum inner product beam search and return the final beams and expanded nodes."""
        # Each entry packs its cost, node id and expanded flag, so a single sort ranks a beam.
        empty_entry = int(np.float32(np.inf).view(np.int32)) << 32 | self.none << 1 | 1
        beams = np.full((len(queries), beam_width), empty_entry)
        seen = np.zeros((len(queries), self.none + 1), bool)
        seen[:, self.none] = True
        active, visited = np.arange(len(queries)), []
        frontier = np.tile(self.entries, (len(queries), 1))
        while len(active):
            flat_indices = frontier + (active * seen.shape[1])[:, None]
            unseen = np.flatnonzero(~seen.take(flat_indices))
            seen.put(flat_indices.take(unseen), True)
            query_ids = active.take(unseen // frontier.shape[1])
            node_ids = frontier.take(unseen)
            cost = -np.einsum(
                "ij,ij->i", points.take(node_ids, 0), queries.take(query_ids, 0)
            )
            candidates = np.full(frontier.shape, empty_entry)
            candidates.put(unseen, _to_sortable_ints(cost) << 32 | node_ids << 1)
            beams[active] = ranked = np.sort(
                np.hstack([beams[active], candidates]), axis=1
            )[:, :beam_width]

            unexpanded = ranked & 1 == 0
            has_unexpanded = unexpanded.any(axis=1)
            active = active[has_unexpanded]
            best = unexpanded.argmax(axis=1)[has_unexpanded]
            beams[active, best] |= 1
            visited.append(np.full(len(queries), self.none))
            visited[-1][active] = (beams[active, best] & 0xFFFFFFFF) >> 1
            frontier = self.edges.take(visited[-1][active], 0)
        return (beams & 0xFFFFFFFF) >> 1, np.column_stack(visited)


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> Graph:
    """Build a graph over distinct vectors, with every node reachable from an entry point."""
    size = len(vectors)
    # Reserve 50% extra edge capacity to avoid pruning after every new edge.
    graph = Graph(
        vectors, np.full((size, settings.degree * 3 // 2), size), np.zeros(0, np.int64)
    )
    builder = _GraphBuilder(graph, settings)
    order = np.random.default_rng(0).permutation(size)
    n_inserted = 1
    graph.entries = order[:n_inserted]
    while n_inserted < size:
        batch = order[n_inserted : n_inserted + min(n_inserted // 4 + 1, _BATCH)]
        builder.insert(batch)
        n_inserted += len(batch)
    graph.entries = np.append(graph.entries, builder.unreachable())
    return graph


def _to_sortable_ints(values: np.ndarray) -> np.ndarray:
    """Map 32-bit floats to integers with the same sort order."""
    bits = values.view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64)


class _GraphBuilder:
    """Adds edges to a graph based on the distances between its inverted vectors."""

    def __init__(self, graph: Graph, settings: GraphSettings):
        self.graph, self.settings = graph, settings
        self.edges, self.none = graph.edges, graph.none
        squared_norms = np.square(graph.vectors).sum(axis=1, keepdims=True)
        inverted = graph.vectors / np.maximum(squared_norms, _SHORTEST**2)
        self.squares = np.square(inverted).sum(axis=1)
        # Augment the vectors so that dot(point, target) is their negative squared distance.
        ones = np.ones_like(self.squares)
        self.points = np.column_stack([2 * inverted, -self.squares, -ones])
        self.targets = np.column_stack([inverted, ones, self.squares])

    def insert(self, batch: np.ndarray) -> None:
        """Insert a batch of nodes and make the highest-norm vectors so far the entry points."""
        _, visited = self.graph.walk(
            self.points, self.targets[batch], self.settings.build_beam
        )
        self._keep_diverse(batch, visited)
        self._link_back(batch)
        candidates = np.append(self.graph.entries, batch)
        self.graph.entries = candidates[
            np.argsort(self.squares[candidates])[:_ENTRY_POINTS]
        ]

    def _keep_diverse(self, nodes: np.ndarray, candidates: np.ndarray) -> None:
        """Apply robust pruning: select the nearest candidate, drop those it occludes, and repeat.

        A strict pass runs before the relaxed one so that a dense cluster cannot use up all edges.
        """
        distance = -np.einsum(
            "ijk,ik->ij", self.points[candidates], self.targets[nodes]
        )
        by_distance = np.argsort(distance, axis=1, kind="stable")
        candidates = np.take_along_axis(candidates, by_distance, axis=1)
        distance = np.maximum(
            np.take_along_axis(distance, by_distance, axis=1), _SHORTEST
        )
        pairwise_distance = -self.points.take(candidates, 0) @ self.targets.take(
            candidates, 0
        ).swapaxes(1, 2)
        pairwise_distance = np.maximum(pairwise_distance, _SHORTEST)
        occlusion = np.where(candidates == self.none, np.inf, 0)
        degrees = np.zeros(len(nodes), np.int64)
        self.edges[nodes] = self.none
        for relaxation in (1, self.settings.alpha**2):
            while True:
                eligible = occlusion < relaxation
                active = np.flatnonzero(
                    eligible.any(axis=1) & (degrees < self.settings.degree)
                )
                if not len(active):
                    break
                nearest = eligible[active].argmax(axis=1)
                self.edges[nodes[active], degrees[active]] = candidates[active, nearest]
                degrees[active] += 1
                occlusion[active] = np.maximum(
                    occlusion[active],
                    distance[active] / pairwise_distance[active, nearest],
                )
                occlusion[active, nearest] = np.inf

    def _link_back(self, batch: np.ndarray) -> None:
        capacity = self.edges.shape[1]
        row, column = np.nonzero(self.edges[batch] != self.none)
        destinations = self.edges[batch[row], column]
        targets, counts = np.unique(destinations, return_counts=True)
        incoming = np.full((len(targets), counts.max()), self.none)
        indices = np.repeat(np.arange(len(targets)), counts), concat_ranges(
            np.zeros_like(counts), counts
        )
        incoming[indices] = batch[row[np.argsort(destinations, kind="stable")]]
        merged = np.sort(np.hstack([self.edges[targets], incoming]), axis=1)
        self.edges[targets] = merged[:, :capacity]
        degrees = (merged != self.none).sum(axis=1)
        # Bucket nodes by degree for pruning, so one hub does not inflate the padding of every row.
        widths = -(-degrees // capacity) * capacity
        for width in sorted_distinct(widths[degrees > capacity]):
            self._keep_diverse(
                targets[widths == width], merged[widths == width, :width]
            )

    def unreachable(self) -> np.ndarray:
        """Return the nodes that are not reachable from any entry point."""
        visited = np.zeros(self.none + 1, bool)
        frontier = np.append(self.graph.entries, self.none)
        while len(frontier):
            visited[frontier] = True
            frontier = sorted_distinct(self.edges[frontier].ravel())
            frontier = frontier[~visited[frontier]]
        return np.flatnonzero(~visited)
