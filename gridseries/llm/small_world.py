"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin 2018) over one shard of unit vectors.

Searches are vectorized across queries, so each step takes only a few array operations.
"""

import numpy as np

# Number of neighbours selected for a new node. Its degree can later grow to twice this value.
NEIGHBOURS = 12
DEGREE = 2 * NEIGHBOURS

_BUILD_BEAM = 24
_BUILD_BATCH = 512
_UPPER_BEAM = 4


class SmallWorld:
    """HNSW index. Layer k links the first ``n / NEIGHBOURS ** k`` vectors, so they must be in random order.

    Attributes:
        vectors: One unit vector per node.
        layers: Adjacency arrays, bottom layer first, with ``DEGREE`` neighbours per node and -1 for unused slots.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> "SmallWorld":
        """Build the index in batches of increasing size, finding neighbours in both the graph and the current batch."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > DEGREE:
            layer_sizes.append(layer_sizes[-1] // NEIGHBOURS)
        graph, start = (
            cls(
                vectors, [np.full((size, DEGREE), -1, np.int32) for size in layer_sizes]
            ),
            1,
        )
        while start < len(vectors):
            stop = min(
                2 * start,
                start + _BUILD_BATCH,
                *(size for size in layer_sizes if size > start)
            )
            nodes = np.arange(start, stop)
            nearest = np.zeros((stop - start, 1), np.int32)
            similarities = vectors[nodes] @ vectors[nodes].T
            np.fill_diagonal(similarities, -np.inf)
            batch_neighbours = nodes[
                np.argsort(-similarities, axis=1)[:, : min(NEIGHBOURS, len(nodes) - 1)]
            ]
            for adjacency in reversed(graph.layers):
                in_layer = start < len(adjacency)
                nearest = graph._search_layer(
                    adjacency,
                    vectors[nodes],
                    nearest,
                    _BUILD_BEAM if in_layer else _UPPER_BEAM,
                )
                if in_layer:
                    graph._connect(
                        adjacency, nodes, np.hstack([nearest, batch_neighbours])
                    )
            start = stop
        return graph

    def search(
        self,
        queries: np.ndarray,
        beam_width: int,
        entry_points: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the ``beam_width`` approximate nearest neighbours of each query, padded with -1.

        For queries that are already in the graph, pass their node IDs as ``entry_points`` to skip the upper layers.
        """
        nearest = (
            np.zeros((len(queries), 1), np.int32)
            if entry_points is None
            else entry_points[:, None]
        )
        for adjacency in self.layers[:0:-1] if entry_points is None else ():
            nearest = self._search_layer(
                adjacency, queries, nearest, min(_UPPER_BEAM, beam_width)
            )
        return self._search_layer(self.layers[0], queries, nearest, beam_width)

    def cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of each query to its row of nodes, with ``-inf`` for padding."""
        return np.where(
            nodes < 0, -np.inf, (self.vectors[nodes] @ queries[:, :, None])[:, :, 0]
        )

    def _search_layer(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a beam search on one layer, expanding each query's closest unexpanded node until none remain."""
        nodes = np.pad(
            entry_points[:, :beam_width],
            ((0, 0), (0, max(beam_width - entry_points.shape[1], 0))),
            constant_values=-1,
        )
        cosines = self.cosines(queries, nodes)
        is_open = nodes >= 0
        result = nodes.copy()
        active = np.arange(len(queries))
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[active[:, None], nodes] = True
        while len(active):
            rows = np.arange(len(active))
            best = is_open.argmax(axis=1)
            is_open[rows, best] = False
            neighbours = adjacency[nodes[rows, best]]
            neighbours[visited[active[:, None], neighbours]] = -1
            visited[active[:, None], neighbours] = True
            cosines = np.hstack([cosines, self.cosines(queries[active], neighbours)])
            top_indices = (
                np.argsort(-cosines, axis=1)[:, :beam_width]
                + rows[:, None] * cosines.shape[1]
            )
            nodes = np.hstack([nodes, neighbours]).take(top_indices)
            is_open = np.hstack([is_open, neighbours >= 0]).take(top_indices)
            result[active], has_open_nodes = nodes, is_open.any(axis=1)
            active = active[has_open_nodes]
            nodes = nodes[has_open_nodes]
            is_open = is_open[has_open_nodes]
            cosines = cosines.take(top_indices[has_open_nodes])
        return result

    def _connect(
        self, adjacency: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Connect new nodes to neighbours selected from ``candidates`` and add the reverse edges."""
        selected = self._choose(nodes, candidates, NEIGHBOURS)
        adjacency[nodes, : selected.shape[1]] = selected
        rows, cols = np.nonzero(selected >= 0)
        order = np.lexsort((cols, selected[rows, cols]))
        sources = nodes[rows[order]]
        targets = selected[rows, cols][order]
        targets, group_starts, target_row = np.unique(
            targets, return_index=True, return_inverse=True
        )
        edge_rank = np.arange(len(sources)) - group_starts[target_row]
        incoming = np.full((len(targets), NEIGHBOURS), -1)
        incoming[
            target_row[edge_rank < NEIGHBOURS], edge_rank[edge_rank < NEIGHBOURS]
        ] = sources[edge_rank < NEIGHBOURS]

        merged = -np.sort(-np.hstack([adjacency[targets], incoming]), axis=1)
        exceeds_degree = merged[:, DEGREE] >= 0
        adjacency[targets] = merged[:, :DEGREE]
        # Prune well below the maximum degree to leave room for later batches.
        retained = self._choose(
            targets[exceeds_degree], merged[exceeds_degree], DEGREE - NEIGHBOURS // 2
        )
        adjacency[targets[exceeds_degree]] = np.pad(
            retained, ((0, 0), (0, NEIGHBOURS // 2)), constant_values=-1
        )

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, num_neighbours: int
    ) -> np.ndarray:
        """Select the nearest candidates, preferring those closer to the node than to any already selected neighbour.

        This diversity heuristic preserves edges that lead out of dense clusters.
        """
        cosines = self.cosines(self.vectors[nodes], candidates)
        order = np.argsort(-cosines, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        cosines = np.take_along_axis(cosines, order, 1)
        vectors = self.vectors[candidates]
        is_occluded = vectors @ vectors.transpose(0, 2, 1) > cosines[:, :, None]
        is_diverse = candidates >= 0
        for rank in range(1, candidates.shape[1]):
            is_diverse[:, rank] &= ~(
                is_diverse[:, :rank] & is_occluded[:, rank, :rank]
            ).any(axis=1)
        return np.take_along_axis(
            candidates,
            np.argsort(~is_diverse, axis=1, kind="stable")[:, :num_neighbours],
            1,
        )
