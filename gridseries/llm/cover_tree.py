"""Exact maximum inner product search by dual-tree traversal of cover trees (Curtin and Ram 2014)."""

import numpy as np

from gridseries.llm.batches import concat_ranges

# Radii shrink by this factor at each level. A small base keeps the fan-out low in high dimensions.
_BASE = 1.15
_LEAF_SIZE, _FIRST_SCAN = 128, 256

NO_SCORE = np.iinfo(np.int64).min


def get_level_centres(points: np.ndarray, count: int) -> np.ndarray:
    """Return the centres of a cover tree level with ``count`` nodes, or all distinct points if there are fewer."""
    centres = [points[0] if len(points) else np.zeros(points.shape[1])]
    min_dists = np.linalg.norm(points - centres[0], axis=1)
    while len(centres) < count and min_dists.any():
        centres.append(points[min_dists.argmax()])
        min_dists = np.minimum(min_dists, np.linalg.norm(points - centres[-1], axis=1))
    return np.array(centres)


class CoverTree:
    """A cover tree over integer vectors, with small leaves left unsplit.

    A node's centre is one of its points and is also the centre of its first child. The children cover its
    points at the next smaller scale, and their centres are separated by more than that scale.

    Attributes:
        order: Point indices grouped by leaf; node n contains ``order[starts[n]:starts[n] + sizes[n]]``.
        radii: Distance from each node's centre to its furthest point.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        self.reals = points.astype(np.float64)
        self.order = np.arange(len(points))
        dists = self._distances(self.reals, 0)
        nodes = [(0, 0, len(points))]
        radii = []
        child_ranges = []
        for centre, start, size in nodes:
            members = self.order[start : start + size]
            radii.append(dists[members].max())
            children = []
            if size > _LEAF_SIZE and radii[-1] > 0:
                children, assignments = self._cover(
                    members, centre, dists, radii[-1] / _BASE
                )
                members[:] = members[np.argsort(assignments, kind="stable")]
                counts = np.bincount(assignments)
                nodes += zip(children, start + np.cumsum(counts) - counts, counts)
            child_ranges.append((len(nodes) - len(children), len(children)))
        centres, self.starts, self.sizes = np.array(nodes).T
        self.first_children, self.child_counts = np.array(child_ranges).T
        self.centres = self.reals[centres]
        self.radii = np.array(radii)
        self.norms = np.linalg.norm(self.centres, axis=1)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all children of the given nodes."""
        return concat_ranges(self.first_children[nodes], self.child_counts[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points under the given nodes."""
        return self.order[concat_ranges(self.starts[nodes], self.sizes[nodes])]

    def _cover(
        self, members: np.ndarray, centre: int, dists: np.ndarray, scale: float
    ) -> tuple[list[int], np.ndarray]:
        """Select centres by farthest-first traversal until every member is within ``scale`` of one.

        Updates ``dists`` in place with each member's distance to its nearest centre.
        """
        vectors = self.reals[members]
        min_dists = dists[members]
        centres = [centre]
        assignments = np.zeros(len(members), np.int64)
        while min_dists[furthest := min_dists.argmax()] > scale:
            new_dists = self._distances(vectors, furthest)
            assignments[new_dists < min_dists] = len(centres)
            min_dists = np.minimum(min_dists, new_dists)
            centres.append(members[furthest])
        dists[members] = min_dists
        return centres, assignments

    @staticmethod
    def _distances(vectors: np.ndarray, origin: int) -> np.ndarray:
        differences = vectors - vectors[origin]
        return np.sqrt(np.einsum("ij,ij->i", differences, differences))


class DualSearch:
    """Dual-tree search for each query's top ``k`` data points by inner product, with ties broken by lowest index.

    Attributes:
        best: Indices of each query's top-k points, in descending score order.
        scores: Corresponding inner products, padded with ``NO_SCORE`` if there are fewer than ``k``.
        products: Number of point pairs scored after pruning.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        excluded: np.ndarray,
        thresholds: np.ndarray | int = NO_SCORE,
    ):
        """Run the search. ``excluded`` gives the index of a data point to skip for each query, or -1 for none.

        ``thresholds`` are the queries' kth-best scores from other searches. Points scoring below them may be pruned.
        """
        self._queries = queries
        self._data = data
        self._barred = excluded
        self._floors = np.full(len(excluded), thresholds)
        self.best = np.full((len(excluded), k), -1)
        self.products = 0
        self.scores = np.full((len(excluded), k), NO_SCORE)
        self._slack = (
            1e-9
            * (queries.norms[0] + queries.radii[0])
            * (data.norms[0] + data.radii[0])
        )

        stack = [(np.array([0]), np.array([0]))]
        while stack:
            query_node, candidates = stack.pop()
            query_idx = queries.members(query_node)
            is_leaf = queries.child_counts[query_node][0] == 0
            while True:
                candidates = self._unpruned(query_node, query_idx, candidates)
                should_descend = is_leaf | (
                    data.radii[candidates] > queries.radii[query_node]
                )
                expand_mask = should_descend & (data.child_counts[candidates] > 0)
                if not expand_mask.any():
                    break
                candidates = np.concatenate(
                    [candidates[~expand_mask], data.children(candidates[expand_mask])]
                )
            if is_leaf:
                for query_batch in np.array_split(
                    query_idx, -(-len(query_idx) // _LEAF_SIZE)
                ):
                    self._scan(query_batch, candidates)
            else:
                stack += [
                    (np.array([child]), candidates)
                    for child in queries.children(query_node)
                ]

    def _bounds(self, query_node: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product between points in ``query_node`` and each data node."""
        queries, data = self._queries, self._data
        centre = queries.centres[query_node[0]]
        norm = queries.norms[query_node]
        radius = queries.radii[query_node]
        return (
            data.centres[nodes] @ centre
            + radius * data.norms[nodes]
            + (norm + radius) * data.radii[nodes]
        )

    def _unpruned(
        self, query_node: np.ndarray, query_idx: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the data nodes that can match or exceed the queries' lowest kth-best score, highest bound first."""
        bounds = self._bounds(query_node, nodes)
        order = np.argsort(-bounds)
        return nodes[
            order[bounds[order] + self._slack >= self._floors[query_idx].min()]
        ]

    def _scan(self, query_idx: np.ndarray, leaves: np.ndarray) -> None:
        """Score leaves best-first in batches of increasing size, pruning separately for each query."""
        vectors = self._queries.reals[query_idx]
        data = self._data
        bounds = vectors @ data.centres[leaves].T + np.outer(
            np.linalg.norm(vectors, axis=1), data.radii[leaves]
        )
        pending = np.arange(len(leaves))
        batch_size = _FIRST_SCAN
        while (
            is_candidate := bounds[:, pending] + self._slack
            >= self._floors[query_idx, None]
        ).any():
            leaf_mask = is_candidate.any(axis=0)
            pending = pending[leaf_mask]
            is_candidate = is_candidate[:, leaf_mask]
            leaf_count = (
                np.searchsorted(np.cumsum(data.sizes[leaves[pending]]), batch_size) + 1
            )
            self._score(
                query_idx[is_candidate[:, :leaf_count].any(axis=1)],
                data.members(leaves[pending[:leaf_count]]),
            )
            pending = pending[leaf_count:]
            batch_size = 3 * batch_size

    def _exact_products(
        self, query_idx: np.ndarray, point_idx: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products using the fastest dtype that is safe for the vector norms."""
        left = self._queries.reals[query_idx]
        right = self._data.reals[point_idx]
        upper_bound = (
            np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
        )
        if upper_bound < 2**52:
            return (left @ right.T).astype(np.int64)
        left = self._queries.points[query_idx]
        right = self._data.points[point_idx]
        if upper_bound < 2**62:
            return left @ right.T
        products = left.astype(object) @ right.T.astype(object)
        products[self._barred[query_idx, None] == point_idx] = 0
        if np.abs(products).max() >= 2**63:
            raise OverflowError(
                "an inner product does not fit into 64 bits; quantize with a smaller scale"
            )
        return products.astype(np.int64)

    def _score(self, query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        scores = self._exact_products(query_idx, point_idx)
        self.products += scores.size
        scores[self._barred[query_idx, None] == point_idx] = NO_SCORE

        k = self.best.shape[1]
        thresholds = np.partition(
            np.hstack([self.scores[query_idx], scores]), -k, axis=1
        )[:, -k]
        rows, columns = np.nonzero(scores >= thresholds[:, None])
        candidate_idx = np.concatenate(
            [self.best[query_idx].ravel(), point_idx[columns]]
        )
        candidate_scores = np.concatenate(
            [self.scores[query_idx].ravel(), scores[rows, columns]]
        )
        rows = np.concatenate([np.repeat(np.arange(len(query_idx)), k), rows])
        order = np.lexsort((candidate_idx, ~candidate_scores, rows))
        top_k = order[
            np.searchsorted(rows[order], np.arange(len(query_idx)))[:, None]
            + np.arange(k)
        ]
        self.best[query_idx], self.scores[query_idx] = (
            candidate_idx[top_k],
            candidate_scores[top_k],
        )
        self._floors[query_idx] = np.maximum(self._floors[query_idx], thresholds)
