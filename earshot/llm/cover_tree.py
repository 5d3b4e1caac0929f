"""Cover tree index over a block of integer vectors, with dual-tree maximum inner product search.

The traversal and pruning bound follow Curtin and Ram, "Dual-tree fast exact max-kernel search"
(2014), with the inner product as the kernel.
"""

import io
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

# The covering radius shrinks by at least this factor from a node to its children.
BASE = 1.3
# Sentinel score for an unfilled top-k entry.
NO_SCORE = np.iinfo(np.int64).min
# Relative tolerance added to bounds, well above any floating-point rounding error.
TOLERANCE = 1e-9

# When points are roughly equidistant, each child would hold fewer points than this and computing
# bounds would cost more than scoring directly, so the node remains a leaf.
_MIN_ROWS_PER_CHILD = 8
_FIRST_ROWS_PER_MATCH = 8
_SCORES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree, with points ordered so each node covers a contiguous range.

    A node's centre is one of its points and is also the centre of its first child. Child centres
    are more than `radius / BASE` apart and cover the node within that distance. Node 0 is the root.
    """

    ids: np.ndarray
    points: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    # Half-open index ranges per node: its rows in `points`, and its children in the node arrays.
    rows: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> "CoverTree":
        """Build a tree breadth-first from one or more points."""
        coords = points.astype(np.float64)
        order = np.arange(len(points))
        nodes = [
            (int(np.argmin(distances(coords, coords.mean(axis=0)))), 0, len(points))
        ]
        radii, children = [], []
        while len(radii) < len(nodes):
            centre, start, end = nodes[len(radii)]
            members, first_child = order[start:end].copy(), len(nodes)
            radius = distances(coords[members], coords[centre]).max()
            if len(members) > leaf_rows and radius > 0:
                seed = int(np.flatnonzero(members == centre)[0])
                limit = max(len(members) // _MIN_ROWS_PER_CHILD, _MIN_ROWS_PER_CHILD)
                net, labels, net_radius = greedy_net(
                    coords[members], seed, radius / BASE, limit
                )
                if net_radius <= radius / BASE:
                    order[start:end] = members[np.argsort(labels, kind="stable")]
                    spans = pairwise(start + np.cumsum([0, *np.bincount(labels)]))
                    nodes += [
                        (members[row], *span)
                        for row, span in zip(net, spans, strict=True)
                    ]
            radii.append(radius)
            children.append((first_child, len(nodes)))
        node_table = np.array(nodes)
        downcast = points.astype(
            np.min_scalar_type(-int(np.abs(points).max(initial=0)) - 1)
        )
        node_arrays = np.array(radii), node_table[:, 1:], np.array(children)
        return cls(ids[order], downcast[order], coords[node_table[:, 0]], *node_arrays)

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        """Deserialize a tree produced by `to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree to bytes."""
        buffer = io.BytesIO()
        np.savez(
            buffer, **{name: getattr(self, name) for name in self.__dataclass_fields__}
        )
        return buffer.getvalue()

    @cached_property
    def norms(self) -> np.ndarray:
        """The L2 norm of each node's centre."""
        return np.linalg.norm(self.centres, axis=1)

    @cached_property
    def is_leaf(self) -> np.ndarray:
        """A boolean mask of the leaf nodes."""
        return self.children[:, 0] == self.children[:, 1]


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point to `centre`."""
    deltas = points - centre
    return np.sqrt(np.einsum("ij,ij->i", deltas, deltas))


def greedy_net(
    points: np.ndarray, start: int, radius: float, max_centres: int
) -> tuple[list[int], np.ndarray, float]:
    """Select centres farthest-first until all points are within `radius`, up to `max_centres`.

    Returns the centres' row indices, each point's nearest-centre index, and the covering radius.
    """
    centre_rows = [start]
    labels = np.zeros(len(points), np.int64)
    min_distances = distances(points, points[start])
    while len(centre_rows) < max_centres and min_distances.max() > radius:
        centre_rows.append(int(np.argmax(min_distances)))
        new_distances = distances(points, points[centre_rows[-1]])
        labels[new_distances < min_distances] = len(centre_rows) - 1
        min_distances = np.minimum(min_distances, new_distances)
    return centre_rows, labels, min_distances.max()


def score_bound(centre_product, query_norm, query_radius, data_norm, data_radius):
    """Return an upper bound on the inner product between points in a query ball and a data ball.

    `centre_product` is the inner product of the centres. Accepts scalars, arrays or Spark columns.
    """
    magnitude = (query_norm + query_radius) * (data_norm + data_radius)
    return centre_product + magnitude * (1 + TOLERANCE) - query_norm * data_norm


class DualTreeSearch:
    """Track the top `k` matches for each point in a query tree across the visited data trees.

    `floors` holds a lower bound on each query's k-th best score.
    """

    def __init__(self, queries: CoverTree, k: int, skip_own_id: bool, floors=None):
        self._queries = queries
        self._k = k
        self._skip_own_id = skip_own_id
        count = len(queries.ids)
        self._scores = np.full((count, k), NO_SCORE)
        self._ids = np.zeros((count, k), np.int64)
        self.floors = (
            np.full(count, NO_SCORE) if floors is None else np.array(floors, np.int64)
        )
        self.pairs_scored = 0

    def visit(self, data: CoverTree) -> None:
        """Search a data tree and merge its matches into the current top k."""
        self._descend(0, data, np.array([0]))

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ID, data ID and score of each match."""
        filled = self._scores > NO_SCORE
        return (
            self._queries.ids[np.nonzero(filled)[0]],
            self._ids[filled],
            self._scores[filled],
        )

    def _descend(self, query_node: int, data: CoverTree, nodes: np.ndarray) -> None:
        """Expand the query node or the unpruned data nodes, whichever has the larger radius."""
        queries = self._queries
        query_radius = 0 if queries.is_leaf[query_node] else queries.radii[query_node]
        row_budget = _FIRST_ROWS_PER_MATCH * self._k
        while len(nodes := self._promising(query_node, data, nodes)):
            expand = ~data.is_leaf[nodes] & (data.radii[nodes] >= query_radius)
            if expand.any():
                nodes = np.append(
                    nodes[~expand], _expand_ranges(data.children[nodes[expand]])
                )
            elif queries.is_leaf[query_node]:
                # Score the best candidate leaves first: raising the k-th scores may prune the rest.
                num_leaves = (
                    np.searchsorted(np.cumsum(np.diff(data.rows[nodes])), row_budget)
                    + 1
                )
                self._score(
                    query_node, data, _expand_ranges(data.rows[nodes[:num_leaves]])
                )
                nodes = nodes[num_leaves:]
                row_budget = 4 * row_budget
            else:
                for child in range(*queries.children[query_node]):
                    self._descend(child, data, nodes)
                return

    def _promising(
        self, query_node: int, data: CoverTree, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the data nodes that could reach the query node's lowest k-th score, best first."""
        queries = self._queries
        products = data.centres[nodes] @ queries.centres[query_node]
        query_ball = queries.norms[query_node], queries.radii[query_node]
        bounds = score_bound(
            products, *query_ball, data.norms[nodes], data.radii[nodes]
        )
        is_candidate = bounds >= self.floors[slice(*queries.rows[query_node])].min()
        return nodes[is_candidate][np.argsort(-products[is_candidate], kind="stable")]

    def _score(self, query_node: int, data: CoverTree, rows: np.ndarray) -> None:
        """Score every query in a leaf against the given data rows."""
        query_rows = slice(*self._queries.rows[query_node])
        # float64 multiplication is much faster, and is exact as long as no sum exceeds 2 ** 53.
        bound = (self._queries.norms[0] + self._queries.radii[0]) * (
            data.norms[0] + data.radii[0]
        )
        dtype = np.float64 if bound < 2.0**52 else np.int64
        points = self._queries.points[query_rows].astype(dtype)
        batch_size = max(_SCORES_PER_BATCH // len(points), self._k)
        for start in range(0, len(rows), batch_size):
            batch_rows = rows[start : start + batch_size]
            scores = (points @ data.points[batch_rows].astype(dtype).T).astype(np.int64)
            self.pairs_scored += scores.size
            if self._skip_own_id:
                scores[self._queries.ids[query_rows, None] == data.ids[batch_rows]] = (
                    NO_SCORE
                )
            self._merge(query_rows, data.ids[batch_rows], scores)

    def _merge(self, query_rows: slice, ids: np.ndarray, scores: np.ndarray) -> None:
        count, k = len(scores), self._k
        is_candidate = scores >= self.floors[query_rows, None]
        if np.count_nonzero(is_candidate) > 2 * count * k:
            is_candidate &= scores >= np.partition(scores, -k, axis=1)[:, -k, None]
        query_idx, data_idx = np.nonzero(is_candidate)
        all_queries = np.append(np.repeat(np.arange(count), k), query_idx)
        all_scores = np.append(self._scores[query_rows], scores[query_idx, data_idx])
        all_ids = np.append(self._ids[query_rows], ids[data_idx])
        order = np.lexsort((all_ids, ~all_scores, all_queries))
        top_k = order[
            np.searchsorted(all_queries[order], np.arange(count))[:, None]
            + np.arange(k)
        ]
        self._scores[query_rows], self._ids[query_rows] = (
            all_scores[top_k],
            all_ids[top_k],
        )
        self.floors[query_rows] = np.maximum(
            self.floors[query_rows], self._scores[query_rows, -1]
        )


def _expand_ranges(ranges: np.ndarray) -> np.ndarray:
    """Expand half-open ranges into a flat array of indices."""
    lengths = ranges[:, 1] - ranges[:, 0]
    return np.repeat(ranges[:, 1] - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )
