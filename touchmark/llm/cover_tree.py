"""Cover trees over a block of integer vectors, and dual-tree maximum inner product search (MIPS).

The search follows Curtin and Ram (2014). It traverses a query tree and a data tree together, and prunes a node pair
as soon as their centres and covering radii show that no point in the data node can improve any query's results.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

# The covering radius shrinks by SCALE_BASE at each level, or as far as MAX_CHILDREN children allow.
SCALE_BASE = 2.0
MAX_CHILDREN = 16
LEAF_SIZE = 48

_NO_SCORE = np.iinfo(np.int64).min
# Relative tolerance added to the floating-point bounds so that rounding never prunes a tie.
_TOLERANCE = 1e-9


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    differences = points - centre
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _concat_ranges(bounds: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by each (start, end) row."""
    sizes = bounds[:, 1] - bounds[:, 0]
    return np.repeat(bounds[:, 1] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of up to ``k`` largest values per row, breaking ties by lowest index."""
    if scores.shape[1] <= k:
        return np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    kth = np.partition(scores, -k)[:, -k, None]
    above, tied = scores > kth, scores == kth
    selected = above | (
        tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))
    )
    return np.nonzero(selected)[1].reshape(-1, k)


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree. Each node spans a contiguous range of vectors, centre first. Node 0 is the root.

    A node's first child shares its centre (nesting), every point lies within its node's radius (covering), and the
    centres of siblings are at least as far apart as their radii (separation).
    """

    ids: np.ndarray
    vectors: np.ndarray
    members: np.ndarray
    children: np.ndarray
    radius: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> CoverTree:
        """Build a tree from one or more vectors, selecting child centres by farthest-first traversal."""
        order = np.arange(len(ids))
        members = [(0, len(ids))]
        children = []
        radii = []
        for start, end in members:
            points = vectors[order[start:end]].astype(float)
            min_distances = _distances(points, points[0])
            assignments = np.zeros(len(points), int)
            radius = min_distances.max()
            first_child = len(members)
            if len(points) > LEAF_SIZE and radius > 0:
                for child in range(1, MAX_CHILDREN):
                    new_distances = _distances(points, points[min_distances.argmax()])
                    assignments[new_distances < min_distances] = child
                    min_distances = np.minimum(min_distances, new_distances)
                    if min_distances.max() <= radius / SCALE_BASE:
                        break
                order[start:end] = order[start:end][
                    np.lexsort((min_distances, assignments))
                ]
                ends = start + np.cumsum(np.bincount(assignments))
                members.extend(zip([start, *ends[:-1]], ends))
            children.append((first_child, len(members)))
            radii.append(radius)
        return cls(
            ids[order],
            vectors[order],
            np.array(members),
            np.array(children),
            np.array(radii),
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        return cls(**np.load(io.BytesIO(data)))

    @property
    def is_leaf(self) -> np.ndarray:
        return self.children[:, 0] == self.children[:, 1]


class DualTreeSearch:
    """Finds the top ``k`` inner products per query, excluding data with the same id. Ties go to the smaller id."""

    def __init__(self, queries: CoverTree, data: CoverTree, k: int) -> None:
        self._queries = queries
        self._data = data
        self._k = k
        self._is_leaf = data.is_leaf
        # Shorter vectors are implicitly zero-padded, so drop the extra dimensions. This can only shrink distances.
        dim = min(queries.vectors.shape[1], data.vectors.shape[1])
        self._query_norms, self._data_norms = (
            _distances(tree.vectors[:, :dim], 0.0) for tree in (queries, data)
        )
        score_bound = self._query_norms.max() * self._data_norms.max()
        if score_bound >= 2**62:
            raise OverflowError(
                "the inner products of these vectors may not fit in 64 bits"
            )
        exact_dtype = np.float64 if score_bound < 2**52 else np.int64
        self._query_vectors = queries.vectors[:, :dim].astype(exact_dtype)
        self._data_vectors = data.vectors[:, :dim].astype(exact_dtype)
        self._slack = _TOLERANCE * score_bound
        self._scores = np.full((len(queries.ids), k), _NO_SCORE)
        self._ids = np.zeros((len(queries.ids), k), np.int64)
        self.products = 0

        # Seed each query's kth score from the leaf centres so that pruning can start at the roots.
        self._offer_to_node(0, data.members[self._is_leaf, 0])
        self._descend()

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, data ids and scores of all matches."""
        has_score = self._scores != _NO_SCORE
        return (
            np.repeat(self._queries.ids, has_score.sum(axis=1)),
            self._ids[has_score],
            self._scores[has_score],
        )

    def _offer_to_node(self, node: int, points: np.ndarray) -> None:
        """Score a node's queries against unseen points, in batches since duplicates can exceed the leaf size."""
        start, end = self._queries.members[node]
        sorted_points = points[np.argsort(self._data.ids[points])]
        for batch_start in range(start, end, LEAF_SIZE):
            self._offer(
                slice(batch_start, min(batch_start + LEAF_SIZE, end)), sorted_points
            )

    def _offer(self, batch: slice, points: np.ndarray) -> None:
        scores = (self._query_vectors[batch] @ self._data_vectors[points].T).astype(
            np.int64
        )
        scores[self._queries.ids[batch, None] == self._data.ids[points]] = _NO_SCORE
        self.products += scores.size
        columns = _top_k_indices(scores, self._k)
        scores = np.hstack(
            [self._scores[batch], np.take_along_axis(scores, columns, 1)]
        )
        ids = np.hstack([self._ids[batch], self._data.ids[points[columns]]])
        top_k = np.lexsort((ids, ~scores))[:, : self._k]
        self._scores[batch], self._ids[batch] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)

    def _prune(
        self, node: int, frontier: np.ndarray, singly: bool = False
    ) -> np.ndarray:
        """Return the data nodes whose upper bound reaches the query node's lowest kth score, largest margin first.

        With ``singly``, each query in a leaf is checked individually, as a ball of radius 0 with its own kth score.
        """
        start, end = self._queries.members[node]
        kth_scores = self._scores[start:end, -1:]
        rows, query_radius = (
            (slice(start, end), 0)
            if singly
            else (slice(start, start + 1), self._queries.radius[node])
        )
        centres = self._data.members[frontier, 0]
        radii = self._data.radius[frontier]
        bounds = self._query_vectors[rows] @ self._data_vectors[centres].T + self._slack
        bounds += (
            query_radius * self._data_norms[centres]
            + radii * self._query_norms[rows, None]
            + query_radius * radii
        )
        margins = (bounds - (kth_scores if singly else kth_scores.min())).max(axis=0)
        return frontier[margins >= 0][np.argsort(-margins[margins >= 0])]

    def _descend(self) -> None:
        stack = [(0, np.array([0]))]
        while stack:
            node, frontier = stack.pop()
            frontier = self._prune(node, frontier)
            query_children = range(*self._queries.children[node])
            # Split the side with the larger radius first.
            is_larger = self._data.radius[frontier] > (
                self._queries.radius[node] if query_children else 0
            )
            split = is_larger & ~self._is_leaf[frontier]
            if split.any():
                stack.append(
                    (
                        node,
                        np.append(
                            frontier[~split],
                            _concat_ranges(self._data.children[frontier[split]]),
                        ),
                    )
                )
            elif query_children and len(frontier):
                stack.extend((child, frontier) for child in query_children)
            else:
                self._finish(node, frontier)

    def _finish(self, node: int, leaves: np.ndarray) -> None:
        """Score a query leaf against data leaves in growing batches, pruning the remaining leaves after each batch."""
        batch_size = MAX_CHILDREN
        while len(leaves):
            non_centre_ranges = self._data.members[leaves[:batch_size]] + (1, 0)
            self._offer_to_node(node, _concat_ranges(non_centre_ranges))
            leaves = self._prune(node, leaves[batch_size:], singly=True)
            batch_size = 8 * batch_size
