"""Cover trees over unit vectors, with dual-tree traversal (Beygelzimer et al., 2006)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from larder.llm import batches

# Slack on the distance bounds, so that borderline pairs are decided by their own cosine similarity
# and never by rounding error in a bound.
_DISTANCE_TOLERANCE = 1e-6
_DENSE_PAIR_THRESHOLD = 1 << 12
_LARGE_NODE_POINTS = 128
_PAIRS_PER_BATCH = 1 << 12
_ROWS_PER_BATCH = 64

# Left-tree nodes, right-tree nodes, and the cosine similarities of their centres.
NodePairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class CoverTree:
    """A hierarchy of nested balls whose radius halves at each level.

    A node's children cover its points within half its scale, their centres are separated by more
    than that, and the first child shares the node's centre. Points are stored in depth-first order:
    node ``i`` holds ``size[i]`` points starting with its centre at ``first[i]``, and ``order`` maps
    them back to input indices. A point with a non-zero entry in ``point_radii`` represents a ball
    of that radius. A leaf is treated as its own only child.
    """

    def __init__(self, points: np.ndarray, point_radii: np.ndarray):
        self.order = np.arange(len(points))
        nodes = [(0, len(points))]
        radii = []
        children = []
        for index, (start, size) in enumerate(nodes):
            members = self.order[start : start + size]
            if size == 1:
                radii.append(point_radii[members[0]])
                children.append((index, 1))
                continue
            distances = np.linalg.norm(points[members] - points[members[0]], axis=1)
            radii.append((distances + point_radii[members]).max())
            assignments = _assign_to_centres(points[members], distances.max())
            sort_order = np.argsort(assignments, kind="stable")
            members[:] = members[sort_order]
            child_slices = batches.equal_value_slices(assignments[sort_order])
            children.append((len(nodes), len(child_slices)))
            nodes.extend(
                (start + child.start, child.stop - child.start)
                for child in child_slices
            )

        self.points = points[self.order]
        self.radius = np.array(radii)
        self.first, self.size = np.array(nodes).T
        self.first_child, self.children = np.array(children).T

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points.take(self.first[nodes], axis=0)

    def descend(self, node: int, radius: float) -> np.ndarray:
        """Return the topmost descendants that are leaves or large clusters of at most ``radius``."""
        results, frontier = [], np.array([node])
        while len(frontier):
            children = batches.concat_ranges(
                self.first_child[frontier], self.children[frontier]
            )
            is_dense = (self.radius[children] <= radius) & (
                self.size[children] >= _LARGE_NODE_POINTS
            )
            is_terminal = is_dense | (self.size[children] == 1)
            results.append(children[is_terminal])
            frontier = children[~is_terminal]
        return np.concatenate(results)

    def points_and_centres(self, nodes: np.ndarray) -> np.ndarray:
        """Return two rows: the point indices of the non-leaf ``nodes``, and each point's centre."""
        nodes = np.unique(nodes[self.size[nodes] > 1])
        starts = self.first[nodes]
        sizes = self.size[nodes]
        return np.array(
            [batches.concat_ranges(starts, sizes), np.repeat(starts, sizes)]
        )

    def sum_over_points(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """For each point, sum the ``values`` of the ``nodes`` that contain it."""
        deltas = np.zeros(len(self.points) + 1, np.int64)
        np.add.at(deltas, self.first[nodes], values)
        np.subtract.at(deltas, self.first[nodes] + self.size[nodes], values)
        return deltas.cumsum()[:-1]


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs in which every point pair has a cosine similarity of at least ``threshold``.

    Each matching point pair belongs to exactly one yielded node pair. A node pair is pruned if its
    centres are too far apart for any points within the covering radii to match, and accepted
    without descending if all must match. Points that represent balls are paired if any vectors
    within those balls could match.
    """
    reach = math.sqrt(2 - 2 * threshold)
    stack = [
        iter(
            [
                _with_centre_cosines(
                    left, right, np.zeros(1, np.int64), np.zeros(1, np.int64)
                )
            ]
        )
    ]
    while stack:
        if (pairs := next(stack[-1], None)) is None:
            stack.pop()
            continue
        a, b, cosines = pairs
        if left is right:
            cosines[a == b] = 1
        distances = np.sqrt(np.maximum(2 - 2 * cosines, 0))
        radius_sum = left.radius[a] + right.radius[b]
        may_match = distances - radius_sum <= reach + _DISTANCE_TOLERANCE
        is_leaf_pair = (left.size[a] == 1) & (right.size[b] == 1)
        is_leaf_match = np.where(radius_sum > 0, may_match, cosines >= threshold)
        accepted = np.where(
            is_leaf_pair,
            is_leaf_match,
            distances + radius_sum <= reach - _DISTANCE_TOLERANCE,
        )
        yield a[accepted], b[accepted]
        undecided = may_match & ~accepted & ~is_leaf_pair
        stack.append(_iter_child_pairs(left, right, a[undecided], b[undecided], reach))


def _assign_to_centres(points: np.ndarray, max_distance: float) -> np.ndarray:
    """Assign each point to the first centre covering it at the next scale below ``max_distance``."""
    if max_distance < _DISTANCE_TOLERANCE:
        return np.arange(len(points))
    scale = 2.0 ** (math.ceil(math.log2(max_distance * 0.99)) - 1)
    assignments = np.full(len(points), -1)
    for start in range(0, len(points), _ROWS_PER_BATCH):
        uncovered = start + np.flatnonzero(
            assignments[start : start + _ROWS_PER_BATCH] < 0
        )
        coverage = points[uncovered] @ points.T >= 1 - scale**2 / 2
        for point, is_covered in zip(uncovered, coverage, strict=True):
            if assignments[point] < 0:
                assignments[is_covered & (assignments < 0)] = assignments[point] = point
    return assignments


def _with_centre_cosines(
    left: CoverTree, right: CoverTree, a: np.ndarray, b: np.ndarray
) -> NodePairs:
    return a, b, np.einsum("ij,ij->i", left.centres(a), right.centres(b))


def _iter_child_pairs(
    left: CoverTree, right: CoverTree, a: np.ndarray, b: np.ndarray, reach: float
) -> Iterator[NodePairs]:
    """Yield the child pairs of nodes ``a`` and ``b`` in batches of bounded size."""
    counts = left.children[a] * right.children[b]
    is_dense = counts >= _DENSE_PAIR_THRESHOLD
    for i, j in zip(a[is_dense], b[is_dense], strict=True):
        yield from _unpruned_children(left, right, i, j, reach)
    a = a[~is_dense]
    b = b[~is_dense]
    counts = counts[~is_dense]
    for batch in batches.slices_by_size(counts, _PAIRS_PER_BATCH):
        i = np.repeat(a[batch], counts[batch])
        j = np.repeat(b[batch], counts[batch])
        row, column = np.divmod(
            batches.concat_ranges(0, counts[batch]), right.children[j]
        )
        yield _with_centre_cosines(
            left, right, left.first_child[i] + row, right.first_child[j] + column
        )


def _unpruned_children(
    left: CoverTree, right: CoverTree, i: int, j: int, reach: float
) -> Iterator[NodePairs]:
    """Prune the descendant pairs of two high-fanout nodes with a matrix product; yield the rest.

    For unit vectors, ``|x - y| <= r + s`` is equivalent to ``x.y + r s + (r^2 + s^2) / 2 >= 1``.
    A child whose radius exceeds the distance threshold ``reach`` is rarely pruned or accepted as a
    whole, and doing so saves little for a child with few points, so both are expanded into their
    own children.
    """
    a = left.descend(i, reach)
    b = right.descend(j, reach)
    r = left.radius[a] + reach + _DISTANCE_TOLERANCE
    s = right.radius[b]
    left_matrix = np.column_stack([left.centres(a), r, r * r / 2, np.ones(len(a))])
    right_matrix = np.column_stack([right.centres(b), s, np.ones(len(b)), s * s / 2])
    for start in range(0, len(a), _ROWS_PER_BATCH):
        scores = left_matrix[start : start + _ROWS_PER_BATCH] @ right_matrix.T
        if len(unpruned := np.flatnonzero(scores >= 1)):
            row, column = np.divmod(unpruned + start * len(b), len(b))
            yield a[row], b[column], scores.take(unpruned) - (
                r[row] + s[column]
            ) ** 2 / 2
