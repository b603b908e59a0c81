"""Array-backed boosted trees for vectorised scoring of row batches within a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import numpy as np

from larder.columns import CLASSES

LAST_BIN = 255

_SPLITS_PER_BRANCH = 11

_gauss_legendre = cache(np.polynomial.legendre.leggauss)


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees of equal depth, one per class and round, interleaved by class.

    Node ``i`` has children ``2i + 1`` and ``2i + 2``. A row goes right if its bin for ``feature``
    exceeds the threshold ``last_left``; an unsplit node sends every row left.
    ``value`` and ``cover`` (the training weight) are stored per leaf.
    """

    feature: np.ndarray
    last_left: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def unsplit(cls, num_trees: int, depth: int) -> TreeEnsemble:
        node_shape = (num_trees, 2**depth - 1)
        leaf_shape = (num_trees, 2**depth)
        thresholds = np.full(node_shape, LAST_BIN, np.uint8)
        return cls(
            np.zeros(node_shape, np.int32),
            thresholds,
            np.zeros(leaf_shape),
            np.zeros(leaf_shape),
        )

    def __len__(self) -> int:
        return len(self.value)

    def __getitem__(self, part: slice) -> TreeEnsemble:
        return TreeEnsemble(
            self.feature[part], self.last_left[part], self.value[part], self.cover[part]
        )

    @property
    def depth(self) -> int:
        return self.feature.shape[1].bit_length()

    def leaves(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every row's leaf index for each tree. ``bins`` has shape (features, rows)."""
        # With a leaf limit, most nodes of a deep tree are unsplit and need no evaluation.
        if 4 * np.count_nonzero(self.last_left < LAST_BIN) < self.last_left.size:
            for tree in range(len(self)):
                yield np.broadcast_to(self._leaf_below(bins, tree, 0), bins.shape[1])
            return
        for goes_right in self._turns(bins):
            leaf = goes_right[len(goes_right) // 2 :]
            for height in range(1, self.depth):
                left, right = leaf[0::2], leaf[1::2] + 2**height
                leaf = (
                    left
                    + (right - left) * goes_right[len(left) - 1 : 2 * len(left) - 1]
                )
            yield leaf[0]

    def margins(self, bins: np.ndarray) -> np.ndarray:
        """Return the summed leaf values, with shape (classes, rows)."""
        margins = np.zeros((len(CLASSES), bins.shape[1]))
        for tree, leaf in enumerate(self.leaves(bins)):
            margins[tree % len(CLASSES)] += self.value[tree].take(leaf)
        return margins

    def of_class(self, class_idx: int) -> TreeEnsemble:
        return self[class_idx :: len(CLASSES)]

    def expected_value(self) -> float:
        weights = self.cover / np.maximum(self.cover.sum(axis=1, keepdims=True), 1e-300)
        return float((self.value * weights).sum())

    def shapley_values(self, bins: np.ndarray) -> np.ndarray:
        """Compute exact path-dependent SHAP values of the ensemble, with shape (features, rows).

        The contribution of two sibling leaves depends only on a row's decisions at their ancestor
        nodes, so it is precomputed per decision pattern (Yang, "Fast TreeSHAP", 2021).
        Tables are summed per branch first, so each row needs one lookup per feature in a branch.
        """
        levels = np.arange(self.depth)
        shap_values = np.zeros(bins.shape)
        ancestors = (
            (np.arange(2**self.depth)[:, None] >> (self.depth - levels)) + 2**levels - 1
        )
        for tree, cover in enumerate(self.cover):
            features = self.feature[tree]
            thresholds = self.last_left[tree]
            path_features = features[ancestors]
            tables = _build_leaf_shap_tables(path_features, cover, self.value[tree])
            for splits, pairs in _iter_branches(
                ancestors, thresholds < LAST_BIN, cover
            ):
                decision_bits = np.zeros(bins.shape[1], np.uint16)
                for node in splits:
                    decision_bits += decision_bits
                    decision_bits += bins[features[node]] > thresholds[node]
                lookup_idx = decision_bits.astype(np.intp)
                patterns = dict(
                    zip(
                        pairs,
                        _encode_path_patterns(ancestors[::2][pairs], splits),
                        strict=True,
                    )
                )
                for feature, contributions in _build_branch_tables(
                    path_features, tables, patterns
                ).items():
                    shap_values[feature] += contributions.take(lookup_idx, mode="clip")
        return shap_values

    def _leaf_below(self, bins: np.ndarray, tree: int, node: int) -> np.ndarray:
        """Return the leaf each row reaches from ``node``, or a scalar if there are no splits."""
        num_internal_nodes = self.feature.shape[1]
        if node >= num_internal_nodes:
            return np.uint8(node - num_internal_nodes)
        left = self._leaf_below(bins, tree, 2 * node + 1)
        if (threshold := self.last_left[tree, node]) == LAST_BIN:
            return left
        goes_right = (bins[self.feature[tree, node]] > threshold).view(np.uint8)
        return left + (self._leaf_below(bins, tree, 2 * node + 2) - left) * goes_right

    def _turns(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's split decisions, with shape (nodes, rows) and 1 meaning right.

        Evaluating every node on whole byte columns is faster than traversing the tree per row.
        """
        for features, thresholds in zip(self.feature, self.last_left, strict=True):
            yield (bins[features] > thresholds[:, None]).view(np.uint8)


def _iter_branches(
    ancestors: np.ndarray, is_split: np.ndarray, cover: np.ndarray
) -> Iterator[tuple[list[int], list[int]]]:
    """Group adjacent leaf pairs into size-limited branches and yield (split nodes, leaf pairs)."""
    splits, pairs = set(), []
    for pair in np.flatnonzero(cover.reshape(-1, 2).any(axis=1)).tolist():
        path = ancestors[2 * pair]
        path_splits = set(path[is_split[path]].tolist())
        if len(splits | path_splits) > _SPLITS_PER_BRANCH:
            yield sorted(splits), pairs
            splits, pairs = set(), []
        splits |= path_splits
        pairs.append(pair)
    if splits:
        yield sorted(splits), pairs


@cache
def _enumerate_split_decisions(splits: int) -> np.ndarray:
    """Return all left/right decision combinations, with shape (splits, 2**splits).

    The first split is the most significant bit.
    """
    return np.indices([2] * splits, np.float32).reshape(splits, -1)


def _encode_path_patterns(paths: np.ndarray, splits: list[int]) -> np.ndarray:
    """Encode each path's decisions as a bit pattern, for every decision combination at ``splits``."""
    bit_values = 2 ** np.arange(paths.shape[1], dtype=np.float32)[::-1]
    return (
        bit_values
        @ (paths[:, :, None] == splits)
        @ _enumerate_split_decisions(len(splits))
    ).astype(np.intp)


def _build_branch_tables(
    path_features: np.ndarray, tables: np.ndarray, patterns: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Sum the SHAP contributions of the leaf pairs in ``patterns`` into one table per feature."""
    in_branch = np.zeros((len(tables) // 2, 2), bool)
    totals = {}
    in_branch[list(patterns)] = True
    for features, table, pattern in _iter_shap_lookups(
        path_features, tables, patterns, in_branch
    ):
        lookup_values = table.take(pattern, axis=1, mode="clip")
        for feature, contributions in zip(
            features.tolist(), lookup_values, strict=True
        ):
            totals[feature] = (
                totals[feature] + contributions if feature in totals else contributions
            )
    return totals


def _iter_shap_lookups(
    path_features: np.ndarray,
    tables: np.ndarray,
    patterns: dict[int, np.ndarray],
    cover: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (features, per-feature tables, lookup indices) for groups of up to four adjacent leaves.

    Sibling leaf pairs share all path steps but the last, so one lookup covers both pairs.
    """
    nonempty_pairs = np.flatnonzero(cover.reshape(-1, 2).any(axis=1)).tolist()
    for _, (pair, *siblings) in groupby(nonempty_pairs, lambda pair: pair // 2):
        features = path_features[2 * pair]
        pattern = patterns[pair].astype(np.intp)
        table = tables[2 * pair] + tables[2 * pair + 1]
        for sibling in siblings:
            left, right = np.broadcast_arrays(
                table.reshape(len(table), -1, 2, 1),
                (tables[2 * sibling] + tables[2 * sibling + 1]).reshape(
                    len(table), -1, 1, 2
                ),
            )
            features = np.append(features, path_features[2 * sibling, -1])
            table = np.concatenate([left[:-1] + right[:-1], left[-1:], right[-1:]])
            pattern += pattern + (patterns[sibling] & 1)
        table = table.reshape(len(features), -1)
        # Unsplit steps, and steps merged into an earlier one on the same feature, contribute zero.
        is_nonzero = table.any(axis=1)
        yield features[is_nonzero], table[is_nonzero], pattern


def _build_leaf_shap_tables(
    path_features: np.ndarray, cover: np.ndarray, leaf_values: np.ndarray
) -> np.ndarray:
    """Precompute a tree's SHAP values, with shape (leaves, path steps, decision patterns).

    The Shapley weights are an integral over the probability that each other feature is in the
    coalition. The integrand is a polynomial, so Gauss-Legendre quadrature is exact with few points.
    """
    leaves = np.flatnonzero(cover)
    depth = path_features.shape[1]
    cover_ratios = np.ones((len(leaves), depth))
    for height in range(depth):
        parent_cover = cover[0::2] + cover[1::2]
        cover_ratios[:, -1 - height], cover = (
            cover[leaves >> height] / parent_cover[leaves >> (height + 1)],
            parent_cover,
        )

    # Merge all path steps on the same feature into the first one.
    same_feature = path_features[leaves, :, None] == path_features[leaves, None, :]
    merge_mask = (
        same_feature & (same_feature.argmax(axis=2) == np.arange(depth))[:, :, None]
    )
    # Exclude unsplit nodes, where no row can diverge from the path.
    feature_bits = (merge_mask & (cover_ratios[:, None] < 1)) @ 2 ** np.arange(depth)[
        ::-1
    ]
    cover_ratios = np.where(merge_mask, cover_ratios[:, None], 1).prod(
        axis=2, keepdims=True
    )
    mismatch_bits = leaves[:, None] ^ np.arange(2**depth)
    delta = (feature_bits[:, :, None] & mismatch_bits[:, None] == 0) - cover_ratios

    integral = np.zeros(delta.shape)
    for point, weight in zip(*_gauss_legendre((depth + 1) // 2), strict=True):
        factors = cover_ratios + delta * ((point + 1) / 2)
        integral += weight / 2 * factors.prod(axis=1, keepdims=True) / factors
    tables = np.zeros((len(leaf_values), *delta.shape[1:]))
    tables[leaves] = leaf_values[leaves, None, None] * delta * integral
    return tables
