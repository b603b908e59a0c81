"""Distributed training of random forest trees over partitioned rows.

Large nodes are split level by level using class histograms computed per partition. For the many
small nodes below them, the histograms would be larger than the data, so their rows are shuffled
instead and one task builds each subtree (Panda, Herbach, Basu and Bayardo, "PLANET", 2009).

Counts are integers and all sampling is hash-based, so the trees do not depend on the partitioning.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD

from larder.columns import CLASSES
from larder.models.histograms import Block, _deterministic_uniform
from larder.models.trees import LAST_BIN

# Maximum size of a single-task subtree, as a row count and as a fraction of the tree's sample.
SUBTREE_ROWS = 2**18
SUBTREE_FRACTION = 1 / 8
# Trees are built in batches to keep the shuffle data on disk within this limit per task.
SHUFFLED_BYTES_PER_TASK = 512 << 20

_PARTITION_BYTES = 64 << 20
_NUM_CLASSES = len(CLASSES)
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(n)) for n in range(18)])

# Node ``i`` has children ``2i + 1`` and ``2i + 2``; ``sides`` holds their row counts per class.
# An unsplit node sends all rows left.
SPLIT_DTYPE = np.dtype(
    [
        ("node", "i8"),
        ("feature", "i2"),
        ("last_left", "u1"),
        ("sides", "i8", (2, _NUM_CLASSES)),
    ]
)

# Maps a tree index to its splits so far and the frontier nodes to process next.
SplitRequests = dict[int, tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TreeBuilder:
    """Builds trees on bootstrap samples, using Gini splits over sqrt(features) candidates."""

    features: int
    bins: int
    depth: int
    class_weights: np.ndarray
    seed: int

    def grow(self, blocks: RDD, count: int, trees: int) -> Iterator[np.ndarray]:
        """Yield the splits of each tree, given persisted blocks with ``count`` rows in total."""
        max_subtree_rows = min(SUBTREE_ROWS, count * SUBTREE_FRACTION)
        top_splits = self._tops(blocks, trees, max_subtree_rows)
        bytes_per_tree = count * (1 - _POISSON_CDF[0]) * (self.features + 2)
        batch_size = max(
            1, int(SHUFFLED_BYTES_PER_TASK * blocks.getNumPartitions() / bytes_per_tree)
        )
        for batch_start in range(0, trees, batch_size):
            wanted = {}
            for tree in range(batch_start, min(batch_start + batch_size, trees)):
                nodes, sizes, is_splittable = self._children(top_splits[tree])
                wanted[tree] = (
                    top_splits[tree],
                    nodes[is_splittable & (sizes <= max_subtree_rows)],
                )
            num_cores = blocks.context.defaultParallelism
            num_partitions = num_cores * math.ceil(
                len(wanted) * bytes_per_tree / _PARTITION_BYTES / num_cores
            )
            grouped_rdd = blocks.flatMap(partial(self._pieces, wanted)).groupByKey(
                num_partitions
            )
            subtrees_rdd = grouped_rdd.map(self._subtree)
            splits_by_tree = {tree: [top_splits[tree]] for tree in wanted}
            for tree, splits in subtrees_rdd.collect():
                splits_by_tree[tree].append(splits)
            subtrees_rdd.cleanShuffleDependencies(blocking=True)
            yield from map(np.concatenate, splits_by_tree.values())

    def _tops(
        self, blocks: RDD, trees: int, max_subtree_rows: float
    ) -> list[np.ndarray]:
        """Return each tree's splits for the root and all nodes larger than ``max_subtree_rows``."""
        top_splits = [np.zeros(0, SPLIT_DTYPE)] * trees
        wanted = {
            tree: (tree_splits, np.zeros(1, np.int64))
            for tree, tree_splits in enumerate(top_splits)
        }
        while wanted:
            partial_counts_rdd = blocks.mapPartitions(partial(self._counts, wanted))
            counts_rdd = partial_counts_rdd.reduceByKey(
                operator.add, blocks.getNumPartitions()
            )
            level_splits = counts_rdd.map(partial(self._top_splits, wanted)).collect()
            wanted = {}
            for tree, splits in level_splits:
                top_splits[tree] = np.concatenate([top_splits[tree], splits])
                nodes, sizes, is_splittable = self._children(splits)
                if len(
                    large_nodes := nodes[is_splittable & (sizes > max_subtree_rows)]
                ):
                    wanted[tree] = top_splits[tree], large_nodes
        return top_splits

    def _counts(
        self, wanted: SplitRequests, blocks: Iterable[Block]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each tree's histogram of sampled rows by candidate feature, bin, class and node."""
        blocks = list(blocks)
        for tree, (tree_splits, nodes) in wanted.items():
            candidates = self._drawn_features(tree, nodes)
            counts = np.zeros((len(candidates), self.bins * _NUM_CLASSES, len(nodes)))
            for block in blocks:
                for node_idx, (rows, weights) in enumerate(
                    _iter_sampled_rows(block, tree, tree_splits, nodes)
                ):
                    buckets = block.bins[candidates[:, node_idx]].take(
                        rows, axis=1
                    ) * np.int16(_NUM_CLASSES)
                    buckets += block.labels.take(rows) - CLASSES[0]
                    for histogram, feature_buckets in zip(counts, buckets, strict=True):
                        histogram[:, node_idx] += np.bincount(
                            feature_buckets, weights, len(histogram)
                        )
            yield tree, counts.reshape(
                len(candidates), self.bins, _NUM_CLASSES, len(nodes)
            )

    def _top_splits(
        self, wanted: SplitRequests, tree_counts: tuple
    ) -> tuple[int, np.ndarray]:
        tree, counts = tree_counts
        _, nodes = wanted[tree]
        return tree, self._best_splits(nodes, self._drawn_features(tree, nodes), counts)

    def _pieces(
        self, wanted: SplitRequests, block: Block
    ) -> Iterator[tuple[tuple[int, int], tuple]]:
        """Yield the bins, labels and weights of the block's sampled rows, keyed by (tree, node)."""
        row_major_bins = np.ascontiguousarray(block.bins.T)
        for tree, (tree_splits, nodes) in wanted.items():
            samples = _iter_sampled_rows(block, tree, tree_splits, nodes)
            for node, (rows, weights) in zip(nodes.tolist(), samples, strict=True):
                if len(rows):
                    chunk = (
                        row_major_bins.take(rows, axis=0),
                        block.labels.take(rows),
                        weights.astype("u1"),
                    )
                    yield (tree, node), chunk

    def _subtree(
        self, group: tuple[tuple[int, int], Iterable[tuple]]
    ) -> tuple[int, np.ndarray]:
        """Build the subtree rooted at one node from its shuffled row chunks."""
        (tree, root), chunks = group
        bins, labels, weights = map(np.concatenate, zip(*chunks, strict=True))
        flat_bins = bins.ravel()
        row_offsets = np.arange(len(bins)) * self.features
        labels = labels.astype(np.intp) - CLASSES[0]
        weights = weights.astype(np.float64)
        nodes = np.array([root])
        node_idx = np.zeros(len(bins), np.intp)
        level_splits = []
        while len(nodes):
            candidates = self._drawn_features(tree, nodes)
            bin_stride = np.intp(_NUM_CLASSES * len(nodes))
            counts = np.zeros((len(candidates), self.bins * bin_stride))
            bucket_offsets = labels * len(nodes) + node_idx
            for histogram, feature in zip(counts, candidates, strict=True):
                np.add.at(
                    histogram,
                    flat_bins.take(row_offsets + feature.take(node_idx)) * bin_stride
                    + bucket_offsets,
                    weights,
                )
            counts = counts.reshape(
                len(candidates), self.bins, _NUM_CLASSES, len(nodes)
            )
            level_splits.append(splits := self._best_splits(nodes, candidates, counts))

            children, _, is_splittable = self._children(splits)
            split_feature_bins = flat_bins.take(
                row_offsets + splits["feature"].take(node_idx)
            )
            child_idx = 2 * node_idx + (
                split_feature_bins > splits["last_left"].take(node_idx)
            )
            active_rows = np.flatnonzero(is_splittable.take(child_idx))
            row_offsets = row_offsets.take(active_rows)
            labels = labels.take(active_rows)
            weights = weights.take(active_rows)
            nodes = children[is_splittable]
            node_idx = (is_splittable.cumsum() - 1).take(child_idx.take(active_rows))
        return tree, np.concatenate(level_splits)

    def _drawn_features(self, tree: int, nodes: np.ndarray) -> np.ndarray:
        """Sample the candidate split features of each node, with shape (candidates, nodes)."""
        rng = np.random.default_rng([self.seed % 2**64, tree])
        feature_seeds = rng.integers(2**64, size=self.features, dtype=np.uint64)
        order = _deterministic_uniform(feature_seeds, nodes.astype(np.uint64)).argsort(
            axis=1
        )
        return np.ascontiguousarray(order[:, : math.ceil(math.sqrt(self.features))].T)

    def _best_splits(
        self, nodes: np.ndarray, candidates: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Find each node's split with the largest decrease in weighted Gini impurity, if any."""

        def weighted_purity(class_counts: np.ndarray) -> np.ndarray:
            total_weight = np.einsum("c,...cn->...n", self.class_weights, class_counts)
            sum_squares = np.einsum(
                "c,...cn->...n", self.class_weights**2, class_counts * class_counts
            )
            return sum_squares / np.maximum(total_weight, 1e-300)

        left_counts = counts.cumsum(axis=1)
        node_idx = np.arange(len(nodes))
        total_counts = left_counts[0, -1]
        scores = (
            weighted_purity(left_counts) + weighted_purity(total_counts - left_counts)
        ).reshape(-1, len(nodes))
        best_idx = scores.argmax(axis=0)
        candidate_idx, threshold = np.divmod(best_idx, self.bins)
        has_gain = scores[best_idx, node_idx] > weighted_purity(total_counts) * (
            1 + 1e-12
        )
        best_left_counts = np.where(
            has_gain[:, None],
            left_counts[candidate_idx, threshold, :, node_idx],
            total_counts.T,
        )

        splits = np.zeros(len(nodes), SPLIT_DTYPE)
        splits["node"], splits["feature"] = nodes, candidates[candidate_idx, node_idx]
        splits["last_left"] = np.where(has_gain, threshold, LAST_BIN)
        splits["sides"] = np.stack(
            [best_left_counts, total_counts.T - best_left_counts], axis=1
        )
        return splits

    def _children(
        self, splits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the node IDs, row counts and splittable flags of both children of each node."""
        nodes = (2 * splits["node"][:, None] + [1, 2]).ravel()
        class_counts = splits["sides"].reshape(-1, _NUM_CLASSES)
        is_splittable = (splits["last_left"] < LAST_BIN).repeat(2) & (
            nodes < 2**self.depth - 1
        )
        return (
            nodes,
            class_counts.sum(axis=1),
            is_splittable & (np.count_nonzero(class_counts, axis=1) > 1),
        )


def compute_bootstrap_weights(row_seeds: np.ndarray, tree: int) -> np.ndarray:
    """Return how many times each row occurs in a tree's bootstrap sample, drawn from Poisson(1)."""
    (uniform_draws,) = _deterministic_uniform(row_seeds, np.uint64([tree + 1]))
    weights = np.zeros(len(row_seeds), np.uint8)
    for cdf_value in _POISSON_CDF[_POISSON_CDF <= uniform_draws.max(initial=0)]:
        weights += uniform_draws >= cdf_value
    return weights


def _iter_sampled_rows(
    block: Block, tree: int, tree_splits: np.ndarray, nodes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and bootstrap weights of the block's sampled rows for each node."""
    split_rules = {
        node: rule
        for node, *rule in tree_splits[["node", "feature", "last_left"]].tolist()
    }
    mask_cache = {0: np.ones(len(block.labels), bool)}
    for node in nodes.tolist():
        rows = np.flatnonzero(_mask(block.bins, split_rules, mask_cache, node))
        weights = compute_bootstrap_weights(block.tickets.take(rows), tree)
        in_bag = np.flatnonzero(weights > 0)
        yield rows.take(in_bag), weights.take(in_bag).astype(np.float64)


def _mask(
    bins: np.ndarray, split_rules: dict, mask_cache: dict[int, np.ndarray], node: int
) -> np.ndarray:
    """Return a mask of the rows that reach ``node``, caching it and its ancestors' masks."""
    if node not in mask_cache:
        parent, is_right = divmod(node - 1, 2)
        feature, threshold = split_rules[parent]
        branch_mask = (
            bins[feature] > threshold if is_right else bins[feature] <= threshold
        )
        mask_cache[node] = _mask(bins, split_rules, mask_cache, parent) & branch_mask
    return mask_cache[node]
