"""Gradient-boosted trees for four classes. Spark ML's GBTClassifier only supports two.

Examples stay in their partitions as blocks of bin indices, together with their margins and
gradients, which are persisted once per round. Each round grows one tree per class, level by level.
At each level, tasks aggregate the gradients of their rows by node, feature and bin. Histogram size
is fixed by the settings, and only non-empty bins leave the executors. Of two siblings, only the one
with the smaller hessian sum is aggregated; the other is derived by subtraction from the parent.

Gradients are summed as integers, so the model is bit-for-bit identical for any partitioning.
"""

from __future__ import annotations

import gc
import heapq
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, fields, replace
from functools import cache, partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession

from larder.columns import CLASSES
from larder.models.base import (
    count_examples_per_class,
    compute_contributions,
    sum_contributions_in_batches,
    compute_num_tasks,
    with_softmax_probabilities,
)
from larder.models.binning import compute_bin_edges, to_bins
from larder.models.histograms import (
    FIXED_POINT_SCALE,
    Block,
    GradientHistogram,
    merged,
    to_block_rdd,
)
from larder.models.trees import LAST_BIN, TreeEnsemble
from larder.operators.sampling import SEED
from larder.sources import workspace

# Up to this size (about 30 MB of blocks), computing a level's histograms costs less than the Spark
# job that would collect them. Such datasets use one partition, whose task runs all rounds without
# a round trip to the driver.
ONE_TASK_EXAMPLES = 250_000

_LEVELS_PER_CHECKPOINT = 96
_HISTOGRAMS_PER_MERGE = 32
_MIN_EXAMPLES_PER_TASK = 50_000
_NUM_CLASSES = len(CLASSES)

BlockTransform = Callable[[Block], Block]
BlockStatistic = Callable[[Block], np.ndarray]


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting.

    ``patience`` enables early stopping: some rows are held out, and training stops once their loss
    stops improving.

    ``max_leaves`` makes each tree select its splits best-first, still limited by ``depth``.
    """

    rounds: int = 300
    depth: int = 6
    max_leaves: int | None = None
    learning_rate: float = 0.1
    row_share: float = 0.9
    feature_share: float = 0.9
    bins: int = LAST_BIN
    l2_penalty: float = 1.0
    min_leaf_weight: float = 1.0
    patience: int | None = None
    holdout_share: float = 0.1
    seed: int = SEED

    def __post_init__(self):
        if not (
            self.rounds >= 1 and 1 <= self.depth <= 8 and 2 <= self.bins <= LAST_BIN
        ):
            raise ValueError(
                "boosting takes at least 1 round, depth 1 to 8 and 2 to 255 bins"
            )


@dataclass(frozen=True)
class BoostedClassifier:
    edges: np.ndarray
    priors: np.ndarray
    trees: TreeEnsemble

    @classmethod
    def fit(
        cls, examples: DataFrame, settings: BoostingSettings | None = None
    ) -> BoostedClassifier:
        settings = settings or BoostingSettings()
        workspace.init_workspace(examples.sparkSession)
        class_counts = count_examples_per_class(examples)
        smoothed_counts = np.array(
            [class_counts.get(nova, 0) + 0.5 for nova in CLASSES]
        )
        priors = np.log(smoothed_counts / smoothed_counts.sum())
        num_examples = sum(class_counts.values())
        edges = compute_bin_edges(examples, num_examples, settings.bins)
        train = partial(_train_boosted_trees, features=len(edges), settings=settings)

        def build_blocks(num_partitions: int) -> RDD:
            partitioned_df = examples.repartition(num_partitions, "example_id")
            return to_block_rdd(partitioned_df, edges, priors, settings.seed)

        if num_examples <= ONE_TASK_EXAMPLES:
            (trees,) = (
                build_blocks(1)
                .mapPartitions(lambda partition: [train(_LocalBlocks(partition))])
                .collect()
            )
            return cls(edges, priors, trees)
        blocks = _DistributedBlocks(
            build_blocks(
                compute_num_tasks(examples, num_examples, _MIN_EXAMPLES_PER_TASK)
            )
        )
        try:
            return cls(edges, priors, train(blocks))
        finally:
            blocks.current.unpersist()

    def margins(self, matrix: np.ndarray) -> np.ndarray:
        """Return the raw class scores before softmax, with shape (classes, rows)."""
        return self.priors[:, None] + self.trees.margins(to_bins(matrix, self.edges))

    def transform(self, rows: DataFrame) -> DataFrame:
        return with_softmax_probabilities(self.margins, rows)

    def base_values(self) -> np.ndarray:
        return self.priors + [
            self.trees.of_class(i).expected_value() for i in range(_NUM_CLASSES)
        ]

    def shapley_values(self, matrix: np.ndarray, class_index: int) -> np.ndarray:
        return (
            self.trees.of_class(class_index)
            .shapley_values(to_bins(matrix, self.edges))
            .T
        )

    def contributions(self, features: Column, nova: Column) -> Column:
        """Return exact Shapley values for the margin of class ``nova``."""
        return compute_contributions(self.shapley_values, features, nova)

    def shapley_sums(self, matrix: np.ndarray) -> np.ndarray:
        """Sum the absolute Shapley values over all rows, with shape (classes, features)."""
        bins = to_bins(matrix, self.edges)
        per_class = (
            self.trees.of_class(i).shapley_values(bins) for i in range(_NUM_CLASSES)
        )
        return np.array([np.abs(values).sum(axis=1) for values in per_class])

    def contribution_sums(self, rows: DataFrame) -> DataFrame:
        broadcast_model = rows.sparkSession.sparkContext.broadcast(self)
        return sum_contributions_in_batches(
            lambda matrix: broadcast_model.value.shapley_sums(matrix), rows
        )

    def save(self, folder: str) -> dict:
        trees = {
            field.name: getattr(self.trees, field.name).tolist()
            for field in fields(TreeEnsemble)
        }
        edges = np.nan_to_num(self.edges).tolist()
        return {"edges": edges, "priors": self.priors.tolist(), "trees": trees}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, record: dict) -> BoostedClassifier:
        saved = record["trees"]
        trees = TreeEnsemble.unsplit(
            len(saved["feature"]), len(saved["feature"][0]).bit_length()
        )
        for name, values in saved.items():
            getattr(trees, name)[:] = values
        return cls(np.array(record["edges"]), np.array(record["priors"]), trees)


class _LocalBlocks:
    """Blocks held in memory within a single task."""

    def __init__(self, blocks: Iterable[Block]):
        self.current = list(blocks)

    def advance(self, transform: BlockTransform) -> None:
        self.current = list(map(transform, self.current))

    def total(self, measure: BlockStatistic) -> tuple[np.ndarray, int]:
        return _total(measure, self.current)


class _DistributedBlocks:
    """A cached RDD of blocks, checkpointed periodically to limit recomputation on executor loss."""

    def __init__(self, blocks: RDD):
        self.current = blocks
        self.previous = None
        self.levels = _LEVELS_PER_CHECKPOINT
        self.tasks = blocks.getNumPartitions()

    def advance(self, transform: BlockTransform) -> None:
        self.previous = self.current
        self.current = self.previous.map(transform).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        if self.levels >= _LEVELS_PER_CHECKPOINT:
            self.current.checkpoint()
            self.levels = 0

    def total(self, measure: BlockStatistic) -> tuple[np.ndarray, int]:
        self.levels += 1
        histograms_rdd = self.current.mapPartitions(
            partial(_aggregate_histograms, partial(_total, measure))
        )
        num_partitions = self.tasks
        while num_partitions > _HISTOGRAMS_PER_MERGE:
            num_partitions = math.ceil(num_partitions / _HISTOGRAMS_PER_MERGE)
            keyed_rdd = histograms_rdd.mapPartitionsWithIndex(
                lambda i, partition: ((i, x) for x in partition)
            )
            shuffled_rdd = keyed_rdd.partitionBy(num_partitions, int).values()
            histograms_rdd = shuffled_rdd.mapPartitions(
                partial(_aggregate_histograms, merged)
            )
        try:
            return merged(histograms_rdd.collect())
        finally:
            if self.previous is not None:
                self.previous.unpersist()
                self.previous = None


def _total(
    measure: BlockStatistic, blocks: Iterable[Block]
) -> tuple[np.ndarray | None, int]:
    bin_sums, loss = None, 0
    for block in blocks:
        if bin_sums is None:
            bin_sums = measure(block)
        else:
            bin_sums = bin_sums.astype(np.int64, copy=False)
            bin_sums += measure(block)
        loss += block.holdout_loss
    return bin_sums, loss


def _aggregate_histograms(
    add_up: Callable, parts: Iterator
) -> Iterator[GradientHistogram]:
    _freeze_worker_gc()
    bin_sums, loss = add_up(parts)
    if bin_sums is not None:
        yield GradientHistogram.of(bin_sums, loss)


@cache
def _freeze_worker_gc() -> None:
    """Exclude a worker's imported modules from the garbage collection that runs after each task."""
    gc.freeze()


def _train_boosted_trees(
    blocks: _LocalBlocks | _DistributedBlocks, features: int, settings: BoostingSettings
) -> TreeEnsemble:
    """Run boosting rounds until all are complete or the holdout loss stops improving."""
    trees = TreeEnsemble.unsplit(settings.rounds * _NUM_CLASSES, settings.depth)
    permutations = (
        np.random.default_rng(settings.seed)
        .random((len(trees), features))
        .argsort(axis=1)
    )
    feature_mask = permutations < max(1, round(features * settings.feature_share))
    sampling_kwargs = {
        "row_share": settings.row_share,
        "holdout_share": settings.holdout_share if settings.patience else 0,
    }

    def compute_histograms(
        tree: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, int]:
        target_nodes = list(zip(tree.tolist(), node.tolist(), strict=True))
        measure = partial(
            Block.sums, growing=routing_trees, wanted=target_nodes, bins=settings.bins
        )
        bin_sums, loss = blocks.total(measure)
        return bin_sums.swapaxes(0, 1), loss

    best_loss, best_rounds, routing_trees = math.inf, 0, trees[:0]
    for round_no in range(settings.rounds):
        tree, node = np.arange(_NUM_CLASSES), np.zeros(_NUM_CLASSES, int)
        blocks.advance(
            partial(
                Block.at_roots,
                finished=routing_trees,
                round_no=round_no,
                **sampling_kwargs,
            )
        )
        bin_sums, loss = blocks.total(partial(Block.root_sums, bins=settings.bins))
        histograms = bin_sums.swapaxes(0, 1)
        if round_no and loss:
            if loss < best_loss:
                best_loss, best_rounds = loss, round_no
            elif round_no - best_rounds >= settings.patience:
                return trees[: best_rounds * _NUM_CLASSES]

        round_slice = slice(round_no * _NUM_CLASSES, (round_no + 1) * _NUM_CLASSES)
        round_trees = trees[round_slice]
        # Rows keep their original routing, even if the leaf limit later prunes a split.
        routing_trees = replace(round_trees, last_left=round_trees.last_left.copy())
        child_sums = np.zeros((*round_trees.feature.shape, 2, 2))
        gains = np.zeros(round_trees.feature.shape)
        for level in range(settings.depth):
            split_stats = _split(
                round_trees,
                tree,
                node,
                histograms,
                feature_mask[round_slice][tree],
                settings,
            )
            child_sums[tree, node], gains[tree, node] = split_stats
            if settings.max_leaves:
                _prune_to_best_splits(round_trees, gains, settings.max_leaves - 1)
            routing_trees.last_left[tree, node] = round_trees.last_left[tree, node]
            hessians = child_sums[tree, node, :, 0] / FIXED_POINT_SCALE
            can_expand = round_trees.last_left[tree, node] < LAST_BIN
            can_expand &= hessians.max(axis=1) >= 2 * settings.min_leaf_weight
            if level + 1 == settings.depth or not can_expand.any():
                break
            tree, node, smaller_child = (
                tree[can_expand],
                node[can_expand],
                hessians[can_expand].argmin(axis=1),
            )
            smaller_histograms, _ = compute_histograms(
                tree, 2 * node + 1 + smaller_child
            )
            larger_histograms = [
                histograms[parent] for parent in np.flatnonzero(can_expand)
            ]
            for parent, sibling in zip(
                larger_histograms, smaller_histograms, strict=True
            ):
                parent -= sibling
            histograms = [*smaller_histograms, *larger_histograms]
            node = np.concatenate(
                [2 * node + 1 + smaller_child, 2 * node + 2 - smaller_child]
            )
            tree = np.tile(tree, 2)
        _set_leaf_values(round_trees, child_sums / FIXED_POINT_SCALE, settings)
    return trees


def _split(
    trees: TreeEnsemble,
    tree: np.ndarray,
    node: np.ndarray,
    histograms: Sequence[np.ndarray],
    usable: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply each node's best split; return its children's hessian and gradient sums, and the gain.

    A node with no valid split that reduces the loss sends all rows to its left child.
    """
    penalty = max(settings.l2_penalty, 1e-9) * FIXED_POINT_SCALE
    min_hessian = max(settings.min_leaf_weight * FIXED_POINT_SCALE, 1)
    child_sums = np.zeros((len(tree), 2, 2), np.int64)
    gains = np.zeros(len(tree))
    child_sums[:, 0] = [histogram[0].sum(axis=0) for histogram in histograms]
    for index, (hessian, gradient) in enumerate(child_sums[:, 0].tolist()):
        if hessian < 2 * min_hessian:
            continue
        features, histogram = np.flatnonzero(usable[index]), histograms[index]
        bin_sums = histogram[features].transpose(2, 0, 1)
        left = bin_sums.cumsum(axis=2, out=np.empty(bin_sums.shape, np.int64)).reshape(
            2, -1
        )
        # Skip empty bins: splitting after one duplicates the previous candidate.
        is_nonempty = (bin_sums[0] != 0).ravel()
        candidates = np.flatnonzero(
            is_nonempty & (left[0] >= min_hessian) & (left[0] <= hessian - min_hessian)
        )
        if len(candidates) == 0:
            continue
        h, g = left.take(candidates, axis=1, mode="clip").astype(np.float64)
        scores = g * g / (h + penalty) + (gradient - g) ** 2 / (hessian + penalty - h)
        best = scores.argmax()
        if (
            gain := scores[best] - gradient**2 / (hessian + penalty)
        ) > 1e-9 * FIXED_POINT_SCALE:
            gains[index] = gain
            feature, trees.last_left[tree[index], node[index]] = divmod(
                candidates[best], settings.bins
            )
            trees.feature[tree[index], node[index]] = features[feature]
            child_sums[index] = (
                left[:, candidates[best]],
                child_sums[index, 0] - left[:, candidates[best]],
            )
    return child_sums, gains


def _prune_to_best_splits(trees: TreeEnsemble, gains: np.ndarray, allowed: int) -> None:
    """Prune each tree to the first ``allowed`` splits that best-first growth would select.

    Splits found at deeper levels never cause a pruned split to be selected again.
    """
    for last_left, tree_gains in zip(trees.last_left, gains, strict=True):
        selected, frontier = [], [(-tree_gains[0], 0)]
        while frontier and frontier[0][0] < 0 and len(selected) < allowed:
            selected.append(node := heapq.heappop(frontier)[1])
            for child in range(2 * node + 1, min(2 * node + 3, len(tree_gains))):
                heapq.heappush(frontier, (-tree_gains[child], child))
        last_left[~np.isin(np.arange(len(tree_gains)), selected)] = LAST_BIN


def _set_leaf_values(
    trees: TreeEnsemble, child_sums: np.ndarray, settings: BoostingSettings
) -> None:
    """Propagate hessian and gradient sums to the leaves, and set each leaf to its Newton step."""
    node_sums = child_sums[:, :1].sum(axis=2)
    for level in range(settings.depth):
        nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
        is_split = trees.last_left[:, nodes, None, None] < LAST_BIN
        all_left = np.stack([node_sums, np.zeros_like(node_sums)], axis=2)
        node_sums = np.where(is_split, child_sums[:, nodes], all_left).reshape(
            len(trees), -1, 2
        )
    cover = node_sums[:, :, 0]
    gradient = node_sums[:, :, 1]
    trees.cover[:] = cover
    trees.value[:] = (
        -settings.learning_rate * gradient / (cover + max(settings.l2_penalty, 1e-9))
    )
