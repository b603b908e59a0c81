"""Class-balanced random forest for large datasets, with trees stored as compact arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from larder.columns import CLASSES
from larder.functions.arrays import to_list_array, to_matrix
from larder.models.base import (
    count_examples_per_class,
    compute_contributions_in_batches,
    sum_contributions_in_batches,
    compute_num_tasks,
)
from larder.models.binning import compute_bin_edges, to_bins
from larder.models.forest import MAX_BINS, MAX_DEPTH, NUM_TREES, ForestClassifier
from larder.models.histograms import to_block_rdd
from larder.models.subtrees import TreeBuilder
from larder.models.trees import LAST_BIN
from larder.operators.sampling import SEED
from larder.sources import workspace

# Spark ML's random forest shuffles statistics for every node from every task, and keeps the nodes
# as objects on the driver. That is only cheap with few tasks and nodes.
SPARK_FOREST_EXAMPLES = 64_000

_MAX_DEPTH = 30
_CACHE_BLOCK_ROWS = 2**12
_NODE_DTYPES = "<i2", "u1", "<i4", ("<f4", len(CLASSES))
_TREE_SCHEMA = (
    "tree int, feature binary, last_left binary, left binary, class_shares binary"
)


def fit_forest(
    examples: DataFrame,
    trees: int = NUM_TREES,
    depth: int = MAX_DEPTH,
    bins: int = MAX_BINS,
    seed: int = SEED,
) -> ForestClassifier | BinnedForest:
    """Fit a random forest, choosing the implementation by dataset size and hyperparameters."""
    use_binned = (
        _supports_binned_training(trees, depth, bins)
        and examples.count() > SPARK_FOREST_EXAMPLES
    )
    return (BinnedForest if use_binned else ForestClassifier).fit(
        examples, trees, depth, bins, seed
    )


def _supports_binned_training(trees: int, depth: int, bins: int) -> bool:
    return trees >= 1 and 1 <= depth <= _MAX_DEPTH and 2 <= bins <= LAST_BIN


class Tree(NamedTuple):
    """A decision tree with its nodes stored in breadth-first order.

    A node's right child is at index ``left + 1``. For a leaf, ``left`` points to the leaf itself.
    """

    feature: np.ndarray
    last_left: np.ndarray
    left: np.ndarray
    class_shares: np.ndarray

    @classmethod
    def of(cls, splits: np.ndarray, class_weights: np.ndarray) -> Tree:
        splits = splits[splits["node"].argsort()]
        valid_splits = splits[splits["last_left"] < LAST_BIN]
        nodes = np.append(0, 2 * valid_splits["node"][:, None] + [1, 2])
        root_counts = splits["sides"][0].sum(axis=0)
        weights = (
            np.vstack([root_counts, valid_splits["sides"].reshape(-1, len(CLASSES))])
            * class_weights
        )
        class_probs = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1e-300)

        internal = np.searchsorted(nodes, valid_splits["node"])
        left = np.arange(len(nodes))
        feature = np.zeros(len(nodes), int)
        last_left = np.full(len(nodes), LAST_BIN)
        feature[internal], last_left[internal] = (
            valid_splits["feature"],
            valid_splits["last_left"],
        )
        left[internal] = 2 * np.arange(len(valid_splits)) + 1
        arrays = zip((feature, last_left, left, class_probs), _NODE_DTYPES, strict=True)
        return cls(*(array.astype(np.dtype(dtype).base) for array, dtype in arrays))

    def steps(self, bins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per level, the flat index into ``bins`` tested for each row and its next node."""
        values = bins.ravel()
        row_offsets = np.arange(len(bins)) * bins.shape[1]
        feature = self.feature.astype(np.intp)
        left = self.left.astype(np.intp)
        node = np.zeros(len(bins), np.intp)
        take = partial(np.ndarray.take, mode="clip")
        while (last_left := take(self.last_left, node)).min(
            initial=LAST_BIN
        ) < LAST_BIN:
            flat_index = row_offsets + take(feature, node)
            node = take(left, node) + (take(values, flat_index) > last_left)
            yield flat_index, node


class _Ensemble(NamedTuple):
    edges: np.ndarray
    trees: tuple[Tree, ...]

    def probabilities(self, matrix: np.ndarray) -> np.ndarray:
        bins = self._bins(matrix)
        votes = np.zeros((len(matrix), len(CLASSES)))
        for tree in self.trees:
            leaf = np.zeros(len(bins), np.intp)
            for _, node in tree.steps(bins):
                leaf = node
            votes += tree.class_shares.take(leaf, axis=0)
        return votes / len(self.trees)

    def path_contributions(self, matrix: np.ndarray, class_index: int) -> np.ndarray:
        """Attribute the change in class probability at each split to the split feature."""
        bins = self._bins(matrix)
        contributions = np.zeros(matrix.size)
        for tree in self.trees:
            node_probs = tree.class_shares[:, class_index].astype(np.float64)
            parent_probs = node_probs[0]
            for flat_index, node in tree.steps(bins):
                child_probs = node_probs.take(node)
                np.add.at(contributions, flat_index, child_probs - parent_probs)
                parent_probs = child_probs
        return contributions.reshape(matrix.shape) / len(self.trees)

    def path_sums(self, matrix: np.ndarray) -> np.ndarray:
        """Sum the absolute path contributions over all rows, with shape (classes, features).

        Each row traverses each tree once for all classes, which are accumulated in pairs as
        complex numbers.
        """
        bins = self._bins(matrix)
        totals = np.zeros((len(CLASSES) // 2, matrix.shape[1], 2))
        for start in range(0, len(bins), _CACHE_BLOCK_ROWS):
            chunk = bins[start : start + _CACHE_BLOCK_ROWS]
            contributions = np.zeros((len(totals), chunk.size), np.complex128)
            for tree in self.trees:
                parent_probs = tree.class_shares[0].astype(np.float64)
                for flat_index, node in tree.steps(chunk):
                    child_probs = tree.class_shares.take(
                        node, axis=0, mode="clip"
                    ).astype(np.float64)
                    deltas = (child_probs - parent_probs).view(np.complex128).T
                    parent_probs = child_probs
                    for pair_contributions, delta in zip(
                        contributions, deltas, strict=True
                    ):
                        np.add.at(pair_contributions, flat_index, delta)
            totals += (
                np.abs(contributions.view(np.float64))
                .reshape(-1, *chunk.shape, 2)
                .sum(axis=1)
            )
        return totals.swapaxes(1, 2).reshape(len(CLASSES), -1) / len(self.trees)

    def _bins(self, matrix: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(to_bins(matrix, self.edges).T)


@dataclass(frozen=True)
class BinnedForest:
    """A random forest trained on binned features.

    Each node takes 23 bytes, and each tree has fewer than 2^(depth + 1) nodes.
    """

    edges: np.ndarray
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        trees: int = NUM_TREES,
        depth: int = MAX_DEPTH,
        bins: int = MAX_BINS,
        seed: int = SEED,
    ) -> BinnedForest:
        if not _supports_binned_training(trees, depth, bins):
            raise ValueError(
                "this forest takes at least 1 tree, depth 1 to 30 and 2 to 255 bins"
            )
        workspace.init_workspace(examples.sparkSession)
        class_counts = count_examples_per_class(examples)
        num_examples = sum(class_counts.values())
        class_weights = np.array(
            [
                num_examples / len(class_counts) / class_counts.get(nova, 1)
                for nova in CLASSES
            ]
        )
        edges = compute_bin_edges(examples, num_examples, bins)
        partitioned_df = examples.repartition(
            compute_num_tasks(examples, num_examples), "example_id"
        )
        blocks = to_block_rdd(partitioned_df, edges, np.zeros(0), seed).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        blocks.checkpoint()
        try:
            tree_splits = TreeBuilder(
                len(edges), bins, depth, class_weights, seed
            ).grow(blocks, num_examples, trees)
            return cls(
                edges, tuple(Tree.of(splits, class_weights) for splits in tree_splits)
            )
        finally:
            blocks.unpersist()

    def transform(self, rows: DataFrame) -> DataFrame:
        broadcast_model = self._shared

        @arrow_udf(ArrayType(DoubleType()))
        def probabilities(vectors: pa.Array) -> pa.Array:
            return to_list_array(
                broadcast_model.value.probabilities(to_matrix(vectors))
            )

        return rows.withColumn("probabilities", probabilities("features"))

    def base_values(self) -> np.ndarray:
        return np.mean(
            [tree.class_shares[0] for tree in self.trees], axis=0, dtype=np.float64
        )

    def contributions(self, features: Column, nova: Column) -> Column:
        """Return each feature's contribution to the probability of class ``nova``."""
        broadcast_model = self._shared
        return compute_contributions_in_batches(
            lambda *batch: broadcast_model.value.path_contributions(*batch),
            features,
            nova,
        )

    def contribution_sums(self, rows: DataFrame) -> DataFrame:
        broadcast_model = self._shared
        return sum_contributions_in_batches(
            lambda matrix: broadcast_model.value.path_sums(matrix), rows
        )

    @cached_property
    def _shared(self) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(
            _Ensemble(self.edges, self.trees)
        )

    def save(self, folder: str) -> dict:
        spark = SparkSession.active()
        broadcast_model = self._shared
        rows = spark.sparkContext.range(len(self.trees)).map(
            lambda tree_id: (
                tree_id,
                *(array.tobytes() for array in broadcast_model.value.trees[tree_id]),
            )
        )
        spark.createDataFrame(rows, _TREE_SCHEMA).write.parquet(f"{folder}/trees")
        return {"edges": np.nan_to_num(self.edges).tolist()}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, record: dict) -> BinnedForest:
        workspace.init_workspace(spark)
        rows = (
            spark.read.schema(_TREE_SCHEMA).parquet(f"{folder}/trees").toLocalIterator()
        )
        trees = {
            tree_id: Tree(*map(np.frombuffer, buffers, _NODE_DTYPES))
            for tree_id, *buffers in rows
        }
        return cls(
            np.array(record["edges"]),
            tuple(trees[tree_id] for tree_id in sorted(trees)),
        )
