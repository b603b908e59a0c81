"""Shared interfaces and helpers for the classifiers.

Each classifier is fitted on examples with the columns ``example_id`` (unique), ``nova_group`` and
the array ``features``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, element_at
from pyspark.sql.types import ArrayType, DoubleType

from larder.columns import CLASSES, LABEL
from larder.functions.arrays import to_list_array, to_matrix
from larder.functions.numbers import double_array

MIN_EXAMPLES_PER_TASK = 8_000
MAX_EXAMPLES_PER_TASK = 1_000_000

# Use large batches: explaining a tree has a per-matrix setup cost equal to many thousands of rows.
_ROWS_EXPLAINED_AT_ONCE = 40_000


class Classifier(Protocol):
    def transform(self, rows: DataFrame) -> DataFrame:
        """Add a ``probabilities`` column for classes 1 to 4, predicted from ``features``."""

    def save(self, folder: str) -> dict:
        """Write large artifacts to ``folder`` and return the remaining state as a dict for ``load``."""


@runtime_checkable
class Explainable(Protocol):
    """A classifier whose score for a class is a base value plus one contribution per feature."""

    def base_values(self) -> np.ndarray:
        """Return each class's baseline score, before any feature contributions."""

    def contributions(self, features: Column, nova: Column) -> Column:
        """Return an array of each feature's signed contribution to the score of class ``nova``."""


@runtime_checkable
class SupportsContributionSums(Protocol):
    """An explainable classifier that can sum contributions map-side, without emitting them per row."""

    def contribution_sums(self, rows: DataFrame) -> DataFrame:
        """Return partial sums as ``nova_class``, feature ``pos``, absolute ``total`` and ``size``."""


def count_examples_per_class(examples: DataFrame) -> dict[int, int]:
    class_counts = dict(sorted(examples.groupBy(LABEL).count().collect()))
    if not class_counts:
        raise ValueError("there are no rows to train on")
    return class_counts


def balanced_class_weight(class_counts: dict[int, int]) -> Column:
    """Return sample weights that give each class equal total weight and sum to the row count."""
    weight_per_class = sum(class_counts.values()) / len(class_counts)
    return element_at(
        double_array(weight_per_class / class_counts.get(nova, 1) for nova in CLASSES),
        col(LABEL),
    )


def compute_num_tasks(
    examples: DataFrame, count: int, min_per_task: int = MIN_EXAMPLES_PER_TASK
) -> int:
    """Return the task count for ``count`` examples, favoring large tasks as training is iterative."""
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    target_parallelism = min(num_cores, math.ceil(count / min_per_task))
    return max(2, target_parallelism, math.ceil(count / MAX_EXAMPLES_PER_TASK))


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities, both of shape (classes, rows)."""
    exp_margins = np.exp(margins - margins.max(axis=0))
    return exp_margins / exp_margins.sum(axis=0)


def with_softmax_probabilities(
    margin_fn: Callable[[np.ndarray], np.ndarray], rows: DataFrame
) -> DataFrame:
    """Add ``probabilities`` by applying ``margin_fn`` and softmax to batches of ``features``.

    The model is safe to broadcast because its hyperparameters bound its size.
    """
    broadcast_fn = rows.sparkSession.sparkContext.broadcast(margin_fn)

    @arrow_udf(ArrayType(DoubleType()))
    def probabilities(vectors: pa.Array) -> pa.Array:
        return to_list_array(softmax(broadcast_fn.value(to_matrix(vectors))).T)

    return rows.withColumn("probabilities", probabilities("features"))


def compute_contributions(
    attribution_fn: Callable[[np.ndarray, int], np.ndarray],
    features: Column,
    nova: Column,
) -> Column:
    """Apply ``attribution_fn(matrix, class_index)`` to batches of rows, one class at a time.

    The model is safe to broadcast because its hyperparameters bound its size.
    """
    broadcast_fn = SparkSession.active().sparkContext.broadcast(attribution_fn)
    return compute_contributions_in_batches(
        lambda *args: broadcast_fn.value(*args), features, nova
    )


def compute_contributions_in_batches(
    attribution_fn: Callable[[np.ndarray, int], np.ndarray],
    features: Column,
    nova: Column,
) -> Column:
    """Like :func:`compute_contributions`, for an ``attribution_fn`` whose model is already broadcast."""

    @arrow_udf(ArrayType(DoubleType()))
    def contributions(vectors: pa.Array, classes: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        target_classes = classes.to_numpy()
        result = np.zeros(matrix.shape)
        for label in np.unique(target_classes):
            result[target_classes == label] = attribution_fn(
                matrix[target_classes == label], CLASSES.index(label)
            )
        return to_list_array(result)

    return contributions(features, nova)


def sum_contributions_in_batches(
    sum_fn: Callable[[np.ndarray], np.ndarray], rows: DataFrame
) -> DataFrame:
    """Apply ``sum_fn``, which returns totals of shape (classes, features), to large batches of ``rows``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in _coalesce_feature_batches(batches):
            totals = sum_fn(matrix)
            nova, pos = np.meshgrid(CLASSES, range(matrix.shape[1]), indexing="ij")
            keys = {"nova_class": np.int32(nova.ravel()), "pos": np.int32(pos.ravel())}
            row_counts = np.full(totals.size, len(matrix))
            yield pa.record_batch({**keys, "total": totals.ravel(), "size": row_counts})

    schema = "nova_class int, pos int, total double, size long"
    return rows.select("features").mapInArrow(sum_partition, schema)


def _coalesce_feature_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(to_matrix(batch["features"]))
        if sum(map(len, buffer)) >= _ROWS_EXPLAINED_AT_ONCE:
            yield np.vstack(buffer)
            buffer = []
    if buffer:
        yield np.vstack(buffer)
