"""PCA for tall-and-skinny data. Only a columns-by-columns matrix is collected to the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.operators.medians import compute_column_medians
from larder.operators.profiling import compute_correlations
from larder.session import get_shuffle_partitions


class Moments(NamedTuple):
    """Column means, Gram matrix (``X.T @ X``) and population covariance of a matrix X."""

    means: np.ndarray
    gram: np.ndarray
    covariance: np.ndarray


def compute_second_moments(
    df: DataFrame,
    batch_to_matrix: Callable[[pa.RecordBatch], np.ndarray],
    num_columns: int,
) -> Moments:
    """Compute the moments in one pass; ``batch_to_matrix`` must return ``num_columns`` columns."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((num_columns + 1, num_columns + 1))
        for batch in batches:
            # Appending a column of ones also yields the column sums and the row count.
            block = np.column_stack([batch_to_matrix(batch), np.ones(batch.num_rows)])
            products += block.T @ block
        i, j = np.nonzero(np.triu(products))
        yield pa.record_batch({"i": i, "j": j, "product": products[i, j]})

    # Each task emits a full matrix, so scale the task count with cluster size, not data size.
    spark = df.sparkSession
    num_tasks = max(
        4 * spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    partial_sums_df = df.coalesce(num_tasks).mapInArrow(
        compute_partial_sums, "i bigint, j bigint, product double"
    )
    i, j, totals = (
        column.to_numpy()
        for column in partial_sums_df.groupBy("i", "j").sum("product").toArrow()
    )
    products = np.zeros((num_columns + 1, num_columns + 1))
    products[i, j] = products[j, i] = totals
    gram = products[:-1, :-1]
    count = max(products[-1, -1], 1)
    means = products[-1, :-1] / count
    return Moments(means, gram, gram / count - np.outer(means, means))


def compute_eigenpairs(symmetric_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    if symmetric_matrix.size == 0:
        return np.zeros(0), symmetric_matrix
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    largest_entries = eigenvectors[
        np.abs(eigenvectors).argmax(axis=0), np.arange(len(eigenvalues))
    ]
    return (
        np.maximum(eigenvalues, 0)[::-1],
        (eigenvectors * np.sign(largest_entries))[:, ::-1],
    )


def standardized_pca(
    df: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the explained variance ratios and the loadings matrix (columns by components).

    Missing values are imputed with the column median. The covariance of standardized columns equals
    their correlation, so only correlations are computed. These are undefined for constant or
    all-null columns and are treated as zero.
    """
    medians = {
        name: median.median_value
        for name, median in compute_column_medians(df, columns).items()
    }
    imputed_df = df.fillna({name: medians.get(name, 0.0) for name in columns})
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    corr_matrix = np.zeros((len(columns), len(columns)))
    for row in compute_correlations(imputed_df, pairs).collect():
        a, b = columns.index(row.column_a), columns.index(row.column_b)
        corr_matrix[a, b] = corr_matrix[b, a] = row.correlation or 0.0
    variances, loadings = compute_eigenpairs(corr_matrix)
    return variances / (variances.sum() or 1), loadings
