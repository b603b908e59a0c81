"""Shared utilities for the lightweight classifiers: bounded training samples and calibration."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, xxhash64

MAX_LABELS = 1000
ROW_OVERHEAD_BYTES = 64

_NEWTON_STEPS = 50


def sample_per_label(
    df: DataFrame, size: Column, budget: int, label_budget: int | None = None
) -> tuple[pa.Table, dict]:
    """Return a shuffled stratified sample of distinct rows and the row count per non-null ``label``.

    ``budget`` bytes are split evenly across labels, capped at ``label_budget`` each. A row costs
    ``size`` plus ``ROW_OVERHEAD_BYTES`` and is never truncated. Sampling is based on a hash of the
    row's content, so it is independent of row order and partitioning.
    """
    sample_key = xxhash64(*df.columns) / 2.0**64 + 0.5
    sized_df = df.filter("label IS NOT NULL").withColumns(
        {"bytes": size + ROW_OVERHEAD_BYTES, "draw": sample_key}
    )
    totals = sized_df.groupBy("label").agg(F.sum("bytes"), count("*"))
    totals = totals.orderBy("label").take(MAX_LABELS + 1)
    if len(totals) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")

    quota = min(budget // max(len(totals), 1), label_budget or budget)
    rates = (
        when(col("label") == label, 3 * quota / total) for label, total, _ in totals
    )
    candidates = sized_df.filter(
        (col("draw") <= coalesce(*rates, lit(0))) & (col("bytes") <= quota)
    )
    running_bytes = F.sum("bytes").over(Window.partitionBy("label").orderBy("draw"))
    sample = (
        candidates.distinct()
        .withColumn("so_far", running_bytes)
        .filter(col("so_far") <= quota)
        .toArrow()
    )
    return sample.sort_by("draw").select(df.columns), {
        label: n for label, _, n in totals
    }


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_sigmoid(
    margins: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None
) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to probabilities of label 1 (Platt, 1999).

    Targets are smoothed away from 0 and 1, so the fit is finite even for separable classes.
    ``counts`` gives the number of examples each entry represents, and defaults to one each.
    """
    counts = np.ones(len(labels)) if counts is None else counts
    positives = counts[labels != 0].sum()
    negatives = counts[labels == 0].sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)

    def log_loss(theta: np.ndarray) -> float:
        return counts @ (np.logaddexp(0, design @ theta) - targets * (design @ theta))

    for _ in range(_NEWTON_STEPS):
        p = sigmoid(design @ params)
        hessian = (design.T * (counts * p * (1 - p))) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (counts * (p - targets)))
        while log_loss(params - step) > log_loss(params):
            step /= 2
        params -= step
    return float(params[0]), float(params[1])


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of labels on margins with the pool adjacent violators algorithm.

    Return each pool's weighted mean margin and positive rate.
    """
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    total_weight = np.bincount(inverse, weights)
    positive_weight = np.bincount(inverse, weights * labels)
    pools = []
    for pool in np.column_stack(
        [total_weight, positive_weight, total_weight * unique_margins]
    ):
        while pools and pools[-1][1] / pools[-1][0] >= pool[1] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    total_weight, positive_weight, margin_sum = np.transpose(pools)
    return margin_sum / total_weight, positive_weight / total_weight
