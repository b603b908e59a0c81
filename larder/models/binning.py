"""Quantile binning of features. Boosted trees split on bin indices rather than raw values."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from larder.functions.arrays import to_matrix
from larder.sources.workspace import init_workspace, checkpoint

SLICE_ROWS = 2**16

_SAMPLE_PER_SLICE = 32
_VALUE_COUNTS_SCHEMA = "pos long, slice long, values binary, counts binary"


def compute_bin_edges(examples: DataFrame, rows: int, bins: int) -> np.ndarray:
    """Compute ``bins - 1`` ascending edges per feature, given the row count ``rows``.

    Edges are based on exact ranks, so they are robust to outliers and independent of row order.
    A low-cardinality feature gets one bin per distinct value, and its unused edges are infinite.
    Each value's count is capped at one bin's worth of rows, so that a very frequent value leaves
    the other bins available for the remaining values.

    Values are range-partitioned into slices for ranking, and shuffled as sorted arrays rather than
    as individual rows.
    """
    init_workspace(examples.sparkSession)
    features_df = examples.select("features")
    partial_counts_df = features_df.mapInArrow(
        partial(_pieces, _estimate_slice_bounds(features_df, rows)),
        _VALUE_COUNTS_SCHEMA,
    )
    slices_df = checkpoint(
        partial_counts_df.groupBy("pos", "slice").applyInArrow(
            lambda group: _merged(group, math.ceil(rows / bins)),
            f"{_VALUE_COUNTS_SCHEMA}, mass long, size long",
        )
    )
    feature_window = Window.partitionBy("pos")
    totals_df = slices_df.select(
        "pos",
        "slice",
        *(
            F.sum(name).over(feature_window.orderBy("slice")).alias(f"{name}_reached")
            for name in ("mass", "size")
        ),
        *(
            F.sum(name).over(feature_window).alias(f"{name}_total")
            for name in ("mass", "size")
        ),
    )
    partial_ranges_df = slices_df.join(
        broadcast(totals_df), ["pos", "slice"]
    ).mapInArrow(
        partial(_compute_bin_ranges, bins),
        "pos long, number long, low double, high double",
    )
    bin_ranges_df = partial_ranges_df.groupBy("pos", "number").agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )

    table = bin_ranges_df.toArrow().sort_by("low")
    feature, low, high = (table[name].to_numpy() for name in ("pos", "low", "high"))
    edges = np.full((feature.max(initial=-1) + 1, bins - 1), np.inf)
    for feature_index in range(len(edges)):
        below = high[feature == feature_index][:-1]
        above = low[feature == feature_index][1:]
        edges[feature_index, : len(below)] = below / 2 + above / 2
    return edges


def to_bins(matrix: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the bin index of every value, with shape (features, rows)."""
    binned = np.zeros(matrix.shape[::-1], np.uint8)
    for feature_index, feature_edges in enumerate(edges):
        binned[feature_index] = np.searchsorted(feature_edges, matrix[:, feature_index])
    return binned


def _estimate_slice_bounds(features_df: DataFrame, rows: int) -> np.ndarray:
    """Estimate the slice boundaries from a sample, with shape (bounds, features).

    The boundaries only determine which task ranks a value; they do not affect the bin edges.
    """
    if rows <= SLICE_ROWS:
        return np.zeros((0, 0))
    sample = features_df.sample(_SAMPLE_PER_SLICE / SLICE_ROWS, seed=0).toArrow()[
        "features"
    ]
    return np.sort(to_matrix(sample), axis=0)[_SAMPLE_PER_SLICE::_SAMPLE_PER_SLICE]


def _pieces(
    bounds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct values and their counts for each batch, feature and slice."""
    for batch in batches:
        records = []
        for feature_index, column in enumerate(to_matrix(batch["features"]).T):
            values, counts = np.unique(column.astype(np.float64), return_counts=True)
            offsets = (
                np.searchsorted(values, bounds[:, feature_index]) if len(bounds) else []
            )
            slices = enumerate(
                zip(np.split(values, offsets), np.split(counts, offsets), strict=True)
            )
            records += [
                {
                    "pos": feature_index,
                    "slice": slice_id,
                    "values": slice_values.tobytes(),
                    "counts": slice_counts.tobytes(),
                }
                for slice_id, (slice_values, slice_counts) in slices
                if len(slice_values)
            ]
        if records:
            yield pa.RecordBatch.from_pylist(records)


def _merged(partial_counts: pa.Table, max_count: int) -> pa.Table:
    """Merge a slice's partial value counts into one row, capping each count at ``max_count``."""
    values, counts = (
        b"".join(partial_counts[name].to_pylist()) for name in ("values", "counts")
    )
    values, inverse = np.unique(np.frombuffer(values), return_inverse=True)
    merged_counts = np.bincount(inverse, np.frombuffer(counts, np.int64)).astype(
        np.int64
    )
    merged_counts = merged_counts.clip(max=max_count)
    record = {name: partial_counts[name][0].as_py() for name in ("pos", "slice")}
    record |= {"values": values.tobytes(), "counts": merged_counts.tobytes()}
    return pa.Table.from_pylist(
        [{**record, "mass": int(merged_counts.sum()), "size": len(values)}]
    )


def _compute_bin_ranges(
    bins: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's minimum and maximum value in every bin that it overlaps."""
    for record in (row for batch in batches for row in batch.to_pylist()):
        values = np.frombuffer(record["values"])
        counts = np.frombuffer(record["counts"], np.int64)
        if record["size_total"] <= bins:
            value_bins = (
                record["size_reached"] - record["size"] + np.arange(len(values))
            )
        else:
            cumulative_counts = (
                record["mass_reached"] - record["mass"] + counts.cumsum()
            )
            value_bins = (
                (2 * cumulative_counts - counts) * bins // (2 * record["mass_total"])
            )
        bin_ids, starts, sizes = np.unique(
            value_bins, return_index=True, return_counts=True
        )
        ranges = {"low": values[starts], "high": values[starts + sizes - 1]}
        yield pa.record_batch(
            {"pos": np.full(len(bin_ids), record["pos"]), "number": bin_ids, **ranges}
        )
