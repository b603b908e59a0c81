"""Tests for bin edges of synthetic features against exact ranks computed in memory."""

import math

import numpy as np

from larder.models import binning
from tests.test_models import create_examples_df


def test_bin_edges_match_exact_ranks_across_slices(spark, monkeypatch):
    rng = np.random.default_rng(4)
    num_rows = 3000
    num_bins = 16
    zero_inflated = rng.normal(size=num_rows) * (rng.random(num_rows) < 0.4)
    matrix = np.column_stack(
        [
            rng.random(num_rows),
            zero_inflated,
            np.arange(num_rows) % 9,
            np.ones(num_rows),
        ]
    )
    monkeypatch.setattr(binning, "SLICE_ROWS", 200)
    edges = binning.compute_bin_edges(
        create_examples_df(spark, matrix, [1] * num_rows).repartition(3),
        num_rows,
        num_bins,
    )
    for column, actual in zip(matrix.T, edges, strict=True):
        values, counts = np.unique(column, return_counts=True)
        capped_counts = counts.clip(max=math.ceil(num_rows / num_bins))
        bin_ids = (
            (2 * capped_counts.cumsum() - capped_counts)
            * num_bins
            // (2 * capped_counts.sum())
        )
        is_boundary = (np.diff(bin_ids) > 0) | (len(values) <= num_bins)
        assert np.array_equal(
            actual[np.isfinite(actual)], (values[:-1] / 2 + values[1:] / 2)[is_boundary]
        )
