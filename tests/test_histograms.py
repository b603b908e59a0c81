"""Tests for gradient histograms computed over a block of synthetic examples."""

import numpy as np

from larder.models.histograms import FIXED_POINT_SCALE, Block
from larder.models.trees import TreeEnsemble


def test_root_histograms_match_bincount_without_node_lookup(monkeypatch):
    rng, num_rows = np.random.default_rng(1), 20_000
    bins = rng.integers(9, size=(3, num_rows), dtype=np.uint8)
    labels = rng.integers(1, 5, num_rows)
    block = Block(
        bins,
        labels,
        np.arange(num_rows, dtype=np.uint64),
        rng.normal(size=(4, num_rows)),
    )
    block = block.at_roots(
        TreeEnsemble.unsplit(0, 1), round_no=0, row_share=0.9, holdout_share=0.1
    )
    monkeypatch.delattr(Block, "_nodes")
    actual = block.root_sums(9)
    for stat_idx, stats in enumerate((block.weights, block.gradients)):
        expected = [
            [np.bincount(feature_bins, tree_stats, 9) for tree_stats in stats]
            for feature_bins in bins
        ]
        assert np.array_equal(actual[..., stat_idx], expected)


def test_root_histograms_are_exact_for_full_block_of_extreme_values():
    num_rows = 2**16
    stats = np.int16(
        [
            [FIXED_POINT_SCALE // 4, FIXED_POINT_SCALE // 2],
            [FIXED_POINT_SCALE // 4, -1],
            [1, FIXED_POINT_SCALE],
            [1, -FIXED_POINT_SCALE],
        ]
    )
    weights, gradients = stats.T[:, :, None].repeat(num_rows, axis=2)
    block = Block(
        np.zeros((1, num_rows), np.uint8),
        np.ones(num_rows),
        None,
        None,
        weights,
        gradients,
    )
    assert np.array_equal(block.root_sums(2)[0, :, 0], stats.astype(int) * num_rows)


def test_level_histograms_are_computed_only_for_requested_nodes(monkeypatch):
    rng, num_rows = np.random.default_rng(1), 40_000
    bins = rng.integers(9, size=(3, num_rows), dtype=np.uint8)
    labels = rng.integers(1, 5, num_rows)
    block = Block(
        bins,
        labels,
        np.arange(num_rows, dtype=np.uint64),
        rng.normal(size=(4, num_rows)),
    )
    block = block.at_roots(
        TreeEnsemble.unsplit(0, 1), round_no=0, row_share=0.9, holdout_share=0.1
    )
    ensemble = TreeEnsemble.unsplit(4, 3)
    ensemble.feature[:, :3], ensemble.last_left[:, :3] = [0, 1, 2], [4, 2, 6]
    node_masks = {
        (3, 4): (bins[0] <= 4) & (bins[1] > 2),
        (1, 5): (bins[0] > 4) & (bins[2] <= 6),
    }
    monkeypatch.delattr(Block, "_nodes")
    actual = block.sums(ensemble, list(node_masks), 9)
    for node_idx, ((tree_idx, _), mask) in enumerate(node_masks.items()):
        for stat_idx, stats in enumerate((block.weights, block.gradients)):
            expected = [
                np.bincount(feature_bins, stats[tree_idx] * mask, 9)
                for feature_bins in bins
            ]
            assert np.array_equal(actual[:, node_idx, :, stat_idx], expected)
