"""Correctness and efficiency tests for tree traversal and SHAP values, using synthetic trees."""

import numpy as np

from larder.models import trees


def test_deep_sparse_tree_evaluates_only_split_nodes(monkeypatch):
    ensemble = trees.TreeEnsemble.unsplit(2, 8)
    rng = np.random.default_rng(2)
    for node in 0, 1, 2, 6, 14, 30, 62, 126, 254:
        ensemble.feature[0, node], ensemble.last_left[0, node] = node % 5, rng.integers(
            80
        )
    bins = rng.integers(255, size=(5, 500), dtype=np.uint8)
    monkeypatch.delattr(trees.TreeEnsemble, "_turns")
    for tree, leaves in zip(range(2), ensemble.leaves(bins), strict=True):
        node = np.zeros(500, int)
        for _ in range(8):
            feature_bins = bins[ensemble.feature[tree, node], np.arange(500)]
            node = 2 * node + 1 + (feature_bins > ensemble.last_left[tree, node])
        assert np.array_equal(leaves, node - 255)


def test_two_leaf_pairs_use_one_shap_lookup_for_shared_split():
    path_features = np.array([[0, 1], [0, 1], [0, 2], [0, 2]])
    cover = np.array([1.0, 2, 3, 4])
    tables = trees._build_leaf_shap_tables(
        path_features, cover, np.array([0.5, -1, 2, 0.25])
    )
    patterns = np.array([[0, 0, 1, 1, 2, 2, 3, 3], [0, 1, 0, 1, 2, 3, 2, 3]], np.uint8)
    ((features, table, pattern),) = trees._iter_shap_lookups(
        path_features, tables, patterns, cover
    )
    left = tables[:2].sum(axis=0)[:, patterns[0]]
    right = tables[2:].sum(axis=0)[:, patterns[1]]
    assert features.tolist() == [0, 1, 2]
    assert np.allclose(table[:, pattern], [left[0] + right[0], left[1], right[1]])


def test_shap_lookups_skip_splits_with_zero_contribution():
    path_features = np.array([[3, 0]] * 4)
    cover = np.array([1.0, 0, 3, 0])
    tables = trees._build_leaf_shap_tables(
        path_features, cover, np.array([0.5, 0, 2, 0])
    )
    ((features, _, _),) = trees._iter_shap_lookups(
        path_features, tables, np.array([[0, 2]] * 2, np.uint8), cover
    )
    assert features.tolist() == [3]


def test_branch_shap_tables_match_per_leaf_values():
    tree = trees.TreeEnsemble.unsplit(1, 8)
    rng = np.random.default_rng(5)
    bins = rng.integers(255, size=(6, 4000), dtype=np.uint8)
    node = np.zeros(4000, int)
    for level in range(8):
        for node_id in np.flatnonzero(np.bincount(node) > 40):
            if level < 2 or rng.random() < 0.6:
                tree.feature[0, node_id] = rng.integers(6)
                tree.last_left[0, node_id] = np.median(
                    bins[tree.feature[0, node_id], node == node_id]
                )
        node = (
            2 * node
            + 1
            + (bins[tree.feature[0, node], range(4000)] > tree.last_left[0, node])
        )
    tree.cover[0], tree.value[0] = np.bincount(node - 255, minlength=256), rng.normal(
        size=256
    )

    ancestors = (np.arange(256)[:, None] >> (8 - np.arange(8))) + 2 ** np.arange(8) - 1
    path_features = tree.feature[0, ancestors]
    expected = np.zeros(bins.shape)
    tables = trees._build_leaf_shap_tables(path_features, tree.cover[0], tree.value[0])
    for leaf in np.flatnonzero(tree.cover[0]):
        goes_right = (
            bins[path_features[leaf]] > tree.last_left[0, ancestors[leaf], None]
        )
        np.add.at(
            expected,
            path_features[leaf],
            tables[leaf][:, 2 ** np.arange(8)[::-1] @ goes_right],
        )
    branches = list(
        trees._iter_branches(
            ancestors, tree.last_left[0] < trees.LAST_BIN, tree.cover[0]
        )
    )
    assert 1 < len(branches) < np.count_nonzero(tree.cover) / 4
    assert np.allclose(tree.shapley_values(bins), expected, rtol=0, atol=1e-12)
