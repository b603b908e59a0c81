"""Tests for BinnedForest against reference computations on small synthetic datasets."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import col

from larder.models import base, binned_forest, subtrees
from larder.models.binned_forest import BinnedForest
from larder.models.binning import to_bins
from larder.models.forest import ForestClassifier
from larder.models.training import RUN_CONFIGS, RANDOM_FOREST
from larder.operators.sampling import ticket
from tests.test_models import create_examples_df, column

FOREST_PARAMS = {"trees": 6, "depth": 5, "bins": 16, "seed": 42}


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(5)
    matrix = np.column_stack([rng.normal(size=(900, 4)), np.ones(900)])
    noisy = matrix[:, :2] + 0.2 * rng.normal(size=(900, 2))
    return matrix, 1 + (noisy[:, 0] > 0.5) + 2 * (noisy[:, 1] > 0)


@pytest.fixture(scope="module")
def examples(spark, sample):
    return create_examples_df(spark, *sample)


@pytest.fixture(scope="module")
def model(examples):
    return BinnedForest.fit(examples, **FOREST_PARAMS)


def test_each_node_uses_best_class_weighted_gini_split(sample, examples, model):
    bins = to_bins(sample[0], model.edges)
    labels = sample[1] - 1
    row_hashes = column(
        examples.withColumn("ticket", ticket("example_id", "rows", 42)), "ticket"
    )
    class_weights = len(labels) / 4 / np.bincount(labels)
    builder = subtrees.TreeBuilder(len(bins), 16, 5, class_weights, 42)

    def purity(weights):
        return (np.bincount(labels, weights) ** 2).sum() / max(weights.sum(), 1e-300)

    def check_subtree(tree_idx, node_idx, node_id, weights):
        tree = model.trees[tree_idx]
        class_probs = np.bincount(labels, weights) / weights.sum()
        assert tree.class_shares[node_idx] == pytest.approx(class_probs)
        candidates = builder._drawn_features(tree_idx, np.array([node_id]))[:, 0]
        split_masks = [
            bins[feature] <= edge for feature in candidates for edge in range(16)
        ]
        best_purity = max(
            purity(weights * mask) + purity(weights * ~mask) for mask in split_masks
        )
        if tree.left[node_idx] == node_idx:
            assert node_id >= 2**5 - 1 or best_purity == pytest.approx(purity(weights))
            return
        left_mask = bins[tree.feature[node_idx]] <= tree.last_left[node_idx]
        assert (
            node_id < 2**5 - 1
            and len(set(candidates)) == 3
            and tree.feature[node_idx] in candidates
        )
        assert purity(weights * left_mask) + purity(
            weights * ~left_mask
        ) == pytest.approx(best_purity)
        check_subtree(
            tree_idx, tree.left[node_idx], 2 * node_id + 1, weights * left_mask
        )
        check_subtree(
            tree_idx, tree.left[node_idx] + 1, 2 * node_id + 2, weights * ~left_mask
        )

    for tree_idx in range(6):
        bootstrap_weights = subtrees.compute_bootstrap_weights(
            row_hashes.view(np.uint64), tree_idx
        )
        assert (bootstrap_weights.mean(), bootstrap_weights.var()) == pytest.approx(
            (1, 1), abs=0.2
        )
        check_subtree(tree_idx, 0, 0, bootstrap_weights * class_weights[labels])


def test_fit_is_independent_of_partitioning_batching_and_subtree_size(
    examples, model, monkeypatch
):
    monkeypatch.setattr(base, "MAX_EXAMPLES_PER_TASK", 300)
    monkeypatch.setattr(subtrees, "SUBTREE_ROWS", 40)
    monkeypatch.setattr(subtrees, "SHUFFLED_BYTES_PER_TASK", 4000)
    refitted = BinnedForest.fit(examples.repartition(7), **FOREST_PARAMS)
    for tree, refitted_tree in zip(model.trees, refitted.trees, strict=True):
        assert all(map(np.array_equal, tree, refitted_tree))


def test_loaded_forest_reproduces_scores_with_additive_contributions(
    spark, sample, examples, model, output
):
    scores = column(model.transform(examples), "probabilities")
    class_idx = sample[1] - 1
    assert scores.sum(axis=1) == pytest.approx(1)
    assert (scores.argmax(axis=1) == class_idx).mean() > 0.83

    metadata = json.loads(json.dumps(model.save(output), allow_nan=False))
    loaded = BinnedForest.load(spark, output, metadata)
    assert np.array_equal(column(loaded.transform(examples), "probabilities"), scores)
    contributions_col = loaded.contributions(col("features"), col("nova_group"))
    contributions = column(examples.withColumn("split", contributions_col), "split")
    reconstructed = loaded.base_values()[class_idx] + contributions.sum(axis=1)
    assert reconstructed == pytest.approx(
        scores[np.arange(len(scores)), class_idx], abs=1e-9
    )
    assert not contributions[:, 4].any()


@pytest.mark.parametrize(
    "labels", [[3] * 40, [2] * 20 + [4] * 20], ids=["one class", "two"]
)
def test_large_tables_use_binned_forest(spark, monkeypatch, labels):
    df = create_examples_df(spark, np.array([[label, 0.0] for label in labels]), labels)
    fit = RUN_CONFIGS[RANDOM_FOREST].fit
    assert isinstance(fit(df, **FOREST_PARAMS), ForestClassifier)
    monkeypatch.setattr(binned_forest, "SPARK_FOREST_EXAMPLES", 39)
    assert isinstance(binned_model := fit(df, **FOREST_PARAMS), BinnedForest)
    assert (
        list(column(binned_model.transform(df), "probabilities").argmax(axis=1) + 1)
        == labels
    )
