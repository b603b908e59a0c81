"""Test the classifiers and their explanations against reference results on small synthetic data."""

import json
import pickle
from dataclasses import replace
from itertools import combinations
from math import comb

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql.functions import col, lit

from larder.models import base, boosting, histograms
from larder.models.binning import compute_bin_edges, to_bins
from larder.models.boosting import BoostedClassifier, BoostingSettings
from larder.models.forest import ForestClassifier
from larder.models.linear import LinearClassifier
from larder.models.trees import LAST_BIN
from larder.models.voting import NeighbourClassifier
from larder.operators.sampling import ticket
from larder.sources.tables import create_small_table
from tests.helpers import physical_plan, collect_rows

SMALL_BOOSTING_SETTINGS = BoostingSettings(rounds=6, depth=4, learning_rate=0.3)
MODEL_TRAINERS = {
    "linear": LinearClassifier.fit,
    "forest": lambda examples: ForestClassifier.fit(examples, trees=9, depth=5),
    "boosted": lambda examples: BoostedClassifier.fit(
        examples, SMALL_BOOSTING_SETTINGS
    ),
    "voting": NeighbourClassifier.fit,
}


def create_examples_df(spark, matrix, labels):
    rows = zip(range(len(labels)), map(int, labels), matrix.tolist(), strict=True)
    return create_small_table(
        spark, rows, "example_id bigint, nova_group int, features array<double>"
    )


def column(df, name):
    return np.array([row[name] for row in collect_rows(df, "example_id")])


def predict_margins(model, matrix):
    if isinstance(model, LinearClassifier):
        return model.intercepts[:, None] + model.coefficients @ matrix.T
    return model.margins(matrix)


@pytest.fixture(scope="module")
def sample():
    """Return imbalanced data with two informative features, one noise feature and one constant."""
    rng = np.random.default_rng(5)
    matrix = np.column_stack([rng.normal(size=(900, 3)), np.ones(900)])
    noisy = matrix[:, :2] + 0.2 * rng.normal(size=(900, 2))
    return matrix, 1 + (noisy[:, 0] > 0.5) + 2 * (noisy[:, 1] > 0)


@pytest.fixture(scope="module")
def examples(spark, sample):
    return create_examples_df(spark, *sample)


@pytest.fixture(scope="module")
def models(examples):
    return {name: fit(examples) for name, fit in MODEL_TRAINERS.items()}


@pytest.mark.parametrize("name", MODEL_TRAINERS)
def test_model_fits_training_data_and_round_trips_through_save_and_load(
    spark, sample, examples, models, output, name
):
    probabilities = column(models[name].transform(examples), "probabilities")
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert (probabilities.argmax(axis=1) + 1 == sample[1]).mean() > 0.83

    record = json.loads(json.dumps(models[name].save(output), allow_nan=False))
    loaded = type(models[name]).load(spark, output, record)
    assert np.allclose(
        column(loaded.transform(examples), "probabilities"), probabilities, 0, 1e-12
    )


@pytest.mark.parametrize("name", MODEL_TRAINERS)
@pytest.mark.parametrize(
    "labels", [[3], [2] * 20 + [4] * 20], ids=["one row", "two classes"]
)
def test_unseen_class_is_never_predicted(spark, name, labels):
    df = create_examples_df(spark, np.array([[label, 0.0] for label in labels]), labels)
    probabilities = column(MODEL_TRAINERS[name](df).transform(df), "probabilities")
    assert probabilities.shape == (len(labels), 4)
    assert list(probabilities.argmax(axis=1) + 1) == labels


def test_fit_raises_on_empty_input(examples):
    with pytest.raises(ValueError, match="no rows to train on"):
        LinearClassifier.fit(examples.limit(0))


@pytest.mark.parametrize("name", ["linear", "forest", "boosted"])
def test_contributions_sum_to_score_and_are_zero_for_unused_features(
    sample, examples, models, name
):
    model, class_index = models[name], sample[1] - 1
    contributions_col = model.contributions(col("features"), col("nova_group"))
    contributions = column(examples.withColumn("split", contributions_col), "split")
    if name == "forest":
        scores = column(model.transform(examples), "probabilities")
    else:
        scores = predict_margins(model, sample[0]).T
    reconstructed = model.base_values()[class_index] + contributions.sum(axis=1)
    assert reconstructed == pytest.approx(
        scores[np.arange(len(scores)), class_index], abs=1e-9
    )
    assert not contributions[:, 3].any()


def test_linear_model_minimises_class_weighted_regularised_loss(sample, models):
    (matrix, labels), model = sample, models["linear"]
    weights = len(labels) / (4 * np.bincount(labels)[labels])
    errors = (
        base.softmax(predict_margins(model, matrix)) - (labels == np.c_[1:5])
    ) * weights
    assert np.abs(errors @ matrix + model.coefficients).max() < 0.05
    assert np.abs(errors.sum(axis=1)).max() < 0.05


@pytest.mark.parametrize("value", [3.0, 1e17, -1.7e308, float("inf")])
def test_linear_scores_match_contributions_for_extreme_values(spark, models, value):
    model = models["linear"]
    df = create_examples_df(spark, np.array([[value, 1e16, 0, 1]]), [1])
    contribution_cols = (
        model.contributions(col("features"), lit(nova)) for nova in (1, 2, 3, 4)
    )
    scores = model.base_values() + np.sum(df.select(*contribution_cols).first(), axis=1)
    scored_df = model.transform(df)
    assert column(scored_df, "probabilities")[0] == pytest.approx(base.softmax(scores))
    assert "Python" not in physical_plan(scored_df)


def test_knn_classifier_matches_brute_force(sample, examples, models):
    matrix, labels = sample
    nearest = np.linalg.norm(matrix[:, None] - matrix, axis=2).argsort(axis=1)[:, :15]
    expected = (labels[nearest][:, :, None] == np.r_[1:5]).mean(axis=1)
    assert np.allclose(
        column(models["voting"].transform(examples), "probabilities"), expected
    )


def test_binning_uses_one_bin_for_frequent_value_and_separates_rare_values(spark):
    values = np.concatenate([np.zeros(900), np.linspace(1, 50, 300)])
    matrix = np.column_stack([values, np.arange(1200) == 0])
    binned = to_bins(
        matrix,
        compute_bin_edges(create_examples_df(spark, matrix, [1] * 1200), 1200, 16),
    )
    assert len(set(binned[0][:900])) == 1 and len(set(binned[0][900:])) >= 12
    assert len(set(binned[1])) == 2


def test_extreme_outlier_does_not_collapse_bins(spark):
    rng = np.random.default_rng(3)
    matrix = np.column_stack([rng.integers(30, size=25_000), rng.random(25_000)])
    matrix[0] = 2e9
    scaled = (matrix - matrix.mean(axis=0)) / matrix.std(axis=0)
    edges = compute_bin_edges(
        create_examples_df(spark, scaled, [1] * 25_000), 25_000, BoostingSettings().bins
    )
    discrete_counts, uniform_counts = map(np.bincount, to_bins(scaled, edges))
    assert (
        len(discrete_counts) == 31
        and len(uniform_counts) == 255
        and np.ptp(uniform_counts) <= 1
    )


def fit_reference_tree(bins, gradient, hessian, depth):
    """Fit a tree by exhaustive split search and return each row's Newton step."""

    def score_node(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    splits = [values <= edge for values in bins for edge in np.unique(values)]
    valid_splits = [
        split
        for split in splits
        if min(hessian[split].sum(), hessian[~split].sum()) >= 1
    ]
    best = max(
        valid_splits,
        key=lambda split: score_node(split) + score_node(~split),
        default=None,
    )
    steps = np.full(len(hessian), -gradient.sum() / (hessian.sum() + 1))
    if (
        depth
        and best is not None
        and score_node(best) + score_node(~best) > score_node(slice(None))
    ):
        for mask in best, ~best:
            steps[mask] = fit_reference_tree(
                bins[:, mask], gradient[mask], hessian[mask], depth - 1
            )
    return steps


def test_boosting_matches_reference_implementation(sample, examples):
    matrix, labels = sample
    settings = BoostingSettings(rounds=6, depth=2, row_share=1, feature_share=1)
    model = BoostedClassifier.fit(examples, settings)
    bins = to_bins(matrix, model.edges)
    one_hot = labels == np.c_[1:5]
    margins = np.repeat(model.priors[:, None], len(labels), axis=1)
    for _ in range(settings.rounds):
        for margin, prob, target in zip(
            margins, base.softmax(margins), one_hot, strict=True
        ):
            margin += 0.1 * fit_reference_tree(
                bins, prob - target, prob * (1 - prob), settings.depth
            )
    assert np.allclose(model.margins(matrix), margins, atol=2e-3)


def test_default_trees_match_reference_trees_on_subsampled_rows(sample, examples):
    (matrix, labels), model = sample, BoostedClassifier.fit(examples)
    bins = to_bins(matrix, model.edges)
    one_hot = labels == np.c_[1:5]
    row_hashes = column(
        examples.withColumn("ticket", ticket("example_id", "rows", 42)), "ticket"
    )
    assert (len(model.trees), model.trees.depth, model.edges.shape[1] + 1) == (
        1200,
        6,
        255,
    )
    for tree in [*range(12), 121, 602, 1199]:
        class_index = tree % 4
        probs = base.softmax(
            replace(model, trees=model.trees[: tree - class_index]).margins(matrix)
        )
        (sampled,) = (
            histograms._deterministic_uniform(
                row_hashes.view(np.uint64), np.uint64([tree + 1])
            )
            < 0.9
        )
        gradient = (
            np.rint((probs - one_hot) * histograms.FIXED_POINT_SCALE)
            / histograms.FIXED_POINT_SCALE
        )
        hessian = (
            np.ceil(probs * (1 - probs) * histograms.FIXED_POINT_SCALE)
            / histograms.FIXED_POINT_SCALE
        )
        steps = fit_reference_tree(
            bins[:, sampled],
            gradient[class_index, sampled],
            hessian[class_index, sampled],
            6,
        )
        assert model.trees[tree : tree + 1].margins(bins)[0, sampled] == pytest.approx(
            0.1 * steps
        )


def test_max_leaves_keeps_highest_gain_splits(sample, examples):
    def fit_first_round(**overrides):
        settings = BoostingSettings(
            rounds=1, depth=8, row_share=1, feature_share=1, l2_penalty=0
        )
        model = BoostedClassifier.fit(examples, replace(settings, **overrides))
        return model.trees.cover > 0, (model.trees.value**2 * model.trees.cover).sum(
            axis=1
        )

    (
        (stump, stump_gain),
        (two_leaf, two_leaf_gain),
        (five_leaf, five_leaf_gain),
        (_, full_gain),
    ) = (
        fit_first_round(**overrides)
        for overrides in ({"depth": 1}, {"max_leaves": 2}, {"max_leaves": 5}, {})
    )
    assert [set(leaves.sum(axis=1)) for leaves in (stump, two_leaf, five_leaf)] == [
        {2},
        {2},
        {5},
    ]
    assert (
        two_leaf_gain == pytest.approx(stump_gain)
        and (stump_gain < five_leaf_gain).all()
        and (five_leaf_gain < full_gain).all()
    )


def test_boosting_is_independent_of_partitioning_and_checkpointing(
    sample, examples, models, monkeypatch
):
    monkeypatch.setattr(base, "MAX_EXAMPLES_PER_TASK", 100)
    monkeypatch.setattr(boosting, "ONE_TASK_EXAMPLES", 0)
    monkeypatch.setattr(boosting, "_LEVELS_PER_CHECKPOINT", 7)
    monkeypatch.setattr(boosting, "_HISTOGRAMS_PER_MERGE", 3)
    retrained = BoostedClassifier.fit(examples.repartition(13), SMALL_BOOSTING_SETTINGS)
    assert np.array_equal(
        retrained.margins(sample[0]), models["boosted"].margins(sample[0])
    )


def test_boosting_recovers_from_cache_eviction(
    spark, sample, examples, models, monkeypatch
):
    original_split = boosting._split

    def evict_cache_and_split(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_split(*args)

    monkeypatch.setattr(boosting, "_split", evict_cache_and_split)
    monkeypatch.setattr(boosting, "ONE_TASK_EXAMPLES", 0)
    monkeypatch.setattr(boosting, "_LEVELS_PER_CHECKPOINT", 5)
    retrained = BoostedClassifier.fit(examples, SMALL_BOOSTING_SETTINGS)
    assert np.array_equal(
        retrained.margins(sample[0]), models["boosted"].margins(sample[0])
    )


def test_boosting_persists_once_per_round_and_collects_sparse_histograms(
    spark, monkeypatch
):
    persisted_rdds = []
    result_sizes = []
    persist = RDD.persist
    collect = RDD.collect

    def spy_persist(rdd, level):
        persisted_rdds.append(rdd)
        return persist(rdd, level)

    def spy_collect(rdd):
        results = collect(rdd)
        result_sizes.extend(len(pickle.dumps(result)) for result in results)
        return results

    monkeypatch.setattr(RDD, "persist", spy_persist)
    monkeypatch.setattr(RDD, "collect", spy_collect)
    monkeypatch.setattr(boosting, "ONE_TASK_EXAMPLES", 0)
    flags = np.random.default_rng(2).integers(2, size=(600, 10))
    BoostedClassifier.fit(
        create_examples_df(spark, flags * 1.0, 1 + flags[:, :3].sum(axis=1)),
        SMALL_BOOSTING_SETTINGS,
    )
    dense_histogram_bytes = 10 * SMALL_BOOSTING_SETTINGS.bins * 8
    assert (
        len(persisted_rdds) == SMALL_BOOSTING_SETTINGS.rounds
        and max(result_sizes) < dense_histogram_bytes
    )


def test_boosting_stops_early_when_validation_loss_stops_improving(spark, sample):
    noise_df = create_examples_df(
        spark, sample[0], np.random.default_rng(1).integers(1, 5, 900)
    )
    model = BoostedClassifier.fit(
        noise_df, replace(SMALL_BOOSTING_SETTINGS, rounds=60, patience=3)
    )
    assert 4 <= len(model.trees) <= 4 * 20


def compute_conditional_expectation(trees, tree, bins, known_features, node=0):
    """Return a node's cover (training weight) and expected value given only ``known_features``."""
    num_internal_nodes = trees.feature.shape[1]
    if node >= num_internal_nodes:
        return (
            trees.cover[tree, node - num_internal_nodes],
            trees.value[tree, node - num_internal_nodes],
        )
    left, right = (
        compute_conditional_expectation(
            trees, tree, bins, known_features, 2 * node + side
        )
        for side in (1, 2)
    )
    feature = trees.feature[tree, node]
    threshold = trees.last_left[tree, node]
    cover = left[0] + right[0]
    if feature in known_features or threshold == LAST_BIN:
        return cover, (right if bins[feature] > threshold else left)[1]
    return cover, (left[0] * left[1] + right[0] * right[1]) / cover


@pytest.mark.parametrize("position", [0, 3])
def test_shapley_values_match_brute_force(sample, models, position):
    model, matrix = models["boosted"], sample[0][:8]
    trees = model.trees.of_class(position)
    subsets = [
        frozenset(subset)
        for size in range(5)
        for subset in combinations(range(4), size)
    ]
    actual = model.shapley_values(matrix, position)
    for bins, values in zip(to_bins(matrix, model.edges).T, actual, strict=True):
        expectations = {
            s: sum(
                compute_conditional_expectation(trees, t, bins, s)[1] for t in range(6)
            )
            for s in subsets
        }
        expected = [
            sum(
                (expectations[s | {n}] - expectations[s]) / (4 * comb(3, len(s)))
                for s in subsets
                if n not in s
            )
            for n in range(4)
        ]
        assert values == pytest.approx(expected, abs=1e-9)
