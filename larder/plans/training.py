"""Jobs that split the clean table, train models on it, and package the champion model."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from larder.columns import CLEAN_COLUMNS, LABEL, MODEL_INPUTS
from larder.features.text import TEXT_COMPONENTS
from larder.functions.numbers import array_sum
from larder.functions.predictions import likeliest_class
from larder.models import training
from larder.models.product_model import (
    CANDIDATE,
    CHAMPION,
    ModelStore,
    ProductModel,
    run_alias,
)
from larder.models.registry import SWEEP_ROLE, get_registered_run_id
from larder.models.tracking import (
    OWN_EXPERIMENT,
    STUB_METRICS,
    Experiment,
    recorded_run,
)
from larder.models.training import (
    DEFAULT_MODEL_SETTINGS,
    ModelSettings,
    TrainingSet,
    split_for_training,
)
from larder.operators.metrics import METRICS
from larder.operators.reshaping import union_all
from larder.operators.sampling import (
    DROPOUT_RATE,
    augmentation_condition,
    assign_train_test_split,
    augment_with_stubs,
)
from larder.plans.common import (
    class_count_aggregates,
    load_clean_rows,
    resolve_output_folder,
    publish,
    stop_words,
    load_training_rows,
)
from larder.session import run_concurrently, report
from larder.sources.store import StoredTable
from larder.sources.workspace import checkpoint, materialize

ROUND_TRIP_TOLERANCE = 1e-6

_TRAIN_FILTER = "side = 'train'"


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign clean rows to a deterministic 80/20 train/test split that is exact within each class.

    Rows are sampled by a seeded hash of ``row_id``, so every run uses the same test set regardless
    of the table's physical layout.
    """
    split_df = assign_train_test_split(
        checkpoint(load_clean_rows(spark, data_dir).select("row_id", LABEL))
    )
    aggregates = {"rows": count(LABEL), **class_count_aggregates()}
    counts_df = split_df.groupBy("side").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    for row in counts_df.collect():
        report("split", **row.asDict())
    return split_df


def stub_augmentation(
    spark: SparkSession, data_dir: str, *, rate: float = DROPOUT_RATE
) -> DataFrame:
    """Augment the clean rows with stub copies so that every class has incomplete examples.

    Training rows without ingredients mostly belong to one class, while live ones span all four. To
    compensate, a fraction ``rate`` of each class is copied without ingredients, categories and
    counts.
    """
    clean_df = materialize(load_clean_rows(spark, data_dir))
    augmented_df = augment_with_stubs(
        clean_df, augmentation_condition(clean_df, rate=rate)
    )
    return augmented_df.select("row_id", "is_twin", *CLEAN_COLUMNS)


def logistic_text_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression test predictions without (run 1) and with (run 2) text features.

    Both runs use the same split, augmentation and model family, so the difference between them
    measures the contribution of names and ingredients.
    """
    return _predict_test_set(
        spark, data_dir, [training.NUTRIENTS_ONLY, training.WITH_TEXT]
    )


def random_forest_model(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
) -> DataFrame:
    """Return test predictions of the class-balanced random forest for complete rows and stubs.

    The forest has 300 trees and uses all features. Features and trees are fitted on the augmented
    training set.
    """
    return _predict_single_run(spark, data_dir, training.RANDOM_FOREST, settings)


def boosted_trees_model(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
) -> DataFrame:
    """Return test predictions of the champion boosted trees for complete rows and stubs.

    The model has 300 trees of depth 6 per class, each subsampling 90% of the rows and features.
    Features and trees are fitted on the augmented training set.
    """
    return _predict_single_run(spark, data_dir, training.BOOSTED_TREES, settings)


def early_stopped_trees_model(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
) -> DataFrame:
    """Return test predictions of boosted trees with early stopping on a validation set.

    This is run 4: smaller trees without row subsampling, for when the champion's fixed number of
    trees is more than the data needs.
    """
    return _predict_single_run(spark, data_dir, training.EARLY_STOPPED_TREES, settings)


def nearest_neighbour_model(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
) -> DataFrame:
    """Return k-nearest-neighbour (k = 15) test predictions for complete rows and stubs.

    The search is exact and uses all features. As a non-parametric model, it shows how well the
    features alone separate the classes.
    """
    return _predict_single_run(spark, data_dir, training.VOTING, settings)


def train_run_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    runs: Sequence[int] = tuple(training.RUN_CONFIGS),
    dropout_rate: float = DROPOUT_RATE,
    text_components: int = TEXT_COMPONENTS,
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
) -> DataFrame:
    """Train the model configurations on one split and compare them on complete and stub test rows.

    Runs 1 and 2 are logistic regression without and with text, 3 is the random forest, 4 and 5 are
    boosted trees with and without early stopping, and 6 is k-nearest neighbours. Most live records
    are incomplete, so each run also gets ``sparse_`` metrics.

    Appends to ``runs``, ``confusion_matrices`` and ``feature_importance``. Fails on a grade column,
    a missing label, or a test row that leaks into the training set.
    """
    experiment = Experiment(
        load_training_rows(spark, data_dir), stop_words(spark, data_dir)
    )
    trained_runs = experiment.train(
        runs, dropout_rate, text_components, models=settings
    )
    return experiment.record(trained_runs, resolve_output_folder(spark, output)).select(
        col("run_no").cast("int"),
        "model_family",
        "n_train",
        "n_test",
        "feature_count",
        *METRICS,
        *(f"sparse_{name}" for name in STUB_METRICS),
    )


def dropout_rate_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rates: Sequence[float] = (0.0, 0.1, 0.2, 0.3),
    run_no: int = training.BOOSTED_TREES,
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
) -> DataFrame:
    """Measure how the stub augmentation rate trades off accuracy on complete and sparse records.

    The features and model are refitted for each rate on the same split. The runs are appended to
    ``runs`` with a role that excludes them from champion selection.
    """
    experiment = Experiment(
        load_training_rows(spark, data_dir), stop_words(spark, data_dir)
    )
    train = partial(
        experiment.train, [run_no], role=SWEEP_ROLE, models=settings, rank=False
    )
    trained_runs = [
        run
        for (run,) in run_concurrently(spark, *(partial(train, rate) for rate in rates))
    ]
    dropout_percent = F.round(100 * col("text_dropout_frac").cast("double"))
    return experiment.record(trained_runs, resolve_output_folder(spark, output)).select(
        dropout_percent.cast("int").alias("dropout_percent"),
        "n_train_source",
        "n_twins",
        "n_test",
        "f1_macro",
        "accuracy",
        "sparse_f1_macro",
        "sparse_f1_class_3",
        "sparse_f1_class_4",
    )


def package_champion(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    run_no: int | None = None,
    dropout_rate: float = DROPOUT_RATE,
    text_components: int = TEXT_COMPONENTS,
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
) -> DataFrame:
    """Save the champion to ``models`` and verify that the reloaded model's predictions match.

    The champion is the run named by the ``registry`` in ``output``, refitted from its record in
    ``runs``; this fails if the data has changed since. Without a registry it defaults to the
    boosted trees. ``run_no`` overrides the configuration in either case. The other options apply
    only when there is no registry or ``run_no`` is given.

    The artifact contains the classifier and all fitted features, and needs no training table. The
    model inputs are written to ``drift_baseline`` for later comparison with live data.
    """
    output_dir = resolve_output_folder(spark, output)
    stopwords = stop_words(spark, data_dir)
    clean_df = load_training_rows(spark, data_dir)
    registry = StoredTable(spark, f"{output_dir}/registry")
    if run_no is None and registry.exists():
        experiment = Experiment(clean_df, stopwords)
        run_id = get_registered_run_id(registry, OWN_EXPERIMENT)
        ((model, _),) = experiment.refit([recorded_run(spark, output_dir, run_id)])
        return package_model(model, experiment.split, output_dir, run_id)
    split_df = split_for_training(clean_df)
    run_no = run_no or training.BOOSTED_TREES
    training_set = TrainingSet.build(
        split_df.filter(_TRAIN_FILTER),
        stopwords,
        [run_no],
        dropout_rate,
        text_components,
    )
    return package_model(
        training_set.fit(run_no, settings.of_run(run_no)), split_df, output_dir
    )


def package_model(
    model: ProductModel, clean_df: DataFrame, output: str, run_id: int | None = None
) -> DataFrame:
    """Save ``model`` with its ``drift_baseline`` and return the round-trip comparison.

    The model is first saved as a candidate. The champion alias and the ``run_id`` alias, which is
    used for rollbacks, are updated only if the reloaded model's predictions match on every row.
    """
    store = ModelStore(clean_df.sparkSession, f"{output}/models")
    artifact = store.publish(model, CANDIDATE)
    comparison_df = materialize(
        _compare_round_trip(model, store.load(CANDIDATE), clean_df)
    )
    if mismatch := comparison_df.filter(~col("round_trip_ok")).first():
        raise RuntimeError(f"the saved model scores row {mismatch.row_id} differently")
    baseline_df = store.baseline_of(artifact).replace(clean_df.select(*MODEL_INPUTS))
    publish(baseline_df, output, "drift_baseline")
    if run_id is not None:
        store.point(run_alias(run_id), artifact)
    store.point(CHAMPION, artifact)
    report(
        "packaged",
        artifact=artifact,
        features=len(store.load(CHAMPION).featurizer.names),
    )
    return comparison_df


def build_training_set(spark: SparkSession, data_dir: str, run_no: int) -> TrainingSet:
    """Build a training set from the train split only, with the features that ``run_no`` needs."""
    split_df = split_for_training(load_training_rows(spark, data_dir))
    return TrainingSet.build(
        split_df.filter(_TRAIN_FILTER), stop_words(spark, data_dir), [run_no]
    )


def load_serving_model(
    spark: SparkSession, data_dir: str, models: str | None, run_no: int
) -> ProductModel:
    """Load the champion from ``models``. If that is None, train and publish ``run_no`` first."""
    store = ModelStore(spark, resolve_output_folder(spark, models))
    if models is None:
        store.publish(build_training_set(spark, data_dir, run_no).fit(run_no))
    return store.load()


def _compare_round_trip(
    model: ProductModel, reloaded_model: ProductModel, clean_df: DataFrame
) -> DataFrame:
    inputs_df = clean_df.select("row_id", *MODEL_INPUTS)
    original_df = model.predict(inputs_df).select(
        "row_id", "predicted_nova", "confidence"
    )
    reloaded_df = reloaded_model.predict(inputs_df).select(
        "row_id",
        col("predicted_nova").alias("reloaded_nova"),
        col("confidence").alias("reloaded_confidence"),
        array_sum("probabilities").alias("total"),
    )
    predictions_match = (
        (col("predicted_nova") == col("reloaded_nova"))
        & (
            F.abs(col("confidence") - col("reloaded_confidence"))
            <= ROUND_TRIP_TOLERANCE
        )
        & (F.abs(col("total") - 1) <= ROUND_TRIP_TOLERANCE)
    )
    joined_df = (
        clean_df.select("row_id", LABEL)
        .join(original_df, "row_id")
        .join(reloaded_df, "row_id")
    )
    return joined_df.withColumn("round_trip_ok", predictions_match).drop("total")


def _predict_single_run(
    spark: SparkSession, data_dir: str, run_no: int, settings: ModelSettings
) -> DataFrame:
    return _predict_test_set(spark, data_dir, [run_no], settings).drop("run_no")


def _predict_test_set(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[int],
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
) -> DataFrame:
    split_df = split_for_training(load_training_rows(spark, data_dir))
    training_set = TrainingSet.build(split_df, stop_words(spark, data_dir), runs)

    def fit_and_score(run_no: int) -> DataFrame:
        model = training_set.fit(run_no, settings.of_run(run_no))
        return training_set.score_test_rows(model).withColumn("run_no", lit(run_no))

    scored_df = union_all(
        run_concurrently(spark, *(partial(fit_and_score, run_no) for run_no in runs))
    )
    is_stub = col("is_stub")
    predicted_class = likeliest_class("probabilities")
    return scored_df.groupBy("run_no", "row_id", LABEL).agg(
        F.max(when(~is_stub, col("probabilities"))).alias("probabilities"),
        F.max(when(~is_stub, predicted_class)).alias("predicted_nova"),
        F.max(when(is_stub, predicted_class)).alias("stub_predicted_nova"),
    )
