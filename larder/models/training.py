"""The six model configurations and the shared feature matrix used to train and evaluate them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftleft

from larder.columns import LABEL
from larder.features.matrix import Featurizer
from larder.features.text import TEXT_COMPONENTS
from larder.models import forest, linear, voting
from larder.models.base import Classifier
from larder.models.binned_forest import fit_forest
from larder.models.boosting import BoostedClassifier, BoostingSettings
from larder.models.product_model import ProductModel
from larder.operators.leakage import check_no_leakage
from larder.operators.sampling import (
    DROPOUT_RATE,
    SEED,
    augmentation_condition,
    assign_train_test_split,
    augment_with_stubs,
)
from larder.sources.workspace import materialize

_DEFAULT_BOOSTING_SETTINGS = BoostingSettings()


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters that jobs expose as options. Spark limits forest depth to 30."""

    forest_trees: int = forest.NUM_TREES
    forest_depth: int = forest.MAX_DEPTH
    forest_bins: int = forest.MAX_BINS
    boosting_rounds: int = _DEFAULT_BOOSTING_SETTINGS.rounds
    learning_rate: float = _DEFAULT_BOOSTING_SETTINGS.learning_rate
    bins: int = _DEFAULT_BOOSTING_SETTINGS.bins
    neighbours: int = voting.NUM_NEIGHBOURS

    def of_run(self, run_no: int) -> dict:
        """Return all hyperparameters of the run's classifier, as stored in the run record."""
        boosting_settings = replace(
            _DEFAULT_BOOSTING_SETTINGS,
            rounds=self.boosting_rounds,
            learning_rate=self.learning_rate,
            bins=self.bins,
        )
        # Smaller trees with no row or feature subsampling, and early stopping on held-out rows.
        early_stopping_settings = replace(
            boosting_settings,
            depth=8,
            max_leaves=31,
            row_share=1.0,
            feature_share=1.0,
            patience=10,
        )
        forest_settings = {
            "trees": self.forest_trees,
            "depth": self.forest_depth,
            "bins": self.forest_bins,
        }
        return {
            NUTRIENTS_ONLY: {"max_iterations": linear.MAX_ITERATIONS},
            WITH_TEXT: {"max_iterations": linear.MAX_ITERATIONS},
            RANDOM_FOREST: {**forest_settings, "seed": SEED},
            EARLY_STOPPED_TREES: asdict(early_stopping_settings),
            BOOSTED_TREES: asdict(boosting_settings),
            VOTING: {"neighbours": self.neighbours},
        }[run_no]


DEFAULT_MODEL_SETTINGS = ModelSettings()


@dataclass(frozen=True)
class RunConfig:
    model_family: str
    fit: Callable[..., Classifier]
    role: str = "model-comparison"
    include_text: bool = True
    include_frequencies: bool = True
    has_trees: bool = False


def _fit_boosted(examples: DataFrame, **settings) -> Classifier:
    return BoostedClassifier.fit(examples, BoostingSettings(**settings))


NUTRIENTS_ONLY, WITH_TEXT, RANDOM_FOREST, EARLY_STOPPED_TREES, BOOSTED_TREES, VOTING = (
    range(1, 7)
)

_LINEAR_CONFIG = RunConfig(
    "logreg", linear.LinearClassifier.fit, "text-ablation", include_frequencies=False
)
RUN_CONFIGS = {
    NUTRIENTS_ONLY: replace(_LINEAR_CONFIG, include_text=False),
    WITH_TEXT: _LINEAR_CONFIG,
    RANDOM_FOREST: RunConfig("random_forest", fit_forest, has_trees=True),
    EARLY_STOPPED_TREES: RunConfig("hist_gbdt", _fit_boosted, has_trees=True),
    BOOSTED_TREES: RunConfig("boosted_trees", _fit_boosted, has_trees=True),
    VOTING: RunConfig("knn", voting.NeighbourClassifier.fit),
}


def split_for_training(clean_df: DataFrame) -> DataFrame:
    """Validate and materialize a cleaned table with ``row_id``, and add the train/test ``side``."""
    if LABEL not in clean_df.columns:
        raise ValueError(f"training needs the label column {LABEL}")
    return assign_train_test_split(
        materialize(check_no_leakage(clean_df, allowed=[LABEL]))
    )


@dataclass(frozen=True)
class TrainingSet:
    """A featurizer fitted on the stub-augmented train split, and the matrix of all rows.

    In the test split, ``is_twin`` flags the stub copy of each row. The feature steps are
    independent, so every configuration selects its columns from the same materialized matrix.
    """

    featurizer: Featurizer
    matrix: DataFrame

    @classmethod
    def build(
        cls,
        split_df: DataFrame,
        stop_words: Sequence[str],
        runs: Sequence[int],
        dropout_rate: float = DROPOUT_RATE,
        text_components: int = TEXT_COMPONENTS,
    ) -> TrainingSet:
        if not runs or not set(runs) <= set(RUN_CONFIGS):
            raise ValueError(
                f"choose runs from {sorted(RUN_CONFIGS)}, not {list(runs)}"
            )
        is_test = col("side") == "test"
        should_augment = augmentation_condition(
            split_df.filter(~is_test), rate=dropout_rate
        )
        augmented_df = augment_with_stubs(split_df, is_test | should_augment)
        featurizer = Featurizer.fit(
            augmented_df.filter(~is_test),
            stop_words,
            include_text=any(RUN_CONFIGS[run].include_text for run in runs),
            include_frequencies=any(
                RUN_CONFIGS[run].include_frequencies for run in runs
            ),
            text_components=text_components,
        )
        output_cols = "row_id", "side", "is_twin", LABEL, *featurizer.blocks
        return cls(
            featurizer,
            materialize(featurizer.transform(augmented_df).select(*output_cols)),
        )

    def fit(self, run_no: int, settings: dict | None = None) -> ProductModel:
        """Fit a run configuration, with ``settings`` as returned by :meth:`ModelSettings.of_run`."""
        config = RUN_CONFIGS[run_no]
        settings = settings or DEFAULT_MODEL_SETTINGS.of_run(run_no)
        featurizer = self.featurizer.narrowed(
            include_text=config.include_text,
            include_frequencies=config.include_frequencies,
        )
        return ProductModel(
            featurizer, config.fit(self.examples(featurizer), **settings)
        )

    def examples(self, featurizer: Featurizer) -> DataFrame:
        """Return the training examples with the feature vector defined by ``featurizer``."""
        example_id = shiftleft("row_id", 1).bitwiseOR(col("is_twin").cast("bigint"))
        return self.matrix.filter(col("side") == "train").select(
            example_id.alias("example_id"), LABEL, featurizer.vector().alias("features")
        )

    def score_test_rows(self, model: ProductModel) -> DataFrame:
        """Predict ``probabilities`` for each test row and its stub copy, flagged by ``is_stub``."""
        test_df = self.matrix.filter(col("side") == "test").select(
            "row_id",
            LABEL,
            col("is_twin").alias("is_stub"),
            model.featurizer.vector().alias("features"),
        )
        return model.classifier.transform(test_df).drop("features")
