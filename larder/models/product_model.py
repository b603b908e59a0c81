"""A model artifact bundling a featurizer and a classifier, and a store that loads it by alias."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col

from larder.features.matrix import Featurizer
from larder.functions.predictions import guarded, likeliest_class
from larder.models.base import Classifier
from larder.models.binned_forest import BinnedForest
from larder.models.boosting import BoostedClassifier
from larder.models.forest import ForestClassifier
from larder.models.linear import LinearClassifier
from larder.models.voting import NeighbourClassifier
from larder.operators.leakage import check_no_leakage
from larder.sources.store import StoredTable, VersionedFolder

CHAMPION = "champion"
CANDIDATE = "candidate"

_CLASSIFIER_TYPES_BY_NAME = {
    classifier_cls.__name__: classifier_cls
    for classifier_cls in (
        LinearClassifier,
        ForestClassifier,
        BinnedForest,
        BoostedClassifier,
        NeighbourClassifier,
    )
}


@dataclass(frozen=True)
class ProductModel:
    """Predicts the NOVA processing class of cleaned rows without needing the training table."""

    featurizer: Featurizer
    classifier: Classifier

    def featurize(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` array column. Raises if ``df`` has a stored class or grade."""
        encoded_df = self.featurizer.transform(check_no_leakage(df))
        return encoded_df.select(
            *df.columns, self.featurizer.vector().alias("features")
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``features``, ``probabilities``, ``predicted_nova`` and ``confidence`` columns."""
        return self.classifier.transform(self.featurize(df)).withColumns(
            {
                "predicted_nova": likeliest_class(guarded(col("probabilities"))),
                "confidence": array_max("probabilities"),
            }
        )

    def save(self, path: str) -> dict:
        return {
            "features": self.featurizer.save(f"{path}/features"),
            "classifier_type": type(self.classifier).__name__,
            "classifier": self.classifier.save(f"{path}/classifier"),
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> ProductModel:
        classifier_cls = _CLASSIFIER_TYPES_BY_NAME[metadata["classifier_type"]]
        return cls(
            Featurizer.load(spark, f"{path}/features", metadata["features"]),
            classifier_cls.load(spark, f"{path}/classifier", metadata["classifier"]),
        )


def run_alias(run_id: int) -> str:
    """Return the alias that links a registered run to its verified artifact."""
    return f"run-{run_id}"


class ModelStore:
    """Stores model artifacts and their aliases in a relocatable directory."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.artifacts = VersionedFolder(spark, f"{location}/artifacts")

    def publish(self, model: ProductModel, alias: str = CHAMPION) -> str:
        """Save ``model`` under ``alias`` and return the artifact name."""
        artifact_name = self.artifacts.publish(model.save).name
        self.point(alias, artifact_name)
        return artifact_name

    def point(self, alias: str, artifact_name: str) -> None:
        """Point ``alias`` at a saved artifact, for promotion or rollback."""
        resolved_name = self.artifacts.named(artifact_name).name
        self._history(alias).publish(lambda _: {"artifact": resolved_name})

    def artifact_of(self, alias: str) -> str:
        alias_version = self._history(alias).latest()
        if alias_version is None:
            raise FileNotFoundError(
                f"no model {alias!r} in {self.location}; package one first"
            )
        return alias_version.record["artifact"]

    def load(self, alias: str = CHAMPION) -> ProductModel:
        version = self.artifacts.named(self.artifact_of(alias))
        return ProductModel.load(self.spark, version.folder, version.record)

    def baseline_of(self, artifact_name: str) -> StoredTable:
        """Return an artifact's drift baseline: the model inputs of its source table."""
        return StoredTable(self.spark, f"{self.location}/baselines/{artifact_name}")

    def _history(self, alias: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.location}/aliases/{alias}")
