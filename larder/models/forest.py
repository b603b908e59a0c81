"""Class-balanced random forest with decision-path feature contributions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zip_with

from larder.columns import CLASSES, LABEL
from larder.functions.arrays import to_matrix
from larder.models.base import (
    balanced_class_weight,
    count_examples_per_class,
    compute_contributions,
    compute_num_tasks,
)
from larder.operators.reshaping import union_all
from larder.operators.sampling import SEED
from larder.session import run_concurrently
from larder.sources.workspace import checkpoint, new_scratch_folder

NUM_TREES = 300
MAX_DEPTH = 16
MAX_BINS = 32

_NUM_SUBFORESTS = 4
_MIN_EXAMPLES_PER_TASK = 32_000
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}}


@dataclass(frozen=True)
class _FlatForest:
    """All nodes of a forest in flat arrays. Both children of a leaf point to the leaf itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    class_shares: np.ndarray

    def path_contributions(self, matrix: np.ndarray, class_index: int) -> np.ndarray:
        """Attribute the change in class probability at each split to the split feature."""
        node_probs = np.ascontiguousarray(self.class_shares[:, class_index])
        values = matrix.ravel()
        contributions = np.zeros(matrix.size)
        row_offsets = np.arange(len(matrix)) * matrix.shape[1]
        for root in self.roots:
            node, previous = np.full(len(matrix), root), None
            while not np.array_equal(node, previous):
                flat_index = row_offsets + self.feature[node]
                goes_right = values[flat_index] > self.threshold[node]
                previous = node
                node = self.children.take(2 * node + goes_right)
                contributions[flat_index] += node_probs[node] - node_probs[previous]
        return contributions.reshape(matrix.shape) / len(self.roots)


@dataclass(frozen=True)
class ForestClassifier:
    """A random forest made up of several subforests (``groves``) that are trained concurrently.

    Every task shuffles statistics for every node, so several small fits with few tasks each keep
    the cores busy with far less shuffle traffic than one fit with many tasks.
    """

    groves: tuple[RandomForestClassificationModel, ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        trees: int = NUM_TREES,
        depth: int = MAX_DEPTH,
        bins: int = MAX_BINS,
        seed: int = SEED,
    ) -> ForestClassifier:
        class_counts = count_examples_per_class(examples)
        num_partitions = compute_num_tasks(
            examples, sum(class_counts.values()), _MIN_EXAMPLES_PER_TASK
        )
        # Rows are sampled by position, so reproducibility requires a fixed partitioning and order.
        sorted_df = examples.repartition(
            num_partitions, "example_id"
        ).sortWithinPartitions("example_id")
        weighted_df = sorted_df.select(
            (col(LABEL) - 1.0).alias("label", metadata=_LABEL_METADATA),
            balanced_class_weight(class_counts).alias("weight"),
            array_to_vector(col("features")).alias("_vector"),
        )
        train_df = checkpoint(weighted_df)

        def fit_subforest(index: int) -> RandomForestClassificationModel:
            return RandomForestClassifier(
                featuresCol="_vector",
                weightCol="weight",
                rawPredictionCol=f"_votes_{index}",
                probabilityCol="",
                predictionCol="",
                numTrees=len(range(index, trees, _NUM_SUBFORESTS)),
                featureSubsetStrategy="sqrt",
                maxDepth=depth,
                maxBins=bins,
                cacheNodeIds=True,
                # Spark adds the partition index to the seed, so seeds must be far apart.
                seed=seed + (index << 32),
            ).fit(train_df)

        jobs = (
            partial(fit_subforest, index)
            for index in range(min(_NUM_SUBFORESTS, trees))
        )
        return cls(tuple(run_concurrently(examples.sparkSession, *jobs)))

    def transform(self, rows: DataFrame) -> DataFrame:
        scored_df = rows.withColumn("_vector", array_to_vector(col("features")))
        for subforest in self.groves:
            scored_df = subforest.transform(scored_df)
        votes = (
            vector_to_array(col(subforest.getRawPredictionCol()))
            for subforest in self.groves
        )
        total_votes = reduce(partial(zip_with, f=lambda a, b: a + b), votes)
        num_trees = sum(subforest.getNumTrees for subforest in self.groves)
        probabilities = F.transform(total_votes, lambda vote: vote / num_trees)
        return scored_df.select(*rows.columns, probabilities.alias("probabilities"))

    def base_values(self) -> np.ndarray:
        return self._nodes.class_shares[self._nodes.roots].mean(axis=0)

    def contributions(self, features: Column, nova: Column) -> Column:
        """Return each feature's contribution to the probability of class ``nova``."""
        return compute_contributions(self._nodes.path_contributions, features, nova)

    @cached_property
    def _nodes(self) -> _FlatForest:
        """Save the model and read its nodes back, since PySpark does not expose them directly.

        Collects fewer than 2^(depth + 1) nodes per tree to the driver.
        """
        spark = SparkSession.active()
        folder = new_scratch_folder(spark)
        subforest_dfs = (
            spark.read.parquet(f"{folder}/{name}/data").withColumn("grove", lit(name))
            for name in self.save(folder)["groves"]
        )
        nodes_df = union_all(subforest_dfs).selectExpr(
            "grove",
            "treeID",
            "nodeData.id",
            "nodeData.impurityStats",
            "greatest(nodeData.split.featureIndex, 0) AS feature",
            "zeroifnull(get(nodeData.split.leftCategoriesOrThreshold, 0)) AS threshold",
            "array(nodeData.leftChild, nodeData.rightChild) AS children",
        )
        table = nodes_df.toArrow().sort_by(
            [(key, "ascending") for key in ("grove", "treeID", "id")]
        )
        node_id = table["id"].to_numpy()[:, None]
        global_index = np.arange(len(table))[:, None]
        children = to_matrix(table["children"])
        weights = to_matrix(table["impurityStats"])
        return _FlatForest(
            roots=np.flatnonzero(node_id == 0),
            feature=table["feature"].to_numpy(),
            threshold=table["threshold"].to_numpy(),
            children=np.where(
                children < 0, global_index, global_index - node_id + children
            ),
            class_shares=weights
            / np.maximum(weights.sum(axis=1, keepdims=True), 1e-300),
        )

    def save(self, folder: str) -> dict:
        subforests = {
            f"grove-{i}": subforest for i, subforest in enumerate(self.groves)
        }
        jobs = (
            partial(subforest.save, f"{folder}/{name}")
            for name, subforest in subforests.items()
        )
        run_concurrently(SparkSession.active(), *jobs)
        return {"groves": list(subforests)}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, record: dict) -> ForestClassifier:
        paths = (f"{folder}/{name}" for name in record["groves"])
        return cls(tuple(map(RandomForestClassificationModel.load, paths)))
