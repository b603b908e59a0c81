"""k-nearest-neighbours (k-NN) classification."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, struct, xxhash64

from larder.columns import CLASSES, LABEL
from larder.operators.neighbours import find_nearest_neighbours
from larder.sources.workspace import materialize

NUM_NEIGHBOURS = 15


@dataclass(frozen=True)
class NeighbourClassifier:
    """Stores the training examples in ``voters`` and scores rows with an exact k-NN join."""

    voters: DataFrame
    neighbours: int

    @classmethod
    def fit(
        cls, examples: DataFrame, neighbours: int = NUM_NEIGHBOURS
    ) -> NeighbourClassifier:
        train_df = examples.select("example_id", LABEL, "features")
        return cls(train_df.toDF("point_id", "label", "vector"), neighbours)

    def transform(self, df: DataFrame) -> DataFrame:
        # Materialize before assigning IDs so that a retried task reads the same rows in order.
        indexed_df = materialize(df).withColumn("query_id", _row_position())
        queries_df = indexed_df.select("query_id", col("features").alias("vector"))
        vote_fractions = (
            count_if(col("label") == nova) / count("label") for nova in CLASSES
        )
        neighbours_df = find_nearest_neighbours(
            queries_df, self.voters, self.neighbours
        )
        probabilities_df = neighbours_df.groupBy("query_id").agg(
            array(*vote_fractions).alias("probabilities")
        )
        return indexed_df.join(probabilities_df, "query_id").drop("query_id")

    def save(self, path: str) -> dict:
        self.voters.write.parquet(f"{path}/voters")
        return {"neighbours": self.neighbours}

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, metadata: dict
    ) -> NeighbourClassifier:
        return cls(spark.read.parquet(f"{path}/voters"), metadata["neighbours"])


def _row_position():
    return struct(xxhash64("_metadata.file_name").alias("file"), "_metadata.row_index")
