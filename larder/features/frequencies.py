"""Frequency encoding of brands and category tags."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    isnotnull,
    lit,
    posexplode_outer,
    try_divide,
    zeroifnull,
)

from larder.functions.text import split_non_empty
from larder.operators.joins import lookup_join
from larder.sources.workspace import materialize


@dataclass(frozen=True)
class FrequencyEncoder:
    """Encodes each value as its occurrence count divided by the number of training rows.

    Cardinality grows with the data, so the counts are kept in a DataFrame. Unseen values get
    ``fallback``, the mean frequency of the distinct values.
    """

    occurrences: DataFrame
    rows: int
    fallback: float

    @classmethod
    def of_values(cls, df: DataFrame, column: str) -> FrequencyEncoder:
        return cls._fit(df, array(column))

    @classmethod
    def of_tags(cls, df: DataFrame, column: str) -> FrequencyEncoder:
        """Fit on a column of comma-separated tags. A tag repeated in a row counts each time."""
        return cls._fit(df, split_non_empty(column, ","))

    @classmethod
    def _fit(cls, df: DataFrame, values: Column) -> FrequencyEncoder:
        # Count each input row at its first array position to avoid a second scan for the row count.
        exploded_df = df.select(posexplode_outer(values).alias("position", "value"))
        first_position_count = count_if(zeroifnull("position") == 0).alias(
            "opened_rows"
        )
        counts = materialize(
            exploded_df.groupBy("value").agg(
                count("value").alias("count"), first_position_count
            )
        )
        mean_count = try_divide(F.sum("count"), count("value"))
        row_count, mean_count = counts.agg(F.sum("opened_rows"), mean_count).first()
        occurrences = counts.filter(isnotnull("value")).drop("opened_rows")
        return cls(
            occurrences, row_count or 1, mean_count / row_count if mean_count else 0.0
        )

    def encode_values(
        self,
        df: DataFrame,
        column: str,
        output_col: str,
        keyed_like: DataFrame | None = None,
    ) -> DataFrame:
        """Add each value's frequency as ``output_col``; ``seen`` flags values seen in training."""
        joined_df = lookup_join(
            df, self._table(column, output_col), [column], keyed_like=keyed_like
        )
        return joined_df.withColumns(
            {
                "seen": isnotnull(output_col),
                output_col: coalesce(output_col, lit(self.fallback)),
            }
        )

    def encode_tags(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add ``tag_count``, ``known_tags`` and ``output_col``, the known tags' mean frequency."""
        return lookup_join(
            df, materialize(self.tag_scores(df, column, output_col)), [column]
        )

    def tag_scores(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Encode each distinct tag string, to avoid exploding and regrouping the input rows."""
        distinct_df = df.select(column).distinct()
        tags_df = distinct_df.withColumn(
            "_tag", explode_outer(split_non_empty(column, ","))
        )
        joined_df = lookup_join(
            tags_df, self.occurrences.withColumnRenamed("value", "_tag"), ["_tag"]
        )
        return joined_df.groupBy(column).agg(
            count("_tag").cast("int").alias("tag_count"),
            count("count").cast("int").alias("known_tags"),
            coalesce(avg("count") / self.rows, lit(self.fallback)).alias(output_col),
        )

    def _table(self, column: str, output_col: str) -> DataFrame:
        frequency = col("count") / self.rows
        return self.occurrences.select(
            col("value").alias(column), frequency.alias(output_col)
        )

    def save(self, path: str) -> dict:
        self.occurrences.write.parquet(f"{path}/occurrences")
        return {"rows": self.rows, "fallback": self.fallback}

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> FrequencyEncoder:
        counts = spark.read.schema("value string, count bigint").parquet(
            f"{path}/occurrences"
        )
        return cls(counts, metadata["rows"], metadata["fallback"])
