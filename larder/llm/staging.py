"""Helpers for long jobs: scratch tables that truncate lineage, and joins that never broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.session import default_settings
from larder.sources import workspace

_STAGING_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_ALL_PARTITIONS = 2**31 - 1


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch directory and let Spark clean up its shuffle files."""
    with default_settings(df.sparkSession, _STAGING_SPARK_CONF):
        return workspace.materialize(df)


def sort_merge_join(
    left: DataFrame, right: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames that both grow with the corpus.

    A sort-merge join spills to disk under memory pressure, and adaptive query execution splits
    partitions that are skewed in ``left``. Skew handling applies only if both sides are shuffled
    for this join, so ``right`` is coalesced to discard any existing partitioning by the join key,
    such as that left by an aggregation.
    """
    return left.join(right.coalesce(_ALL_PARTITIONS).hint("merge"), keys, how)
