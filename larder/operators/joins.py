"""Lookup joins that choose between broadcast and shuffle by size, and salt skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    zeroifnull,
)

from larder.functions.numbers import all_of
from larder.session import get_shuffle_partitions

BROADCAST_BYTES = 32 << 20
TASK_BYTES = 64 << 20
MAX_HOT_KEYS = 1000

_SAMPLE_FRACTION = 0.01
_ROW_BYTES = 32
# Assumed upper bound on the on-disk compression ratio of a table with unique keys.
_MAX_COMPRESSION_RATIO = 32


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate: close for scans and materialized tables, inflated by joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of ``df`` is at most ``BROADCAST_BYTES``.

    Spark's estimate reflects compressed file sizes. When it is inconclusive, the data is scanned
    and the row sizes are summed.
    """
    estimated_bytes = estimate_size_bytes(df)
    if (
        not estimated_bytes
        <= BROADCAST_BYTES
        < estimated_bytes * _MAX_COMPRESSION_RATIO
    ):
        return estimated_bytes <= BROADCAST_BYTES
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_BYTES + 8 * len(df.columns)
    return renamed_df.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= BROADCAST_BYTES


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before costly per-row work; skip large inputs."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or estimate_size_bytes(rows) >= num_cores * TASK_BYTES:
        return rows
    return rows if len(rows.inputFiles()) >= num_cores else rows.repartition(num_cores)


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on the join keys."""
    return all_of(left[key].eqNullSafe(right[key]) for key in keys)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Null-safe join ``rows`` to ``lookup_df``, which must be unique on ``keys``.

    The lookup table is broadcast if it passes ``fits_broadcast``. Otherwise both sides are
    shuffled: rows with hot keys are salted across all partitions, and the matching lookup rows are
    replicated for each salt. Detecting hot keys takes an extra pass over ``rows``, or over
    ``keyed_like``, a cheaper DataFrame with the same key distribution, if given.
    """
    value_columns = [name for name in lookup_df.columns if name not in keys]
    renamed_df = lookup_df.withColumnsRenamed({key: f"_entry_{key}" for key in keys})
    join_condition = all_of(col(key).eqNullSafe(col(f"_entry_{key}")) for key in keys)
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(renamed_df), join_condition, how).select(
            *rows.columns, *value_columns
        )

    hot_hashes_sql = ", ".join(
        map(str, _find_hot_key_hashes(rows if keyed_like is None else keyed_like, keys))
    )
    num_partitions = get_shuffle_partitions(rows.sparkSession)

    def salt_count(prefix: str) -> Column:
        key_hash = f"hash({', '.join(prefix + key for key in keys)})"
        return expr(
            f"if({key_hash} IN ({hot_hashes_sql or 'NULL'}), {num_partitions}, 1)"
        )

    # Salting by partition ID preserves the input spread of hot keys and is stable on task retry.
    salted_df = rows.withColumn("_salt", pmod(spark_partition_id(), salt_count("")))
    replicated_df = renamed_df.withColumn(
        "_copy", explode(sequence(lit(0), salt_count("_entry_") - 1))
    )
    joined_df = salted_df.join(
        replicated_df, join_condition & (col("_salt") == col("_copy")), how
    )
    return joined_df.select(*rows.columns, *value_columns)


def _find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the most frequent keys in a sample. They only affect partitioning."""
    sample_df = rows.select(F.hash(*keys).alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    frequent_keys_df = sample_df.groupBy("key").count().filter("count > 2")
    return [
        row.key for row in frequent_keys_df.orderBy(desc("count")).take(MAX_HOT_KEYS)
    ]
