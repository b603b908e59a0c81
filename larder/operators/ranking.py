"""Skew-tolerant ranking and running aggregates that avoid sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    row_number,
    spark_partition_id,
)

from larder.functions.numbers import all_of
from larder.sources.workspace import checkpoint

SortOrder = Sequence[Column | str]

_PARTITION_ID_COLUMN = "_slice"


def top_per_group(
    rows: DataFrame, by: Sequence[str], order: SortOrder, k: int, rank: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in the column ``rank``.

    For a small ``k``, Spark applies a window group limit before the shuffle, so a skewed group
    sends at most ``k`` rows per task. Above that threshold, groups are ranked in range partitions.
    """
    if k <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = rows.withColumn(
            rank, row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked_df = add_row_numbers(rows, by, order, rank)
    return ranked_df.filter(col(rank) <= k).withColumn(rank, col(rank).cast("int"))


def first_per_group(rows: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group, treating null as a regular key value."""
    return top_per_group(rows, by, order, 1, "_rank").drop("_rank")


def add_row_numbers(
    rows: DataFrame, by: Sequence[str], order: SortOrder, rank: str
) -> DataFrame:
    """Add a 1-based row number within each group as the column ``rank``."""
    return add_running_sums(rows, by, order, **{rank: lit(1)}).drop(f"{rank}_total")


def add_running_sums(
    rows: DataFrame, by: Sequence[str], order: SortOrder, **amounts: Column
) -> DataFrame:
    """Add an inclusive running sum ``NAME`` and group total ``NAME_total`` per non-null amount.

    Each range partition computes local sums, then adds offsets from the other partitions that its
    groups span.
    """
    partitioned_df = _slices(rows, by, order)
    group_window = Window.partitionBy(*by)
    preceding_window = _preceding_partitions_window(by)
    local_window = Window.partitionBy(_PARTITION_ID_COLUMN, *by).orderBy(*order)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    offsets, sums = {}, {}
    for name, amount in amounts.items():
        offsets[f"_before_{name}"] = F.sum(F.sum(amount)).over(preceding_window)
        offsets[f"_all_{name}"] = F.sum(F.sum(amount)).over(group_window)
        sums[name] = F.sum(amount).over(running_window) + coalesce(
            f"_before_{name}", lit(0)
        )
        sums[f"{name}_total"] = coalesce(
            f"_all_{name}", F.sum(amount).over(unbounded_window)
        )
    return (
        _join_partition_offsets(partitioned_df, by, offsets)
        .withColumns(sums)
        .drop(_PARTITION_ID_COLUMN, *offsets)
    )


def add_running_max(
    rows: DataFrame, by: Sequence[str], order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add the running maximum of ``value`` within each group, including the current row."""
    partitioned_df = _slices(rows, by, order)
    local_window = Window.partitionBy(_PARTITION_ID_COLUMN, *by).orderBy(*order)
    local_max = F.max(value).over(
        local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = _join_partition_offsets(
        partitioned_df,
        by,
        {"_before": F.max(F.max(value)).over(_preceding_partitions_window(by))},
    )
    return joined_df.withColumn(name, greatest(local_max, "_before")).drop(
        _PARTITION_ID_COLUMN, "_before"
    )


def _slices(rows: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Range-partition the rows evenly and add the partition id; a skewed group spans several.

    The checkpoint fixes the range boundaries, which Spark would otherwise resample for each reader.
    """
    partitioned_df = rows.repartitionByRange(*by, *order)
    return checkpoint(
        partitioned_df.withColumn(_PARTITION_ID_COLUMN, spark_partition_id())
    )


def _preceding_partitions_window(by: Sequence[str]):
    return (
        Window.partitionBy(*by)
        .orderBy(_PARTITION_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_partition_offsets(
    partitioned_df: DataFrame, by: Sequence[str], offsets: dict[str, Column]
) -> DataFrame:
    """Join ``offsets`` by group and partition; they are null for single-partition groups.

    Only the first and last group of a partition can span other partitions, so the broadcast table
    has at most two rows per partition.
    """
    keys = [_PARTITION_ID_COLUMN, *by]
    num_partitions = partitioned_df.rdd.getNumPartitions()
    if num_partitions <= 1:
        return partitioned_df.withColumns(dict.fromkeys(offsets, lit(None)))
    offsets_df = (
        partitioned_df.groupBy(*keys)
        .agg(
            count(lit(1)).over(Window.partitionBy(*by)).alias("_slices"),
            *(value.alias(name) for name, value in offsets.items()),
        )
        .filter(col("_slices") > 1)
        .select(*(col(key).alias(f"_of_{key}") for key in keys), *offsets)
    )
    join_condition = all_of(col(key).eqNullSafe(col(f"_of_{key}")) for key in keys)
    # Keep one range per task. The window's default hash partitioning could put several in one task.
    repartitioned_df = partitioned_df.repartitionById(
        num_partitions, _PARTITION_ID_COLUMN
    )
    return repartitioned_df.join(broadcast(offsets_df), join_condition, "left").select(
        *partitioned_df.columns, *offsets
    )
