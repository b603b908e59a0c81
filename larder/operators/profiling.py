"""Column profiling. Each profile takes a single pass, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    desc,
    isnan,
    isnotnull,
    isnull,
    lit,
    min_by,
    signum,
    size,
    skewness,
    sort_array,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from larder.functions.numbers import nan_as_null, total
from larder.operators.reshaping import explode_entries, summarize
from larder.sources.tables import create_small_table


def missing_cells(df: DataFrame) -> DataFrame:
    """Count null, NaN and empty-string values per column, with a 'TOTAL' row for all columns."""

    def is_missing(name: str, dtype: str) -> Column:
        if dtype == "string":
            return isnull(name) | (col(name) == "")
        return isnull(name) | isnan(name) if dtype == "double" else isnull(name)

    row_count = count(lit(1))
    counts = [
        (name, row_count, count_if(is_missing(name, dtype)))
        for name, dtype in df.dtypes
    ]
    counts.append(
        ("TOTAL", row_count * len(counts), total(missing for _, _, missing in counts))
    )
    entries = (
        {"column_name": n, "cells": cells, "missing_cells": m} for n, cells, m in counts
    )
    missing_percent = try_divide(100 * col("missing_cells"), "cells")
    return summarize(df, entries).withColumn("missing_percent", missing_percent)


def compute_value_ranges(df: DataFrame, upper_limits: Mapping[str, float]) -> DataFrame:
    """Return each column's min, max and counts of values below 0 or above its upper limit."""

    def profile_column(name: str, limit: float) -> dict[str, object]:
        value = nan_as_null(name)
        return {
            "column_name": name,
            "reported": count(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "upper_limit": float(limit),
            "negatives": count_if(value < 0),
            "over_limit": count_if(value > limit),
        }

    return summarize(
        df, (profile_column(name, limit) for name, limit in upper_limits.items())
    )


def sample_skewness(value: Column) -> Column:
    """Return a bias-corrected skewness aggregate: null for under three values, 0 if constant."""
    n = count(value).cast("double")
    corrected = skewness(value) * sqrt(n * (n - 1)) / (n - 2)
    return when(n >= 3, when(F.min(value) == F.max(value), 0.0).otherwise(corrected))


def compute_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null.

    The correlation is null if either column is constant on those rows.
    """
    entries = ({"pair": n, "a": col(a), "b": col(b)} for n, (a, b) in enumerate(pairs))
    non_null_df = df.select(explode_entries(entries)).filter(
        isnotnull("a") & isnotnull("b")
    )
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    clamped = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
    correlations_df = non_null_df.groupBy("pair").agg(
        count("a").alias("pair_rows"), when(has_variance, clamped).alias("correlation")
    )
    pairs_df = create_small_table(
        df.sparkSession,
        ((n, *pair) for n, pair in enumerate(pairs)),
        "pair int, column_a string, column_b string",
    )
    # Safe to broadcast: there is at most one row per column pair.
    return (
        pairs_df.join(broadcast(correlations_df), "pair", "left")
        .drop("pair")
        .fillna({"pair_rows": 0})
    )


def get_most_frequent_values(df: DataFrame, value: Column, n: int) -> DataFrame:
    """Return the top ``n`` non-null values by ``count``, breaking ties by ascending value."""
    counts_df = (
        df.select(value.alias("value"))
        .filter(isnotnull("value"))
        .groupBy("value")
        .count()
    )
    return counts_df.orderBy(desc("count"), "value").limit(n)


def find_duplicate_groups(
    df: DataFrame, by: Sequence[str], key: str, label: str
) -> DataFrame:
    """Return each duplicate group's ``size``, lowest key, that key's label and distinct labels.

    ``label`` has low cardinality, so it is added to the grouping key first and then collected.
    """
    label_counts_df = df.groupBy(*by, label).agg(
        count(key).alias("size"), F.min(key).alias("first")
    )
    groups_df = label_counts_df.groupBy(*by).agg(
        F.sum("size").alias("size"),
        F.min("first").alias("first_key"),
        min_by(label, "first").alias("first_label"),
        sort_array(collect_list(label)).alias("labels"),
    )
    return groups_df.filter(col("size") > 1).withColumn(
        "label_conflict", size("labels") > 1
    )
