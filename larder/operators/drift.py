"""Two-sample drift detection using exact Kolmogorov-Smirnov (KS) statistics and null fractions.

Both samples are first aggregated to value counts, which are additive across tasks, batches and
days and are the only input the comparison needs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from larder.columns import NUMERIC_COLUMNS, MODEL_INPUTS, TEXT_COLUMNS
from larder.functions.numbers import is_true, sum_if, total
from larder.functions.text import is_blank
from larder.operators.joins import lookup_join
from larder.operators.ranking import add_running_sums
from larder.sources.workspace import materialize

KS_THRESHOLD = 0.15
_SERIES_TERMS = range(1, 6)


def value_counts(
    df: DataFrame,
    columns: Sequence[str] = MODEL_INPUTS,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count the rows of a cleaned DataFrame per group, ``column_name`` and ``value``.

    Missing values, including blank text, are null. Text and flag columns are only checked for
    presence, so all their other values map to 0. If given, ``weight`` names a column of row weights.
    """

    def encode_value(name: str) -> Column:
        if name in NUMERIC_COLUMNS:
            return col(name)
        return when(
            ~is_blank(name) if name in TEXT_COLUMNS else isnotnull(name), 0.0
        ).alias(name)

    row_weight = col(weight) if weight else lit(1)
    values_df = df.select(*by, row_weight.alias("rows"), *map(encode_value, columns))
    unpivoted_df = values_df.unpivot(
        [*by, "rows"], list(columns), "column_name", "value"
    )
    return unpivoted_df.groupBy(*by, "column_name", "value").agg(
        F.sum("rows").alias("rows")
    )


def compare_distributions(reference_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Compare live and reference value counts, returning one row of drift metrics per column."""
    is_live = col("is_live")
    has_value = isnotnull("value")
    grouped = _union_reference_and_live(reference_df, live_df).groupBy(
        "column_name", "value"
    )
    counts_df = grouped.agg(
        sum_if(~is_live, "rows").alias("ref"), sum_if(is_live, "rows").alias("live")
    )
    cumulative_df = add_running_sums(
        counts_df,
        ["column_name"],
        ["value"],
        ref_upto=when(has_value, col("ref")).otherwise(0),
        live_upto=when(has_value, col("live")).otherwise(0),
    )
    cdf_diff = try_divide("ref_upto", "ref_upto_total") - try_divide(
        "live_upto", "live_upto_total"
    )
    stats_df = cumulative_df.groupBy("column_name").agg(
        F.sum("ref").alias("ref_rows"),
        F.max("ref_upto").alias("ref_values"),
        F.sum("live").alias("live_rows"),
        F.max("live_upto").alias("live_values"),
        F.max(F.abs(cdf_diff)).alias("ks_stat"),
    )
    return _add_drift_metrics(stats_df)


def compare_distributions_by_group(
    reference_df: DataFrame, live_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Like :func:`compare_distributions`, but for each group of ``live_df``.

    The largest CDF difference occurs at, or just below, one of the group's own values. The
    reference CDF is therefore looked up only at those values and is never replicated per group.
    """
    is_live = col("is_live")
    non_null_count = when(isnotnull("value"), col("rows")).otherwise(0)
    counts_df = _union_reference_and_live(reference_df, live_df)
    # Add live values to the reference with a count of 0 so that each has a match in the join.
    target_sides = array_distinct(array(is_live, lit(False)))
    exploded_df = counts_df.withColumn("on_live", explode(target_sides))
    on_live = col("on_live")
    side_counts_df = exploded_df.groupBy(
        "on_live",
        *(when(on_live, col(key)).alias(key) for key in by),
        "column_name",
        "value",
    ).agg(sum_if(on_live == is_live, "rows").alias("rows"))
    running_sums_df = add_running_sums(
        side_counts_df,
        ["on_live", *by, "column_name"],
        ["value"],
        upto=non_null_count,
        seen=col("rows"),
    )
    cumulative_df = materialize(running_sums_df.drop("seen"))

    def cdf_columns(side: str) -> list[Column | str]:
        return [
            "column_name",
            "value",
            col("seen_total").alias(f"{side}_rows"),
            col("upto_total").alias(f"{side}_values"),
            try_divide("upto", "upto_total").alias(f"{side}_at"),
            try_divide(col("upto") - non_null_count, "upto_total").alias(
                f"{side}_below"
            ),
        ]

    joined_df = lookup_join(
        cumulative_df.filter(on_live).select(*by, *cdf_columns("live")),
        cumulative_df.filter(~on_live).select(*cdf_columns("ref")),
        ["column_name", "value"],
    )
    cdf_diffs = (
        F.abs(col(f"live_{suffix}") - col(f"ref_{suffix}"))
        for suffix in ("at", "below")
    )
    count_columns = ("ref_rows", "ref_values", "live_rows", "live_values")
    stats_df = joined_df.groupBy(*by, "column_name").agg(
        *(F.max(name).alias(name) for name in count_columns),
        F.max(greatest(*cdf_diffs)).alias("ks_stat"),
    )
    return _add_drift_metrics(stats_df)


def round_for_comparison(metric: Column | str) -> Column:
    """Round a metric so that floating-point error does not affect ties or threshold checks."""
    return F.round(metric, 9)


def ks_p_value(statistic: Column, n: Column, m: Column) -> Column:
    """Return the asymptotic two-sided p-value for sample sizes ``n`` and ``m``.

    Uses two series for the Kolmogorov distribution: one converges quickly below 1, the other above.
    """
    z = statistic * sqrt(try_divide(n.cast("double") * m, n + m))
    z_squared = z * z
    small_z_series = total(
        exp(-(((2 * k - 1) * math.pi) ** 2) / (8 * z_squared)) for k in _SERIES_TERMS
    )
    large_z_series = total(
        (-1) ** (k - 1) * exp(-2 * k * k * z_squared) for k in _SERIES_TERMS
    )
    return (
        when(z < 0.1, 1.0)
        .when(z < 1, 1 - math.sqrt(2 * math.pi) / z * small_z_series)
        .otherwise(2 * large_z_series)
    )


def verdict() -> dict[str, Column]:
    """Return summary aggregates for a drift table: worst column, largest null shift and verdict."""

    def top_column_by(score: Column, metric_name: str) -> Column:
        sort_key = struct(-round_for_comparison(score), "column_name", metric_name)
        return F.min(when(score.isNotNull(), sort_key))

    max_ks = top_column_by(col("ks_stat"), "ks_stat")
    max_null_shift = top_column_by(F.abs("null_delta"), "null_delta")
    num_tested = count("ks_stat")
    num_drifted = count_if("drifted")
    return {
        "tested_columns": num_tested.cast("int"),
        "drifted_columns": num_drifted.cast("int"),
        "worst_column": max_ks["column_name"],
        "worst_ks": max_ks["ks_stat"],
        "null_shift_column": max_null_shift["column_name"],
        "null_shift": max_null_shift["null_delta"],
        "verdict": when(num_drifted > 0, "DRIFT").when(num_tested > 0, "ok"),
    }


def _union_reference_and_live(reference_df: DataFrame, live_df: DataFrame) -> DataFrame:
    return live_df.withColumn("is_live", lit(True)).unionByName(
        reference_df.withColumn("is_live", lit(False)), allowMissingColumns=True
    )


def _add_drift_metrics(stats_df: DataFrame) -> DataFrame:
    def null_fraction(side: str) -> Column:
        return try_divide(col(f"{side}_rows") - col(f"{side}_values"), f"{side}_rows")

    ks_stat = when(col("column_name").isin(*NUMERIC_COLUMNS), col("ks_stat"))
    return stats_df.withColumns(
        {
            "ks_stat": ks_stat,
            "ref_null_frac": null_fraction("ref"),
            "live_null_frac": null_fraction("live"),
            "null_delta": null_fraction("live") - null_fraction("ref"),
            "drifted": is_true(round_for_comparison(ks_stat) >= KS_THRESHOLD),
        }
    )
