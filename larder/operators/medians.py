"""Compute medians of many columns at once, globally or per group.

Spark's built-in ``median`` collects all values of a group in one task's memory; this module only
does so for groups of up to ``SMALL_GROUP_ROWS`` rows. Grouped results have one row per group, with
a struct of ``observed`` (the non-null count) and ``median_value`` for each feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, get, posexplode, rint

from larder.functions.numbers import double_array
from larder.operators.joins import lookup_join
from larder.operators.ranking import add_running_sums
from larder.sources.workspace import materialize

SMALL_GROUP_ROWS = 16_384

# Log-scale bins under 1% wide that cover all doubles, and the bin count of each refinement pass.
_INITIAL_BIN_SQL = "zeroifnull(signum(value) * rint((ln(abs(value)) + 750) * 128))"
_BINS_PER_PASS = 4096


class Median(NamedTuple):
    observed: int
    median_value: float


def compute_column_medians(
    rows: DataFrame, features: Sequence[str]
) -> dict[str, Median]:
    """Compute the exact median of each column, skipping all-null columns.

    Each pass builds a histogram with a fixed number of bins, and the next refines the bin that
    contains the median. This typically takes two passes, at most five, and shuffles only the bin
    counts. Materialize ``rows`` first, as it is scanned repeatedly.
    """
    values = array(*features).cast("array<double>")
    cells = rows.select(posexplode(values).alias("feature", "value")).filter(
        "value IS NOT NULL"
    )
    observed, counts_below = np.zeros((2, len(features)), np.int64)
    lower_bounds, upper_bounds = np.zeros((2, len(features)))
    medians, histograms = {}, _compute_histogram(cells, expr(_INITIAL_BIN_SQL))
    while histograms:
        for i, (bin_mins, bin_maxs, bin_counts) in histograms.items():
            observed[i] = observed[i] or bin_counts.sum()
            cumulative_counts = counts_below[i] + bin_counts.cumsum()
            lower_bin, upper_bin = np.searchsorted(
                cumulative_counts, [(observed[i] + 1) // 2, observed[i] // 2 + 1]
            )
            if lower_bin < upper_bin or bin_mins[lower_bin] == bin_maxs[lower_bin]:
                median = bin_maxs[lower_bin] / 2 + bin_mins[upper_bin] / 2
                medians[features[i]] = Median(int(observed[i]), float(median))
            lower_bounds[i], upper_bounds[i] = bin_mins[lower_bin], bin_maxs[lower_bin]
            counts_below[i] = cumulative_counts[lower_bin] - bin_counts[lower_bin]
        unresolved = [i for i in histograms if features[i] not in medians]
        histograms = (
            _refine_histogram(cells, unresolved, lower_bounds, upper_bounds)
            if unresolved
            else {}
        )
    return medians


def compute_exact_medians(
    rows: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute exact medians for groups of any size.

    Small groups are collected into arrays and sorted. Large groups use cumulative value counts,
    distributed over as many tasks as needed. Materialize ``rows`` first, as it is scanned
    repeatedly.
    """
    large_groups_df = rows.groupBy(*by).count().filter(f"count > {SMALL_GROUP_ROWS}")
    if large_groups_df.isEmpty():
        return _compute_medians_by_sorting(rows, features, by)
    joined_df = lookup_join(
        rows.select(*by, *features), materialize(large_groups_df), by
    )
    return _compute_medians_by_sorting(
        joined_df.filter("count IS NULL"), features, by
    ).unionByName(
        _compute_medians_by_cumulative_counts(
            joined_df.filter("count IS NOT NULL"), features, by
        )
    )


def compute_approximate_medians(
    rows: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    relative_error: float = 0.002,
) -> DataFrame:
    """Estimate group medians from sketches in one shuffle, within ``relative_error`` in rank."""
    accuracy = round(1 / relative_error)
    agg_exprs = (
        _median_struct(
            name, f"count({name})", f"percentile_approx({name}, 0.5, {accuracy})"
        )
        for name in features
    )
    return rows.groupBy(*by).agg(*agg_exprs)


def _median_struct(name: str, observed: str, median: str) -> Column:
    return expr(
        f"struct(bigint({observed}) AS observed, {median} AS median_value) AS {name}"
    )


def _compute_histogram(
    cells: DataFrame, bin_expr: Column
) -> dict[int, list[np.ndarray]]:
    """Return the min, max and count of each bin per feature, in ascending bin order."""
    bins_df = cells.groupBy("feature", bin_expr.alias("bar")).agg(
        F.min("value"), F.max("value"), count("value")
    )
    sorted_bins = bins_df.toArrow().sort_by("bar")
    feature_ids, _, *bin_stats = (column.to_numpy() for column in sorted_bins)
    return {
        int(i): [stat[feature_ids == i] for stat in bin_stats]
        for i in np.unique(feature_ids)
    }


def _refine_histogram(
    cells: DataFrame,
    features: list[int],
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
) -> dict[int, list[np.ndarray]]:
    feature, value = col("feature"), col("value")
    low = get(double_array(lower_bounds), feature)
    high = get(double_array(upper_bounds), feature)
    in_range_df = cells.filter(feature.isin(features) & value.between(low, high))
    return _compute_histogram(
        in_range_df, rint((value - low) / (high - low) * _BINS_PER_PASS)
    )


def _compute_medians_by_sorting(
    rows: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    def median_expr(name: str) -> Column:
        lower, upper = (
            f"get({name}, shiftright(size({name}) - {offset}, 1))" for offset in (1, 0)
        )
        return _median_struct(name, f"size({name})", f"{lower} / 2 + {upper} / 2")

    # Partial aggregation doesn't reduce the shuffle size for collect_list, so repartition first.
    grouped = rows.repartition(*by).groupBy(*by)
    sorted_values_df = grouped.agg(
        *(expr(f"sort_array(collect_list({name})) AS {name}") for name in features)
    )
    return sorted_values_df.select(*by, *map(median_expr, features))


def _compute_medians_by_cumulative_counts(
    rows: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    group_keys = [*by, "feature"]
    unpivoted_df = rows.unpivot(list(by), list(features), "feature", "value").filter(
        "value IS NOT NULL"
    )
    counts_df = unpivoted_df.groupBy(*group_keys, "value").count()
    cumulative_df = add_running_sums(
        counts_df, group_keys, ["value"], reached=col("count")
    )
    # Keep the one or two values whose rank range includes the midpoint.
    middle_values_df = cumulative_df.filter(
        "reached_total / 2 BETWEEN reached - count AND reached"
    )

    def median_expr(name: str) -> Column:
        feature_filter = f"FILTER (WHERE feature = '{name}')"
        observed = f"zeroifnull(max(reached_total) {feature_filter})"
        return _median_struct(
            name,
            observed,
            f"min(value) {feature_filter} / 2 + max(value) {feature_filter} / 2",
        )

    return middle_values_df.groupBy(*by).agg(*map(median_expr, features))
