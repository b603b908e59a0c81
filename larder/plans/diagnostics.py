"""Feature selection diagnostics: skewness, redundancy, coverage and cardinality."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    row_number,
    size,
    try_divide,
    var_samp,
    when,
    xxhash64,
    zeroifnull,
)

from larder import columns as C
from larder.features.matrix import Featurizer
from larder.features.numeric import MIN_VARIANCE, SKEW_CORRECTIONS, skew_correction_sql
from larder.features.text import TEXT_COMPONENTS
from larder.functions.numbers import is_true
from larder.functions.text import split_non_empty
from larder.operators import profiling
from larder.operators.components import standardized_pca
from larder.operators.reshaping import explode_entries, summarize, union_all
from larder.plans.common import load_clean_rows, live_rows, publish, stop_words
from larder.session import run_concurrently, report
from larder.sources.tables import create_small_table
from larder.sources.workspace import checkpoint, materialize

REDUNDANCY_THRESHOLD = 0.9
NUM_TOP_COMBINATIONS = 50
# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14

_MONITORED_PAIRS = {
    (C.SALT, C.SODIUM): "salt_sodium",
    (C.FAT, C.SATURATED_FAT): "fat_saturated",
}

Diagnostic = tuple[str, str, float | None]


def skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness of energy and sugars before and after skew correction.

    Use this to check that the square root and log transforms still suit the data. The statistic is
    the bias-corrected sample skewness of the non-null values.
    """
    return _compute_skewness(load_clean_rows(spark, data_dir))


def nutrient_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise nutrient correlations and flag redundant pairs.

    Each pair uses the rows where both values are non-null. At an absolute correlation of 0.9 or
    more, one of the two is redundant, which is why the features include salt but not sodium.
    """
    pairs = list(combinations(sorted(C.NUTRIENTS), 2))
    correlations_df = profiling.compute_correlations(
        load_clean_rows(spark, data_dir), pairs
    )
    return correlations_df.withColumn(
        "redundant", is_true(F.abs("correlation") >= REDUNDANCY_THRESHOLD)
    )


def nutrient_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on the standardized nutrients and return explained variance and ranked loadings.

    The result shows the effective dimensionality of the eight nutrients. The components are not
    used as model features, so that explanations can refer to actual nutrients.
    """
    nutrients_df = checkpoint(
        load_clean_rows(spark, data_dir).select(*C.PANEL_NUTRIENTS)
    )
    variance_ratios, loadings = standardized_pca(nutrients_df, C.PANEL_NUTRIENTS)
    rows = []
    for i, cumulative_ratio in enumerate(variance_ratios.cumsum().clip(max=1)):
        loading_by_name = dict(zip(C.PANEL_NUTRIENTS, loadings[:, i], strict=True))
        ranked = sorted((-abs(value), name) for name, value in loading_by_name.items())
        for rank, (_, name) in enumerate(ranked, 1):
            rows.append(
                (
                    i + 1,
                    name,
                    variance_ratios[i],
                    cumulative_ratio,
                    loading_by_name[name],
                    rank,
                )
            )
    return create_small_table(
        spark,
        rows,
        "component int, column_name string, explained_share double, cumulative_share double, "
        "loading double, loading_rank int",
    )


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training set coverage of the 50 most frequent exact category combinations.

    Low coverage is the reason for frequency-encoding individual tags instead of one-hot encoding
    the combinations.
    """
    return _compute_category_coverage(load_clean_rows(spark, data_dir))


def cardinality_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of brands, category combinations, tags and ingredient words.

    Occurrence counts are exact; distinct counts come from HyperLogLog sketches, within about 2%.
    They indicate the size of the fitted encoder tables, for training rows and for the live catalog.
    """
    subjects = {
        "brands": array(C.BRANDS),
        "category_combos": array(C.CATEGORIES),
        "category_tags": split_non_empty(C.CATEGORIES, ","),
        "ingredient_words": split_non_empty(C.INGREDIENTS, " "),
    }

    def estimate_cardinality(population: str, df: DataFrame) -> DataFrame:
        arrays = (
            {"kind": subject_id, "values": values}
            for subject_id, values in enumerate(subjects.values())
        )
        exploded_df = df.select(explode_entries(arrays)).select(
            "kind", explode("values").alias("value")
        )
        values_df = exploded_df.filter(col("value") != "")
        entries = []
        for subject_id, subject in enumerate(subjects):
            value_hash = when(col("kind") == subject_id, xxhash64("value"))
            sketch = hll_sketch_agg(value_hash, SKETCH_BITS)
            entries.append(
                {
                    "population": population,
                    "subject": subject,
                    "occurrences": count(value_hash),
                    "distinct_estimate": hll_sketch_estimate(sketch),
                }
            )
        return summarize(values_df, entries)

    populations = {
        "training": load_clean_rows(spark, data_dir),
        "live": live_rows(spark, data_dir),
    }
    return union_all(estimate_cardinality(name, df) for name, df in populations.items())


def feature_diagnostics(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    text_components: int = TEXT_COMPONENTS,
) -> DataFrame:
    """Report null counts, variances, redundancy, coverage and the feature matrix shape.

    Review this before training on a new extract. Writes one row per metric and subject to
    ``feature_diagnostics``. Skewness and the text components' explained variance are logged.
    """
    clean_df = materialize(load_clean_rows(spark, data_dir))
    return diagnose_features(
        clean_df, stop_words(spark, data_dir), output, text_components
    )


def diagnose_features(
    clean_df: DataFrame,
    stop_list: Sequence[str],
    output: str | None,
    text_components: int,
) -> DataFrame:
    """Write ``feature_diagnostics`` for a materialized clean table, running checks concurrently."""
    spark = clean_df.sparkSession
    results = run_concurrently(
        spark,
        lambda: _compute_column_diagnostics(clean_df),
        lambda: _compute_redundancy_diagnostics(clean_df),
        lambda: [
            (
                "pc1_share",
                "all",
                standardized_pca(clean_df, C.PANEL_NUTRIENTS)[0][0] or None,
            )
        ],
        lambda: _compute_coverage_diagnostics(clean_df),
        lambda: _compute_matrix_diagnostics(clean_df, stop_list, text_components),
    )
    rows = (
        (metric, subject, None if value is None else float(value))
        for result in results
        for metric, subject, value in result
    )
    diagnostics_df = create_small_table(
        spark, rows, "metric string, subject string, metric_value double"
    )
    return publish(diagnostics_df, output, "feature_diagnostics")


def _compute_column_diagnostics(clean_df: DataFrame) -> list[Diagnostic]:
    def build_entry(metric: str, name: str, value: Column) -> dict[str, object]:
        return {"metric": metric, "subject": name, "metric_value": value.cast("double")}

    entries = [
        build_entry("nulls", name, count_if(isnull(name))) for name in C.NUMERIC_COLUMNS
    ]
    for name in C.PANEL_NUTRIENTS:
        variance = var_samp(name)
        entries.append(build_entry("variance", name, variance))
        entries.append(
            build_entry("near_zero_variance", name, is_true(variance < MIN_VARIANCE))
        )
    for row in _compute_skewness(clean_df).collect():
        report("skewness", **row.asDict())
    return summarize(clean_df, entries).collect()


def _compute_redundancy_diagnostics(clean_df: DataFrame) -> list[Diagnostic]:
    pairs = profiling.compute_correlations(clean_df, list(_MONITORED_PAIRS)).collect()
    mode_row = profiling.get_most_frequent_values(
        clean_df, try_divide(C.SALT, C.SODIUM), 1
    ).first()
    return [
        *(
            ("correlation", _MONITORED_PAIRS[p.column_a, p.column_b], p.correlation)
            for p in pairs
        ),
        ("modal_ratio", "salt_sodium", mode_row and mode_row.value),
    ]


def _compute_coverage_diagnostics(clean_df: DataFrame) -> list[Diagnostic]:
    (coverage,) = (
        _compute_category_coverage(clean_df).agg(F.max("cumulative_share")).first()
    )
    return [("top50_coverage", "all", coverage)]


def _compute_matrix_diagnostics(
    clean_df: DataFrame, stop_list: Sequence[str], text_components: int
) -> list[Diagnostic]:
    featurizer = Featurizer.fit(clean_df, stop_list, text_components=text_components)
    variance_ratios = featurizer.text.explained_shares
    report(
        "text components",
        explained_shares=variance_ratios.tolist(),
        explained=variance_ratios.sum(),
    )
    non_finite = F.filter(
        featurizer.vector(), lambda value: ~is_true(F.abs(value) < math.inf)
    )
    matrix_df = featurizer.transform(clean_df)
    row_count, non_finite_count = matrix_df.agg(
        count(lit(1)), zeroifnull(F.sum(size(non_finite)))
    ).first()
    return [
        ("vocabulary_size", "all", len(featurizer.text.vocabulary.terms)),
        ("matrix_rows", "all", row_count),
        ("matrix_columns", "all", len(featurizer.names)),
        ("non_finite_cells", "all", non_finite_count),
    ]


def _compute_skewness(clean_df: DataFrame) -> DataFrame:
    def build_entry(name: str) -> dict[str, object]:
        before = col(name)
        after = expr(skew_correction_sql(name, name))
        return {
            "column_name": name,
            "correction": SKEW_CORRECTIONS[name],
            "values_before": count(before),
            "values_after": count(after),
            "skew_before": profiling.sample_skewness(before),
            "skew_after": profiling.sample_skewness(after),
        }

    return summarize(clean_df, map(build_entry, SKEW_CORRECTIONS))


def _compute_category_coverage(clean_df: DataFrame) -> DataFrame:
    categorized_df = clean_df.filter(col(C.CATEGORIES) != "")
    counts_df = checkpoint(
        categorized_df.groupBy(C.CATEGORIES).agg(count(lit(1)).alias("products"))
    )
    row_count, distinct_count = counts_df.agg(
        F.sum("products"), count("products")
    ).first()
    sort_keys = desc("products"), C.CATEGORIES
    rank_window = Window.orderBy(*sort_keys)
    return (
        counts_df.orderBy(*sort_keys)
        .limit(NUM_TOP_COMBINATIONS)
        .select(
            row_number().over(rank_window).alias("combo_rank"),
            C.CATEGORIES,
            "products",
            (col("products") / (row_count or 1)).alias("row_share"),
            (F.sum("products").over(rank_window) / (row_count or 1)).alias(
                "cumulative_share"
            ),
            lit(distinct_count).cast("bigint").alias("distinct_combos"),
        )
    )
