"""Numeric features: per-category imputation, skew correction, variance filtering and scaling."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from larder import columns as C
from larder.features.ratios import RATIO_FEATURES
from larder.functions.numbers import sql_double
from larder.operators.joins import lookup_join
from larder.operators.medians import (
    Median,
    compute_column_medians,
    compute_exact_medians,
)
from larder.session import run_concurrently
from larder.sources.tables import create_small_table
from larder.sources.workspace import materialize

IMPUTED_FEATURES = (*C.PANEL_NUTRIENTS, *C.COUNT_COLUMNS, *RATIO_FEATURES)
NUMERIC_FEATURES = (
    *C.PANEL_NUTRIENTS,
    *C.COUNT_COLUMNS,
    *C.FLAG_COLUMNS,
    *RATIO_FEATURES,
)
SKEW_CORRECTIONS = {C.ENERGY: "sqrt", C.SUGARS: "log1p"}
MIN_VARIANCE = 1e-4

_MEDIANS_SCHEMA = "category string, " + ", ".join(
    f"{name} struct<observed bigint, median_value double>" for name in IMPUTED_FEATURES
)


def skew_correction_sql(name: str, value_sql: str) -> str:
    """Apply the skew correction of feature ``name``, if any, to ``value_sql``; null if undefined."""
    return (
        f"nanvl({SKEW_CORRECTIONS[name]}({value_sql}), NULL)"
        if name in SKEW_CORRECTIONS
        else value_sql
    )


def unpivot_medians(medians: DataFrame) -> DataFrame:
    """Return one row per category and observed feature. A null category marks overall medians."""
    unpivoted_df = medians.unpivot(
        "category", list(IMPUTED_FEATURES), "feature", "entry"
    )
    return unpivoted_df.filter("entry.observed > 0").selectExpr(
        "category IS NULL AS is_overall",
        "coalesce(category, '') AS category",
        "feature",
        "entry.*",
    )


@dataclass(frozen=True)
class MedianImputer:
    """Imputes nulls with the category's training median, falling back to the overall median.

    Category cardinality grows with the data, so those medians are kept in a DataFrame and joined.
    """

    by_category: DataFrame
    overall: dict[str, Median]

    @classmethod
    def fit(cls, rows: DataFrame) -> MedianImputer:
        by_category, overall = run_concurrently(
            rows.sparkSession,
            lambda: materialize(
                compute_exact_medians(rows, IMPUTED_FEATURES, ["category"])
            ),
            lambda: compute_column_medians(rows, IMPUTED_FEATURES),
        )
        return cls(by_category, overall)

    def listed(self) -> DataFrame:
        """Return all fitted medians in the long format of :func:`unpivot_medians`."""
        overall_row = {name: median._asdict() for name, median in self.overall.items()}
        overall_df = create_small_table(
            self.by_category.sparkSession, [overall_row], _MEDIANS_SCHEMA
        )
        return unpivot_medians(self.by_category.unionByName(overall_df))

    def table(self) -> DataFrame:
        """Return a lookup table from ``category`` to the ``_medians`` struct for :meth:`filled`."""
        fields_sql = ", ".join(
            f"{name}.median_value AS {name}" for name in IMPUTED_FEATURES
        )
        return self.by_category.selectExpr(
            "category", f"struct({fields_sql}) AS _medians"
        )

    def with_medians(self, rows: DataFrame) -> DataFrame:
        return lookup_join(rows, self.table(), ["category"])

    def filled(self, name: str) -> str:
        """Return SQL that imputes a feature. Features with no fitted median keep their nulls."""
        if name not in self.overall:
            return name
        return f"coalesce({name}, _medians.{name}, {sql_double(self.overall[name].median_value)})"

    def transform(self, rows: DataFrame) -> DataFrame:
        """Impute features, counting each row's fills in ``from_category`` and ``from_overall``."""

        def imputed_count_sql(median_predicate: str) -> str:
            indicators = (
                f"int({n} IS NULL AND _medians.{n} {median_predicate})"
                for n in self.overall
            )
            return " + ".join(["0", *indicators])

        exprs = {name: self.filled(name) for name in IMPUTED_FEATURES}
        exprs |= {
            "from_category": imputed_count_sql("IS NOT NULL"),
            "from_overall": imputed_count_sql("IS NULL"),
        }
        imputed_df = self.with_medians(rows).withColumns(
            {n: expr(sql) for n, sql in exprs.items()}
        )
        return imputed_df.drop("_medians")

    def save(self, path: str) -> dict:
        self.by_category.write.parquet(f"{path}/medians")
        return {
            "overall": {name: median._asdict() for name, median in self.overall.items()}
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> MedianImputer:
        by_category = spark.read.schema(_MEDIANS_SCHEMA).parquet(f"{path}/medians")
        return cls(
            by_category,
            {name: Median(**fields) for name, fields in metadata["overall"].items()},
        )


class ScalingParams(NamedTuple):
    feature: str
    fill_value: float
    mean_value: float
    std_value: float
    kept: bool


@dataclass(frozen=True)
class NumericFeatures:
    imputer: MedianImputer
    scalings: tuple[ScalingParams, ...]

    @classmethod
    def fit(cls, rows: DataFrame) -> NumericFeatures:
        imputer = MedianImputer.fit(rows)
        exprs = (
            f"{_preprocess_sql(imputer, name)} AS {name}" for name in NUMERIC_FEATURES
        )
        preprocessed_df = materialize(imputer.with_medians(rows).selectExpr(*exprs))
        unpivoted_df = preprocessed_df.unpivot([], None, "feature", "value")
        moments_df = unpivoted_df.groupBy("feature").agg(
            expr("count(value) / count(*) AS present"),
            expr("zeroifnull(avg(value)) AS mean"),
            expr("zeroifnull(var_pop(value)) AS variance"),
        )
        medians, stats_by_feature = run_concurrently(
            rows.sparkSession,
            lambda: compute_column_medians(preprocessed_df, NUMERIC_FEATURES),
            lambda: {feature: stats for feature, *stats in moments_df.collect()},
        )
        scalings = (
            (
                _compute_scaling_params(
                    name, medians[name].median_value, *stats_by_feature[name]
                )
                if name in medians
                else ScalingParams(name, 0.0, 0.0, 0.0, kept=False)
            )
            for name in NUMERIC_FEATURES
        )
        return cls(imputer, tuple(scalings))

    @property
    def kept(self) -> list[str]:
        return [scaling.feature for scaling in self.scalings if scaling.kept]

    def vector(self) -> Column:
        """Return the selected features as a standardized array. Requires ``_medians`` joined in."""

        def standardize_sql(name: str, *stats: float) -> str:
            fill, mean, std = map(sql_double, stats)
            return f"(coalesce({_preprocess_sql(self.imputer, name)}, {fill}) - {mean}) / {std}"

        elements_sql = ", ".join(
            standardize_sql(*scaling) for *scaling, kept in self.scalings if kept
        )
        return expr(f"CAST(array({elements_sql}) AS array<double>)")

    def save(self, path: str) -> dict:
        return {
            **self.imputer.save(path),
            "scalings": [scaling._asdict() for scaling in self.scalings],
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> NumericFeatures:
        scalings = tuple(ScalingParams(**fields) for fields in metadata["scalings"])
        return cls(MedianImputer.load(spark, path, metadata), scalings)


def _preprocess_sql(imputer: MedianImputer, name: str) -> str:
    return skew_correction_sql(name, imputer.filled(name))


def _compute_scaling_params(
    feature: str, fill: float, non_null_ratio: float, mean: float, variance: float
) -> ScalingParams:
    """Derive a feature's statistics after imputing ``fill`` from those of its non-null values."""
    delta = fill - mean
    imputed_variance = non_null_ratio * (
        variance + (1 - non_null_ratio) * delta * delta
    )
    imputed_mean = mean + (1 - non_null_ratio) * delta
    return ScalingParams(
        feature,
        fill,
        imputed_mean,
        math.sqrt(imputed_variance),
        imputed_variance > MIN_VARIANCE,
    )
