"""Class-balanced multinomial logistic regression, stored as NumPy coefficient arrays."""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    element_at,
    expr,
    greatest,
    least,
    lit,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType

from larder.columns import CLASSES, LABEL
from larder.functions.arrays import to_list_array, to_matrix
from larder.functions.numbers import double_array, sql_double
from larder.models.base import (
    balanced_class_weight,
    count_examples_per_class,
    compute_num_tasks,
)
from larder.operators.components import compute_eigenpairs, compute_second_moments

MAX_ITERATIONS = 2000
# Intercept for classes with no training rows, low enough to give a probability of exactly 0.
_ABSENT_CLASS_INTERCEPT = -1e30
_VARIANCE_EPSILON = 1e-12
# Clip centred features just below overflow so that the sum of a row's contributions stays finite.
_CLIP_BOUND = 1e290


@dataclass(frozen=True)
class LinearClassifier:
    coefficients: np.ndarray
    intercepts: np.ndarray
    feature_means: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, max_iterations: int = MAX_ITERATIONS
    ) -> LinearClassifier:
        """Minimise the weighted sum of log losses plus half the squared L2 norm of the coefficients.

        Features are projected onto their principal axes first. The rotation changes neither the
        loss nor the penalty, but the solver needs far fewer passes over decorrelated features.
        """
        class_counts = count_examples_per_class(examples)
        num_rows = sum(class_counts.values())
        class_indices = [CLASSES.index(nova) for nova in class_counts]
        features_df = examples.select("features")
        num_features = len(features_df.first().features)
        moments = compute_second_moments(
            features_df, lambda batch: to_matrix(batch["features"]), num_features
        )
        variances, axes = compute_eigenpairs(moments.covariance)
        axes = axes[:, variances > _VARIANCE_EPSILON]

        @arrow_udf(ArrayType(DoubleType()))
        def project_features(features: pa.Array) -> pa.Array:
            return to_list_array(to_matrix(features) @ axes)

        coefficients = np.zeros((len(CLASSES), num_features))
        intercepts = np.full(len(CLASSES), _ABSENT_CLASS_INTERCEPT)
        intercepts[class_indices] = 0
        if len(class_indices) > 1 and axes.size:
            train_df = examples.coalesce(compute_num_tasks(examples, num_rows)).select(
                (array_position(lit(list(class_counts)), col(LABEL)) - 1).alias(
                    "label"
                ),
                balanced_class_weight(class_counts).alias("weight"),
                array_to_vector(project_features("features")).alias("features"),
            )
            # Spark averages the loss, so divide the penalty by the row count as well.
            model = LogisticRegression(
                family="multinomial",
                weightCol="weight",
                regParam=1 / num_rows,
                standardization=False,
                maxIter=max_iterations,
            ).fit(train_df)
            coefficients[class_indices] = model.coefficientMatrix.toArray() @ axes.T
            intercepts[class_indices] = model.interceptVector.toArray()
        return cls(coefficients, intercepts, moments.means)

    def coefficients_of(self, nova: Column) -> Column:
        return element_at(array(*map(double_array, self.coefficients)), nova)

    def intercept_of(self, nova: Column) -> Column:
        return element_at(double_array(self.intercepts), nova)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``, the softmax of the class logits, computed in the JVM.

        Each logit is the class's base value plus its feature contributions.
        """
        logit_exprs = []
        for base_value, coefficients in zip(
            self.base_values(), self.coefficients, strict=True
        ):
            terms = (
                f"_centred[{i}] * {sql_double(coef)}"
                for i, coef in enumerate(coefficients)
            )
            logit_exprs.append(" + ".join([sql_double(base_value), *terms]))
        class_indices = range(len(CLASSES))
        exp_sql = ", ".join(
            f"exp(_scores[{i}] - array_max(_scores))" for i in class_indices
        )
        denominator_sql = " + ".join(f"_raised[{i}]" for i in class_indices)
        softmax_sql = ", ".join(
            f"_raised[{i}] / ({denominator_sql})" for i in class_indices
        )
        return (
            df.withColumn("_centred", self._centred(col("features")))
            .withColumn("_scores", expr(f"array({', '.join(logit_exprs)})"))
            .withColumn("_raised", expr(f"array({exp_sql})"))
            .withColumn("probabilities", expr(f"array({softmax_sql})"))
            .drop("_centred", "_scores", "_raised")
        )

    def base_values(self) -> np.ndarray:
        return self.intercepts + self.coefficients @ self.feature_means

    def contributions(self, features: Column, nova: Column) -> Column:
        """Return the SHAP values for class ``nova``: coefficient times mean-centred feature."""
        return zip_with(
            self._centred(features),
            self.coefficients_of(nova),
            lambda x, coef: x * coef,
        )

    def _centred(self, features: Column) -> Column:
        def centre_and_clip(value: Column, mean: Column) -> Column:
            return greatest(least(value - mean, lit(_CLIP_BOUND)), lit(-_CLIP_BOUND))

        return zip_with(features, double_array(self.feature_means), centre_and_clip)

    def save(self, path: str) -> dict:
        return {name: values.tolist() for name, values in asdict(self).items()}

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> LinearClassifier:
        return cls(**{name: np.array(values) for name, values in metadata.items()})
