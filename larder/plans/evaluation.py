"""Evaluation of recorded runs' test set predictions, on complete records and on stubs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, avg, col, count, count_if, isnotnull, lit

from larder.columns import LABEL
from larder.functions.predictions import (
    confidence_tier,
    top_class_margin_points,
    likeliest_class,
    vector_fault,
)
from larder.operators.metrics import confusion_matrix, evaluate
from larder.operators.reshaping import explode_entries
from larder.plans.common import publish
from larder.sources.tables import read_table

HIGH_CONFIDENCE_THRESHOLD = 0.9

_PROBABILITY_COLUMNS_BY_VIEW = {"full": "probabilities", "stub": "stub_probabilities"}


def confidence_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each valid probability vector to a predicted class, confidence and user-facing tier.

    A stub is always 'Low information'. Otherwise a confidence under 0.6 or a margin under 15 points
    is 'Borderline', 0.8 or more is 'Confident', and the rest is 'Fairly sure'.
    """
    confidence = array_max("probabilities")
    margin = top_class_margin_points("probabilities")
    return _load_valid_probability_vectors(spark, data_dir).select(
        "prediction_id",
        "input_view",
        likeliest_class("probabilities").alias("predicted_nova"),
        confidence.alias("confidence"),
        margin.alias("gap_points"),
        confidence_tier(confidence, margin, col("input_view") == "stub").alias("tier"),
    )


def prediction_guard_audit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the probability vectors that fail validation and write counts to ``faults_per_run``.

    A valid vector has four values between 0 and 1 that sum to 1; metrics exclude all others. A null
    stub vector is not reported, since not every run scored stubs.
    """
    should_validate = (col("input_view") == "full") | isnotnull("probabilities")
    vectors_df = _load_probability_vectors(spark, data_dir).filter(should_validate)
    invalid_df = vectors_df.filter(~_is_valid_vector("probabilities")).select(
        "prediction_id",
        "input_view",
        "run_id",
        vector_fault("probabilities").alias("fault"),
    )
    published_df = publish(invalid_df, output, "faulty_vectors")
    fault_counts_df = published_df.groupBy("run_id").agg(count("fault").alias("faults"))
    publish(fault_counts_df, output, "faults_per_run")
    return published_df


def evaluation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, F1 scores and log loss per run, on complete and on stub test rows.

    Only valid vectors count as ``scored``. Macro-F1, which is used to rank runs, gives equal weight
    to every class that appears in the labels or the predictions.
    """
    return evaluate(
        _load_valid_probability_vectors(spark, data_dir), ["run_id", "input_view"]
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's 4x4 confusion matrix on its complete test rows.

    It shows which classes a run confuses. Every class gets a row, even if it has no test rows.
    """
    predictions_df = read_table(spark, data_dir, "run_predictions")
    return confusion_matrix(
        predictions_df.filter(_is_valid_vector("probabilities")), ["run_id"]
    )


def stub_flip_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per run and class, how often masking a record to a stub flips a correct prediction.

    ``confident_wrong`` counts incorrect stub predictions with a probability of at least 0.9, which
    are the most misleading to users.
    """
    predictions_df = read_table(spark, data_dir, "run_predictions")
    valid_df = predictions_df.filter(
        _is_valid_vector("probabilities") & _is_valid_vector("stub_probabilities")
    )
    full_correct, stub_correct = (
        likeliest_class(name) == col(LABEL)
        for name in _PROBABILITY_COLUMNS_BY_VIEW.values()
    )
    is_confident = array_max("stub_probabilities") >= HIGH_CONFIDENCE_THRESHOLD
    return valid_df.groupBy("run_id", LABEL).agg(
        count(lit(1)).alias("pairs"),
        count_if(full_correct).alias("right_full"),
        count_if(stub_correct).alias("right_stub"),
        count_if(full_correct & ~stub_correct).alias("flipped_to_wrong"),
        count_if(~full_correct & stub_correct).alias("flipped_to_right"),
        count_if(~stub_correct & is_confident).alias("confident_wrong"),
        avg((full_correct & ~stub_correct).cast("int")).alias("flip_share"),
    )


def _is_valid_vector(column_name: str) -> Column:
    return vector_fault(column_name).isNull()


def _load_probability_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    views = (
        {"input_view": view, "probabilities": col(name)}
        for view, name in _PROBABILITY_COLUMNS_BY_VIEW.items()
    )
    predictions_df = read_table(spark, data_dir, "run_predictions")
    return predictions_df.select(
        "prediction_id", "run_id", LABEL, explode_entries(views)
    )


def _load_valid_probability_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_probability_vectors(spark, data_dir).filter(
        _is_valid_vector("probabilities")
    )
