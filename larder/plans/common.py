"""Shared helpers for loading job inputs and publishing job outputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from larder.columns import CLASSES, LABEL, MODEL_INPUTS
from larder.features.text import normalize_stop_words
from larder.operators.cleaning import clean_serving_rows, clean_training_rows
from larder.operators.joins import repartition_if_small
from larder.operators.leakage import check_no_leakage
from larder.session import report
from larder.sources.products import flatten_documents
from larder.sources.store import StoredTable, VersionedFolder
from larder.sources.tables import read_with_source_schema, read_table
from larder.sources.workspace import new_scratch_folder


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw training table. Fails if its files have a grade column or lack the label."""
    source_df = check_no_leakage(
        read_with_source_schema(spark, data_dir, "raw_products"), allowed=[LABEL]
    )
    if LABEL not in source_df.columns:
        raise ValueError(f"the raw table lacks the label column {LABEL}")
    return read_table(spark, data_dir, "raw_products")


def load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`load_clean_rows`, for training jobs, which must fail on a grade column."""
    return clean_training_rows(raw_rows(spark, data_dir))


def load_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean training table. Column pruning skips the cleaning of unused columns."""
    return clean_training_rows(read_table(spark, data_dir, "raw_products"))


def load_live_records(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[Column] = ()
) -> DataFrame:
    """Load the catalog as raw serving rows with ``code``, ``data_sparse`` and ``extra_columns``."""
    return flatten_documents(
        repartition_if_small(read_table(spark, data_dir, "product_docs")), extra_columns
    )


def live_rows(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[Column] = ()
) -> DataFrame:
    """Like :func:`load_live_records`, but cleaned into model inputs."""
    return clean_serving_rows(load_live_records(spark, data_dir, extra_columns))


def load_baseline_rows(
    spark: SparkSession, data_dir: str, baseline_path: str | None
) -> DataFrame:
    """Load a packaged model's baseline, or the clean training table if no path is given."""
    df = (
        StoredTable(spark, baseline_path).read()
        if baseline_path
        else load_clean_rows(spark, data_dir)
    )
    return df.select(*MODEL_INPUTS)


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return normalize_stop_words(read_table(spark, data_dir, "stop_words"))


def load_distinct_scans(
    spark: SparkSession,
    data_dir: str,
    *columns: Column | str,
    where: Column | None = None,
) -> DataFrame:
    """Load deduplicated scans as ``event_id`` and ``columns``; rows sharing an id are identical."""
    events_df = read_table(spark, data_dir, "scan_events")
    filtered_df = events_df if where is None else events_df.filter(where)
    return filtered_df.select("event_id", *columns).distinct()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_folder(spark)


def class_count_aggregates() -> dict[str, Column]:
    return {f"class_{nova}": count_if(col(LABEL) == nova) for nova in CLASSES}


def publish(
    rows: DataFrame,
    output: str | None,
    name: str,
    file_format: str = "parquet",
    **metrics: Column,
) -> DataFrame:
    """Overwrite the table ``name`` in ``output`` and return the stored data.

    The row count and the aggregates in ``metrics`` are observed during the write and reported.
    """
    spark = rows.sparkSession
    observation = Observation()
    metrics = {"rows": count(lit(1)), **metrics}
    observed_df = rows.observe(
        observation, *(metric.alias(key) for key, metric in metrics.items())
    )
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/{name}", file_format=file_format
    )
    stored_df = table.replace(observed_df)
    report(name, **observation.get)
    return stored_df


def publish_fitted(
    spark: SparkSession, save: Callable[[str], dict], output: str | None, name: str
) -> None:
    """Save a fitted step as a new version of ``name`` in ``output``, for use at scoring time."""
    VersionedFolder(spark, f"{resolve_output_folder(spark, output)}/{name}").publish(
        save
    )
