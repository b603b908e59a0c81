"""Streaming jobs over product service responses, reusing the batch jobs' transformations."""

from __future__ import annotations

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, max_by, struct

from larder.columns import MODEL_INPUTS, PRODUCT_NAME
from larder.functions import nutrition, scans
from larder.operators import drift
from larder.operators.cleaning import clean_serving_rows
from larder.plans.common import load_baseline_rows, resolve_output_folder
from larder.plans.scoring import SERVING_RUN, served
from larder.plans.training import load_serving_model
from larder.sources.product_responses import flatten_responses, is_found
from larder.sources.service_logs import format_scan_line
from larder.sources.store import StoredTable
from larder.sources.workspace import materialize, temporary_scratch
from larder.streaming.runner import DEFAULT_SETTINGS, StreamSettings

_SCORED_LOOKUPS_SCHEMA = """response_id bigint, barcode string, status int, product_name string,
    data_sparse boolean, predicted_nova int, confidence double, headline string"""
_DAILY_DRIFT_SCHEMA = """fetch_date date, column_name string, live_rows bigint, ks_stat double,
    live_null_frac double, null_delta double, drifted boolean"""


def stream_score_lookups(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: StreamSettings = DEFAULT_SETTINGS,
    models: str | None = None,
    run_no: int = SERVING_RUN,
) -> DataFrame:
    """Score incoming responses and append them to ``scored_lookups``, loading the model once.

    Each response produces one row, with either the same result as batch scoring or its failure
    status. It also produces one JSON line in ``scan_lines``, whose latency is the processing time
    of its micro-batch.
    """
    folder = resolve_output_folder(spark, output)
    model = load_serving_model(spark, data_dir, models, run_no)
    results_table = StoredTable(spark, f"{folder}/scored_lookups", sole_writer=True)
    log_table = StoredTable(
        spark, f"{folder}/scan_lines", file_format="text", sole_writer=True
    )
    response_columns = "response_id", "barcode", col("service_status").alias("status")
    headline = nutrition.headline(col("predicted_nova"), col("data_sparse")).alias(
        "headline"
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        tag = f"batch-{batch_id}"
        with temporary_scratch(spark):
            responses_df = materialize(batch_df)
            predictions_df = served(model, responses_df.filter("found")).withColumns(
                nutrition.bands()
            )
            scored_df = predictions_df.select(
                *response_columns,
                PRODUCT_NAME,
                "data_sparse",
                "predicted_nova",
                "confidence",
                headline,
            )
            failed_df = responses_df.filter("NOT found").select(*response_columns)
            written_df = results_table.append(
                scored_df.unionByName(failed_df, allowMissingColumns=True), tag
            )
        latency_ms = round(1000 * (time.monotonic() - start_time), 1)
        log_df = written_df.withColumn("latency_ms", lit(latency_ms))
        log_table.append(log_df.select(format_scan_line().alias("value")), tag)

    cleaned_df = _read_clean_responses(spark, data_dir, stream)
    required_columns = (
        "response_id",
        "barcode",
        "service_status",
        *MODEL_INPUTS,
        "data_sparse",
    )
    deduplicated_df = stream.once_each(
        cleaned_df.select(*required_columns, is_found().alias("found")), "response_id"
    )
    stream.run(
        spark,
        deduplicated_df.writeStream.foreachBatch(score_batch),
        f"{folder}/scored_lookups",
    )
    return results_table.read(empty_as=_SCORED_LOOKUPS_SCHEMA)


def stream_latest_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert each product's latest name and nutrient bands into ``latest_facts``.

    Uses the successful response with the latest ``fetched_at``, regardless of arrival order.
    Failed lookups are ignored.
    """
    found_df = (
        _read_clean_responses(spark, data_dir, stream)
        .filter(is_found())
        .withColumns(nutrition.bands())
    )
    facts = struct(
        "response_id",
        "fetched_at",
        PRODUCT_NAME,
        "data_sparse",
        *nutrition.BAND_COLUMNS,
    )
    facts_df = found_df.select(
        "response_id", "barcode", "fetched_at", facts.alias("facts")
    )
    deduplicated_df = stream.once_each(facts_df, "response_id")
    aggregated_df = deduplicated_df.groupBy("barcode").agg(
        count(lit(1)).alias("found_responses"),
        max_by("facts", struct("fetched_at", "response_id")).alias("facts"),
    )
    latest_df = aggregated_df.select("barcode", "found_responses", "facts.*")
    return stream.upsert(
        latest_df, f"{resolve_output_folder(spark, output)}/latest_facts", ["barcode"]
    )


def stream_daily_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: StreamSettings = DEFAULT_SETTINGS,
    baseline: str | None = None,
) -> DataFrame:
    """Upsert daily feature drift against the training baseline into ``daily_drift``.

    The stream stores daily value counts rather than rows. Each micro-batch reads and recomputes
    only the affected dates, so late responses update the date on which they were fetched.
    """
    folder = resolve_output_folder(spark, output)
    date_keys = ["fetch_date"]
    baseline_counts_df = materialize(
        drift.value_counts(load_baseline_rows(spark, data_dir, baseline))
    )
    make_daily_table = partial(
        StoredTable, spark, part=col("fetch_date"), sole_writer=True
    )
    counts_table = make_daily_table(
        f"{folder}/daily_value_counts", [*date_keys, "column_name", "value"]
    )
    drift_table = make_daily_table(f"{folder}/daily_drift", [*date_keys, "column_name"])
    metric_columns = "live_rows", "ks_stat", "live_null_frac", "null_delta", "drifted"

    def update_drift(batch_df: DataFrame, _: int) -> None:
        with temporary_scratch(spark):
            live_counts_df = counts_table.read_parts_of(counts_table.upsert(batch_df))
            drift_table.upsert(
                drift.compare_distributions_by_group(
                    baseline_counts_df, live_counts_df, date_keys
                ).select(*drift_table.keys, *metric_columns)
            )

    found_df = _read_clean_responses(spark, data_dir, stream).filter(is_found())
    dated_df = found_df.withColumn("fetch_date", scans.utc_date("fetched_at"))
    deduplicated_df = stream.once_each(
        dated_df.select("response_id", *date_keys, *MODEL_INPUTS), "response_id"
    )
    writer = drift.value_counts(deduplicated_df, by=date_keys).writeStream.outputMode(
        "update"
    )
    stream.run(spark, writer.foreachBatch(update_drift), f"{folder}/daily_drift")
    return drift_table.read(empty_as=_DAILY_DRIFT_SCHEMA)


def _read_clean_responses(
    spark: SparkSession, data_dir: str, stream: StreamSettings
) -> DataFrame:
    return clean_serving_rows(
        flatten_responses(stream.read(spark, data_dir, "product_responses"))
    )
