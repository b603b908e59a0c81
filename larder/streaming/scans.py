"""Streaming jobs over the service's scan events and raw log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    sort_array,
    struct,
    when,
    window,
)

from larder.functions import scans
from larder.operators.history import (
    SCAN_COLUMNS,
    get_recent_products,
    filter_session_scans,
)
from larder.plans.common import resolve_output_folder
from larder.sources.service_logs import parse_lines
from larder.sources.store import StoredTable
from larder.streaming.runner import DEFAULT_SETTINGS, StreamSettings

# Consecutive session IDs share a bucket, so with sequential IDs a micro-batch touches few buckets.
# Do not change these values for an existing table.
SESSIONS_PER_RUN = 10_000
SESSION_BUCKETS = 1024

_HISTORIES_SCHEMA = """session_id bigint, scans array<
    struct<scanned_at timestamp, event_id bigint, barcode string, predicted_nova int>>"""


def stream_scan_log_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Parse raw service logs into typed scan events and write each exactly once.

    ``scan_log`` is partitioned by ``kind``. Malformed lines are quarantined with their raw text in
    the 'broken_json' and 'incomplete_scan' partitions.
    """
    location = f"{resolve_output_folder(spark, output)}/scan_log"
    is_scan = col("kind") == "scan"
    parsed_df = parse_lines(stream.read(spark, data_dir, "log_lines"))
    filtered_df = parsed_df.filter(~col("kind").isin("start", "other"))
    log_df = filtered_df.withColumn("line_text", when(~is_scan, col("line_text")))
    writer = stream.once_each(log_df, "line_id").writeStream
    parquet_writer = (
        writer.format("parquet").partitionBy("kind").option("path", location)
    )
    stream.run(spark, parquet_writer, location)
    return (
        spark.read.schema(log_df.schema)
        .parquet(location)
        .filter(is_scan)
        .drop("kind", "line_text")
    )


def stream_service_counters(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Maintain per-minute service counters in ``minute_counters`` across restarts.

    Each event is counted once, in its event-time window, even if it arrives late or is redelivered.
    """
    events_df = _read_deduplicated_events(
        spark, data_dir, stream, "latency_ms", "predicted_nova", "data_sparse"
    )
    aggregated_df = events_df.groupBy(window("scanned_at", "1 minute")).agg(
        *scans.service_metric_aggregates()
    )
    counters_df = aggregated_df.select(
        col("window.start").alias("window_start"), "*"
    ).drop("window")
    location = f"{resolve_output_folder(spark, output)}/minute_counters"
    return stream.upsert(
        counters_df, location, ["window_start"], scans.utc_date("window_start")
    )


def stream_error_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count upstream outages, unknown barcodes and service errors in one-hour sliding windows.

    Windows slide every 15 minutes, so each scan falls into four. Results are upserted into
    ``error_rates``; alert on a rising ``unavailable_share``.
    """
    status = col("status")
    known_statuses = (
        scans.HTTP_OK,
        scans.HTTP_NOT_FOUND,
        scans.HTTP_SERVICE_UNAVAILABLE,
    )
    unavailable_count = count_if(status == scans.HTTP_SERVICE_UNAVAILABLE)
    by_window = _read_deduplicated_events(spark, data_dir, stream).groupBy(
        window("scanned_at", "1 hour", "15 minutes")
    )
    aggregated_df = by_window.agg(
        count(status).alias("requests"),
        count_if(status == scans.HTTP_NOT_FOUND).alias("not_found"),
        unavailable_count.alias("unavailable"),
        count_if(~status.isin(*known_statuses)).alias("other_errors"),
        (unavailable_count / count(status)).alias("unavailable_share"),
    )
    window_bounds = (
        col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    )
    error_rates_df = aggregated_df.select(*window_bounds, "*").drop("window")
    location = f"{resolve_output_folder(spark, output)}/error_rates"
    return stream.upsert(
        error_rates_df, location, ["window_start"], scans.utc_date("window_start")
    )


def stream_scan_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: StreamSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Maintain each session's ten most recent distinct products in ``scan_histories``.

    The stored histories are the only state. Each micro-batch is merged into its sessions' existing
    histories; the merge is idempotent and independent of arrival order. The table is partitioned
    by session bucket, and a micro-batch reads only the affected buckets.
    """
    location = f"{resolve_output_folder(spark, output)}/scan_histories"
    bucket = expr(f"pmod(session_id div {SESSIONS_PER_RUN}, {SESSION_BUCKETS})")
    table = StoredTable(spark, location, ["session_id"], part=bucket, sole_writer=True)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        if table.exists():
            session_ids_df = batch_df.select("session_id").distinct()
            existing_df = table.read_parts_of(batch_df).join(
                session_ids_df, "session_id", "left_semi"
            )
            batch_df = batch_df.unionByName(
                existing_df.select("session_id", inline("scans"))
            )
        scans_desc = sort_array(collect_list(struct(*SCAN_COLUMNS)), asc=False)
        table.upsert(
            get_recent_products(batch_df)
            .groupBy("session_id")
            .agg(scans_desc.alias("scans"))
        )

    events_df = filter_session_scans(stream.read(spark, data_dir, "scan_events"))
    stream.run(spark, events_df.writeStream.foreachBatch(merge_batch), location)
    latest_scan = col("scans")[0]
    return table.read(empty_as=_HISTORIES_SCHEMA).select(
        "session_id",
        col("scans.barcode").alias("recent_barcodes"),
        latest_scan["scanned_at"].alias("last_scanned_at"),
        latest_scan["predicted_nova"].alias("last_nova"),
    )


def _read_deduplicated_events(
    spark: SparkSession, data_dir: str, stream: StreamSettings, *extra_columns: str
) -> DataFrame:
    events_df = stream.read(spark, data_dir, "scan_events")
    return stream.once_each(
        events_df.select("event_id", "scanned_at", "status", *extra_columns), "event_id"
    )
