"""Scan service metrics and history, reconstructed from its events and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from larder.columns import CLASSES, LABEL, PRODUCT_NAME
from larder.functions.numbers import is_true, sum_if
from larder.functions.scans import is_classified, service_metric_aggregates, utc_date
from larder.functions.text import display_text
from larder.operators.history import get_recent_products, filter_session_scans
from larder.operators.joins import lookup_join, repartition_if_small
from larder.operators.metrics import agreement
from larder.operators.ranking import add_running_sums
from larder.plans.common import load_distinct_scans
from larder.sources.service_logs import parse_lines
from larder.sources.tables import read_table

UPSTREAM_TIMEOUT_MS = 5000
QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate service metrics: requests, errors, mean latency, predictions per class, stub scans.

    Redelivered events are deduplicated. Failed requests count toward latency but not any class.
    """
    scans_df = load_distinct_scans(
        spark, data_dir, "status", "latency_ms", "predicted_nova", "data_sparse"
    )
    metrics_df = scans_df.agg(*service_metric_aggregates())
    return metrics_df.withColumn("avg_latency_ms", F.round("avg_latency_ms", 2))


def scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's ten most recently scanned products, ranked by their latest scan.

    Only successful scans count. The display name is the catalog name, falling back to the barcode.
    """
    scans_df = filter_session_scans(read_table(spark, data_dir, "scan_events"))
    products_df = read_table(spark, data_dir, "product_docs")
    names_df = products_df.select(
        col("code").alias("barcode"), display_text(PRODUCT_NAME).alias("name")
    )
    display_name = when(col("name") != "", col("name")).otherwise(col("barcode"))
    return lookup_join(
        get_recent_products(scans_df), names_df, ["barcode"], keyed_like=scans_df
    ).select(
        "session_id",
        "recency",
        "barcode",
        display_name.alias("display_name"),
        "predicted_nova",
        "scanned_at",
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily median and tail latency per status, to expose timeouts that the mean hides.

    Dates are UTC. Counts and maxima are exact; each quantile is an observed latency with a rank
    error of at most 0.05%.
    """
    scan_date = utc_date("scanned_at").alias("scan_date")
    scans_df = load_distinct_scans(spark, data_dir, scan_date, "status", "latency_ms")
    quantiles = percentile_approx(
        "latency_ms", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return scans_df.groupBy("scan_date", "status").agg(
        count(lit(1)).alias("requests"),
        count_if(col("latency_ms") >= UPSTREAM_TIMEOUT_MS).alias("over_timeout"),
        F.max("latency_ms").alias("max_ms"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def served_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare served predictions with community labels per day, for stub and complete records.

    Every scan of a labelled product counts, so the metrics reflect production traffic rather than
    a balanced test set.
    """
    group_keys = "scan_date", "data_sparse"
    scans_df = load_distinct_scans(
        spark,
        data_dir,
        utc_date("scanned_at").alias("scan_date"),
        is_true(col("data_sparse")).alias("data_sparse"),
        "barcode",
        "predicted_nova",
        where=is_classified(),
    )
    class_counts = array(*(count_if(col("predicted_nova") == nova) for nova in CLASSES))
    # Pre-aggregation leaves even a hot barcode at most two rows a day, so the join needs no salting.
    product_counts_df = scans_df.groupBy(*group_keys, "barcode").agg(
        class_counts.alias("served")
    )
    products_df = read_table(spark, data_dir, "product_docs").filter(
        col(LABEL).isin(*CLASSES)
    )
    labels_df = products_df.select(col("code").alias("barcode"), LABEL)
    exploded_df = product_counts_df.join(labels_df, "barcode", "left").select(
        *group_keys, LABEL, posexplode("served").alias("position", "times")
    )
    has_label = isnotnull(LABEL)
    metrics = agreement(col(LABEL), when(has_label, col("position") + 1), col("times"))
    return exploded_df.groupBy(*group_keys).agg(
        F.sum("times").alias("scans"),
        sum_if(has_label, "times").alias("labelled_scans"),
        count_if(has_label & (col("position") == 0)).alias("labelled_products"),
        *(metrics[name].alias(name) for name in ("accuracy", "f1_macro")),
    )


def metrics_per_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild from raw logs the in-memory counters that each service process lost on restart.

    Each instance's log lines are ordered by timestamp, and every model-loaded line increments
    ``process_no``. Lines before the first such line belong to process 0.
    """
    parsed_df = parse_lines(
        repartition_if_small(read_table(spark, data_dir, "log_lines"))
    )
    deduplicated_df = parsed_df.drop("line_text", "barcode").distinct()
    start_flag = (col("kind") == "start").cast("int")
    sessionized_df = add_running_sums(
        deduplicated_df,
        ["instance_id"],
        ["logged_at", "line_id"],
        process_no=start_flag,
    )
    return sessionized_df.groupBy(
        "instance_id", col("process_no").cast("int").alias("process_no")
    ).agg(
        F.min("logged_at").alias("first_line_at"),
        F.max("logged_at").alias("last_line_at"),
        *service_metric_aggregates(),
    )
