"""Data drift detection between live products and the training baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    lit,
    row_number,
    sort_array,
    when,
)

from larder.columns import NUMERIC_COLUMNS, MODEL_INPUTS
from larder.functions.scans import HTTP_OK, without_float_suffix
from larder.operators import drift
from larder.operators.cleaning import clean_serving_rows
from larder.operators.joins import lookup_join
from larder.operators.sampling import sample_rows
from larder.plans.common import (
    load_baseline_rows,
    load_distinct_scans,
    load_live_records,
    live_rows,
    publish,
)
from larder.sources.csv_files import read_barcode_list
from larder.sources.tables import read_table
from larder.sources.workspace import checkpoint, materialize


def drift_check(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    baseline: str | None = None,
) -> DataFrame:
    """Compare the live catalog with the training baseline and rank columns by drift severity.

    A count or nutrient column has drifted if its exact Kolmogorov-Smirnov statistic is at least
    0.15. All 20 inputs are also compared on null rate, which imputation would hide. Writes
    ``drift``; ``baseline`` selects the baseline stored with a packaged model.
    """
    if read_table(spark, data_dir, "product_docs").isEmpty():
        raise ValueError("there are no live rows to check")
    reference_df = drift.value_counts(load_baseline_rows(spark, data_dir, baseline))
    drift_df = drift.compare_distributions(
        reference_df, drift.value_counts(live_rows(spark, data_dir))
    )
    # An unpartitioned window is safe: there is only one row per input column.
    severity_window = Window.orderBy(
        drift.round_for_comparison("ks_stat").desc_nulls_last(),
        when(isnull("ks_stat"), drift.round_for_comparison(F.abs("null_delta"))).desc(),
        "column_name",
    )
    p_value = drift.ks_p_value(col("ks_stat"), col("ref_values"), col("live_values"))
    ranked_df = drift_df.select(
        "column_name",
        "ks_stat",
        p_value.alias("p_value"),
        "ref_null_frac",
        "live_null_frac",
        "null_delta",
        "drifted",
        row_number().over(severity_window).alias("worst_rank"),
    )
    return publish(ranked_df, output, "drift", **drift.verdict())


def drift_check_sampled(
    spark: SparkSession, data_dir: str, *, baseline: str | None = None, n: int = 100
) -> DataFrame:
    """Run a quick drift check of ``n`` random live products against the full training baseline.

    Sampling is deterministic for a given catalog. ``sample_codes`` lists the sampled barcodes so
    that any drift can be traced to individual products.
    """
    products_df = live_rows(spark, data_dir).select("code", *NUMERIC_COLUMNS)
    sample_df = checkpoint(sample_rows(products_df, "code", n))
    sample_codes = sample_df.agg(sort_array(collect_list("code"))).scalar()
    reference_df = drift.value_counts(
        load_baseline_rows(spark, data_dir, baseline), NUMERIC_COLUMNS
    )
    return drift.compare_distributions(
        reference_df, drift.value_counts(sample_df, NUMERIC_COLUMNS)
    ).select(
        "column_name",
        col("live_rows").alias("sample_rows"),
        "live_values",
        "ref_null_frac",
        "live_null_frac",
        "ks_stat",
        sample_codes.alias("sample_codes"),
    )


def scan_weighted_drift(
    spark: SparkSession, data_dir: str, *, baseline: str | None = None
) -> DataFrame:
    """Measure drift in serving traffic, weighting each live product by its successful scans.

    Scans are skewed toward a few products, so traffic can drift even if the catalog is unchanged.
    """
    scans_df = load_distinct_scans(
        spark, data_dir, "barcode", where=col("status") == HTTP_OK
    )
    scan_counts_df = scans_df.groupBy(col("barcode").alias("code")).count()
    scanned_df = live_rows(spark, data_dir).join(scan_counts_df, "code")
    reference_df = drift.value_counts(
        load_baseline_rows(spark, data_dir, baseline), NUMERIC_COLUMNS
    )
    drift_df = drift.compare_distributions(
        reference_df, drift.value_counts(scanned_df, NUMERIC_COLUMNS, weight="count")
    )
    return drift_df.select(
        "column_name", "live_values", "ks_stat", "null_delta", "drifted"
    )


def drift_check_barcode_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    baseline: str | None = None,
    lists: str | None = None,
) -> DataFrame:
    """Summarize drift for each submitted barcode list and write the details to ``list_drift``.

    Barcodes are stripped of any '.0' suffix added by a spreadsheet and weighted by how often they
    are listed. Unmatched barcodes are written to ``skipped_barcodes``. If ``lists`` is set,
    barcodes are read from the CSV files at that path, one list per file.
    """
    if lists:
        barcodes_df = read_barcode_list(spark, lists, or_first_column=True)
        requests_df = barcodes_df.withColumnRenamed("file_name", "list_id")
    else:
        requests_df = read_table(spark, data_dir, "barcode_requests")
    code = without_float_suffix("barcode").alias("code")
    request_counts_df = materialize(requests_df.groupBy("list_id", code).count())
    records_df = load_live_records(spark, data_dir).join(
        request_counts_df.select("code"), "code", "left_semi"
    )
    products_df = materialize(
        clean_serving_rows(records_df).select("code", *MODEL_INPUTS)
    )
    known_codes_df = products_df.select("code", lit(True).alias("known"))
    unmatched_df = (
        lookup_join(request_counts_df, known_codes_df, ["code"])
        .filter(isnull("known"))
        .drop("known")
    )
    publish(unmatched_df, output, "skipped_barcodes")

    matched_df = lookup_join(request_counts_df, products_df, ["code"], "inner")
    reference_df = drift.value_counts(load_baseline_rows(spark, data_dir, baseline))
    live_df = drift.value_counts(matched_df, by=["list_id"], weight="count")
    drift_df = publish(
        drift.compare_distributions_by_group(reference_df, live_df, ["list_id"]),
        output,
        "list_drift",
    )

    aggregates = {"live_rows": F.max("live_rows"), **drift.verdict()}
    summary_df = drift_df.groupBy("list_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    list_sizes_df = request_counts_df.groupBy("list_id").agg(
        F.sum("count").alias("requested")
    )
    count_columns = ["live_rows", "tested_columns", "drifted_columns"]
    return publish(
        list_sizes_df.join(summary_df, "list_id", "left").fillna(0, count_columns),
        output,
        "list_verdicts",
        skipped_barcodes=F.sum(col("requested") - col("live_rows")),
    )
