"""Ingestion of labelled products from search result pages and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, isnotnull, isnull, row_number, when

from larder.columns import RAW_COLUMNS
from larder.operators.joins import lookup_join, repartition_if_small
from larder.operators.ranking import add_running_sums
from larder.plans.common import class_count_aggregates, publish
from larder.sources import search_pages
from larder.sources.csv_files import parse_training_records, read_training_csv
from larder.sources.tables import read_table
from larder.sources.workspace import checkpoint, materialize

TARGET_PER_CLASS = 5000


def flatten_search_hits(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Flatten search hits into the 18 raw training columns, labelled with the queried class.

    Hits are keyed by ``page_id`` and ``hit_no``. Values are not cleaned, and an unparseable number
    becomes null without rejecting the hit. Malformed pages and hits with grade fields are
    quarantined in ``rejected_hits`` with a reject reason.
    """
    entries_df = search_pages.explode_page_entries(
        repartition_if_small(read_table(spark, data_dir, "search_pages"))
    )
    flattened_df = materialize(search_pages.flatten_entries(entries_df))
    _quarantine_hits(flattened_df, output)
    return flattened_df.filter(isnull("reject_reason")).select(
        "page_id", "hit_no", *RAW_COLUMNS
    )


def pull_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    target_per_class: int = TARGET_PER_CLASS,
) -> DataFrame:
    """Build a class-balanced raw training table from each class's first hits and write it as CSV.

    Hits are ordered by page and position and capped at ``target_per_class`` to avoid class
    imbalance. Overwrites ``raw_training_set`` and reports the class counts.

    The first pass only counts the valid hits per page. Running totals of those counts determine
    which pages are needed, and only those pages are flattened.
    """
    pages_df = read_table(spark, data_dir, "search_pages")
    entries_df = search_pages.explode_page_entries(repartition_if_small(pages_df))
    annotated_df = entries_df.withColumn("rejected_text", search_pages.rejected_text())
    hit_metadata_df = materialize(annotated_df.drop("hit", "unusable_body"))
    _quarantine_hits(hit_metadata_df, output)

    is_valid = isnull("reject_reason")
    hit_counts_df = (
        hit_metadata_df.filter(is_valid).groupBy("nova_class", "page_id").count()
    )
    running_totals_df = add_running_sums(
        hit_counts_df, ["nova_class"], ["page_id"], reached=col("count")
    )
    offsets_df = running_totals_df.select(
        "page_id", (col("reached") - col("count")).alias("earlier_hits")
    )
    selected_offsets_df = materialize(
        offsets_df.filter(col("earlier_hits") < target_per_class)
    )

    selected_pages_df = lookup_join(
        repartition_if_small(pages_df), selected_offsets_df, ["page_id"], "inner"
    )
    hits_df = search_pages.flatten_entries(
        search_pages.explode_page_entries(selected_pages_df)
    ).filter(is_valid)
    rank_in_page = row_number().over(Window.partitionBy("page_id").orderBy("hit_no"))
    ranked_df = lookup_join(hits_df, selected_offsets_df, ["page_id"]).select(
        (col("earlier_hits") + rank_in_page).cast("int").alias("class_rank"),
        *RAW_COLUMNS,
    )
    training_df = materialize(ranked_df.filter(col("class_rank") <= target_per_class))
    publish(
        training_df.drop("class_rank"),
        output,
        "raw_training_set",
        "csv",
        **class_count_aggregates(),
    )
    return training_df


def discover_barcodes(spark: SparkSession, data_dir: str, *, n: int = 100) -> DataFrame:
    """Return the first ``n`` barcodes in the search pages, for a reproducible drift check.

    Barcodes are returned as listed, including duplicates. Raises ``ValueError`` if there are none.
    """
    barcodes_df = search_pages.extract_barcodes(
        repartition_if_small(read_table(spark, data_dir, "search_pages"))
    )
    sort_keys = "page_id", "hit_no"
    first_n_df = checkpoint(barcodes_df.orderBy(*sort_keys).limit(n))
    if first_n_df.isEmpty():
        raise ValueError("the search pages hold no barcode")
    return first_n_df.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("pick_no"), "*"
    )


def load_training_csv(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse CSV records into the 18-column training schema, with missing-value tokens as nulls.

    Valid rows are written to the raw table ``loaded_products``. A record with the wrong number of
    fields, an invalid label or text in a numeric field gets a ``reject_reason`` and is written to
    ``rejected_records``, so that nothing is dropped silently. Repeated header rows are skipped.
    """
    records_df = parse_training_records(
        repartition_if_small(read_table(spark, data_dir, "csv_records"))
    )
    return _store_records(records_df, output)


def load_training_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load the CSV files at ``source`` with the same rules as ``load_training_csv``."""
    return _store_records(read_training_csv(spark, source), output)


def _store_records(records_df: DataFrame, output: str | None) -> DataFrame:
    is_rejected = isnotnull("reject_reason")
    parsed_df = materialize(
        records_df.withColumn("record_text", when(is_rejected, col("record_text")))
    )
    valid_df = parsed_df.filter(~is_rejected).withColumnRenamed("record_id", "row_id")
    publish(valid_df.select("row_id", *RAW_COLUMNS), output, "loaded_products")
    publish(
        parsed_df.filter(is_rejected).drop(*RAW_COLUMNS), output, "rejected_records"
    )
    return parsed_df.drop("record_text")


def _quarantine_hits(entries_df: DataFrame, output: str | None) -> None:
    reason = col("reject_reason")
    publish(
        entries_df.filter(reason.isNotNull()).select(
            "page_id", "hit_no", reason, "rejected_text"
        ),
        output,
        "rejected_hits",
        unreadable_pages=count_if(reason == "unreadable_page"),
        hits_with_grades=count_if(reason == "grade_field"),
    )
