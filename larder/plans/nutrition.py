"""Nutrient bands for products, scan headlines, and a comparison of nutrition with processing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    lit,
)

from larder import columns as C
from larder.functions import nutrition
from larder.functions.numbers import any_of, is_true
from larder.functions.scans import is_classified
from larder.functions.text import split_non_empty
from larder.operators.joins import lookup_join
from larder.plans.common import load_clean_rows, load_distinct_scans, live_rows
from larder.sources.tables import read_table


def nutrient_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live product's nutrition facts, four traffic lights, and fiber and protein bands.

    Sugars, fat, saturated fat and salt are bucketed as low, medium or high, with thresholds halved
    for beverages. Users see only reported values, so a null nutrient has no band.
    """
    banded_df = live_rows(spark, data_dir).withColumns(nutrition.bands())
    is_beverage = nutrition.is_beverage().alias("is_beverage")
    return banded_df.select(
        "code", is_beverage, *C.PANEL_NUTRIENTS, *nutrition.BAND_COLUMNS
    )


def scan_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a one-line summary of each successful scan from its logged class and nutrient bands.

    Processing and nutrition are described separately, as in 'Minimally processed, but high in fat'.
    The class is omitted for stub records.
    """
    scan_columns = "barcode", "predicted_nova", "data_sparse"
    scans_df = load_distinct_scans(
        spark, data_dir, *scan_columns, where=is_classified()
    )
    banded_df = nutrient_bands(spark, data_dir)
    products_df = banded_df.select(
        col("code").alias("barcode"), *nutrition.TRAFFIC_LIGHT_BAND_COLUMNS
    )
    headline = nutrition.headline(col("predicted_nova"), col("data_sparse"))
    events_df = read_table(spark, data_dir, "scan_events")
    matched_df = lookup_join(
        scans_df, products_df, ["barcode"], "inner", keyed_like=events_df
    )
    return matched_df.select("event_id", "barcode", headline.alias("headline"))


def two_axis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products with a high traffic light band per category tag and processing class.

    A product counts once under each of its tags. The result shows where processing and nutrition
    diverge: oils are barely processed but high in fat, and diet sodas are the reverse.
    """
    tag = explode_outer(array_distinct(split_non_empty(C.CATEGORIES, ",")))
    tagged_df = (
        load_clean_rows(spark, data_dir)
        .withColumns(nutrition.bands())
        .withColumn("tag", tag)
    )
    high_flags = {
        name: is_true(col(f"{name}_band") == "high")
        for name in nutrition.TRAFFIC_LIGHT_THRESHOLDS
    }
    has_no_bands = nutrition.lacks_traffic_light_bands()
    has_high_band = any_of(high_flags.values())
    return tagged_df.groupBy(
        coalesce("tag", lit(C.UNKNOWN)).alias("category_tag"), C.LABEL
    ).agg(
        count(lit(1)).alias("products"),
        count_if(has_no_bands).alias("no_bands"),
        count_if(has_high_band).alias("some_high"),
        count_if(~has_no_bands & ~has_high_band).alias("none_high"),
        *(
            count_if(is_high).alias(f"high_{name}")
            for name, is_high in high_flags.items()
        ),
    )
