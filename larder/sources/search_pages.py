"""Parse search service result pages: JSON bodies with a list of hits, requested per class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    posexplode,
    posexplode_outer,
    to_json,
    when,
)

from larder import columns as C
from larder.functions import text
from larder.functions.json_values import try_cast_variant, json_string, with_json_object
from larder.functions.numbers import any_of
from larder.sources.products import SHARED_JSON_FIELDS, extract_measures

# The search does not request these keys, so a hit that has one is rejected, even if it is null.
GRADE_KEYS = (
    "nutrition_grades",
    "nutriscore_grade",
    "nutriscore_score",
    "nutriscore_data",
)


def explode_page_entries(pages_df: DataFrame) -> DataFrame:
    """Explode each page into one row per entry, with the variant ``hit`` and its ``hit_no``.

    A page without entries yields one row with both null. ``reject_reason`` is null for valid hits.
    """
    parsed_df = with_json_object(pages_df, "body", "page", "hits array<variant>")
    is_unreadable = isnull("page")
    page_hits_df = parsed_df.select(
        "page_id",
        "nova_class",
        "page.hits",
        is_unreadable.alias("unreadable"),
        when(isnull("page.hits"), col("body")).alias("unusable_body"),
    )
    entries_df = page_hits_df.select(
        "*", posexplode_outer("hits").alias("position", "hit")
    )
    grades = try_cast_variant(
        "hit", f"struct<{', '.join(f'{key} variant' for key in GRADE_KEYS)}>"
    )
    reject_reason = (
        when(col("unreadable"), "unreadable_page")
        .when(isnull("position"), "no_hits")
        .when(isnull("grades"), "not_an_object")
        .when(any_of(isnotnull(f"grades.{key}") for key in GRADE_KEYS), "grade_field")
    )
    return entries_df.withColumn("grades", grades).select(
        "page_id",
        "nova_class",
        (col("position") + 1).alias("hit_no"),
        "hit",
        "unusable_body",
        reject_reason.alias("reject_reason"),
    )


def rejected_text() -> Column:
    """Return the text to quarantine for a rejected entry: the hit's JSON, or else the page body."""
    return when(isnotnull("reject_reason"), coalesce(to_json("hit"), "unusable_body"))


def flatten_entries(entries_df: DataFrame) -> DataFrame:
    """Flatten entries into the 18 raw training columns, with position and rejection details."""
    parsed_hit = try_cast_variant(
        "hit", f"struct<code string, brands variant, {SHARED_JSON_FIELDS}>"
    )
    hit = col("fields")
    brand_list = text.printed_list(try_cast_variant(hit[C.BRANDS], "array<string>"))
    flattened_df = entries_df.withColumn("fields", parsed_hit).select(
        "page_id",
        "hit_no",
        "reject_reason",
        rejected_text().alias("rejected_text"),
        "fields.code",
        f"fields.{C.PRODUCT_NAME}",
        coalesce(brand_list, json_string(hit[C.BRANDS])).alias(C.BRANDS),
        concat_ws(",", hit[C.CATEGORIES]).alias(C.CATEGORIES),
        text.tags_as_words(hit["ingredients_tags"]).alias(C.INGREDIENTS),
        col("nova_class").alias(C.LABEL),
        *extract_measures(hit),
    )
    return flattened_df.select(
        "page_id", "hit_no", "reject_reason", "rejected_text", *C.RAW_COLUMNS
    )


def extract_barcodes(pages_df: DataFrame) -> DataFrame:
    """Return the ``barcode`` and position of every hit whose code is a non-empty string."""
    parsed_df = with_json_object(
        pages_df, "body", "page", "hits array<struct<code variant>>"
    )
    codes_df = parsed_df.select(
        "page_id", posexplode("page.hits.code").alias("position", "code")
    )
    barcodes_df = codes_df.select(
        json_string("code").alias("barcode"),
        "page_id",
        (col("position") + 1).alias("hit_no"),
    )
    return barcodes_df.filter(col("barcode") != "")
