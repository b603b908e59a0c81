"""Flatten nested product records, from JSON or the catalog, into the raw input columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    exists,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from larder import columns as C
from larder.functions import text
from larder.functions.numbers import nan_as_null, parse_decimal

# Maps nutrient columns to their JSON keys. The JSON key 'energy_100g' is in kJ and is never used.
NUTRIMENT_KEYS = {
    **{name: name for name in C.NUTRIENTS},
    C.ENERGY: "energy-kcal_100g",
    C.SATURATED_FAT: "saturated-fat_100g",
}

# Numeric fields are read as strings because they can be numbers, numeric strings or invalid values.
SHARED_JSON_FIELDS = f"""
    product_name string, categories_tags array<string>, ingredients_tags array<string>,
    {", ".join(f"{name} string" for name in C.COUNT_COLUMNS)},
    nutriments struct<{", ".join(f"`{key}` string" for key in NUTRIMENT_KEYS.values())}>"""


def extract_measures(product: Column) -> list[Column]:
    """Extract the count and nutrient columns from a product parsed with ``SHARED_JSON_FIELDS``."""
    nutriments = product["nutriments"]
    return [
        *(parse_decimal(product[name]).alias(name) for name in C.COUNT_COLUMNS),
        *(
            parse_decimal(nutriments[key]).alias(name)
            for name, key in NUTRIMENT_KEYS.items()
        ),
    ]


def extract_serving_texts(product: Column) -> list[Column]:
    """Extract the four raw text columns of a live product.

    Ingredients fall back to ``ingredients_text`` when there are no tags.
    """
    tags = product["ingredients_tags"]
    ingredients = when(exists(tags, isnotnull), text.tags_as_words(tags))
    return [
        text.null_to_empty(product[C.PRODUCT_NAME]).alias(C.PRODUCT_NAME),
        text.first_brand(product[C.BRANDS]).alias(C.BRANDS),
        concat_ws(",", product[C.CATEGORIES]).alias(C.CATEGORIES),
        coalesce(ingredients, product["ingredients_text"], lit("")).alias(
            C.INGREDIENTS
        ),
    ]


def is_stub() -> Column:
    """Return whether a raw row has no ingredients, no categories and at least one null count."""
    has_null_count = isnull("additives_n") | isnull("ingredients_n")
    return text.is_blank(C.INGREDIENTS) & text.is_blank(C.CATEGORIES) & has_null_count


def flatten_documents(
    documents_df: DataFrame, extra_columns: Sequence[Column] = ()
) -> DataFrame:
    """Flatten catalog documents to raw serving rows with ``data_sparse``, without stored labels."""
    product = struct(
        C.PRODUCT_NAME, C.BRANDS, C.CATEGORIES, "ingredients_tags", "ingredients_text"
    )
    flattened_df = documents_df.select(
        "code",
        *extra_columns,
        *extract_serving_texts(product),
        *(col(name).cast("double") for name in C.COUNT_COLUMNS),
        nan_as_null("nutriments.energy_kcal_100g").alias(C.ENERGY),
        *(nan_as_null(f"nutriments.{name}").alias(name) for name in C.MASS_NUTRIENTS),
    )
    return flattened_df.withColumn("data_sparse", is_stub())
