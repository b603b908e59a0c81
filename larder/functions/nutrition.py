"""Column expressions for nutrient bands, the nutrition facts panel and the product headline."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    struct,
    when,
)

from larder.columns import CATEGORIES, PANEL_NUTRIENTS
from larder.functions.numbers import is_true

# Inclusive upper bounds for 'low' and 'medium', in g per 100 g of solid food. Halved for beverages.
TRAFFIC_LIGHT_THRESHOLDS = {
    "sugars": (5.0, 22.5),
    "fat": (3.0, 17.5),
    "saturated_fat": (1.5, 5.0),
    "salt": (0.3, 1.5),
}
# Inclusive lower bounds for 'good' and 'moderate', in g per 100 g, for both food and beverages.
POSITIVE_NUTRIENT_THRESHOLDS = {"fiber": (6.0, 3.0), "proteins": (10.0, 5.0)}
# Nutrient names as displayed in headlines.
NUTRIENT_DISPLAY_NAMES = {
    "sugars": "sugar",
    "fat": "fat",
    "saturated_fat": "saturated fat",
    "salt": "salt",
}
BEVERAGE_TAG = "en:beverages"

TRAFFIC_LIGHT_BAND_COLUMNS = tuple(
    f"{nutrient}_band" for nutrient in TRAFFIC_LIGHT_THRESHOLDS
)
POSITIVE_BAND_COLUMNS = tuple(
    f"{nutrient}_band" for nutrient in POSITIVE_NUTRIENT_THRESHOLDS
)
BAND_COLUMNS = (*TRAFFIC_LIGHT_BAND_COLUMNS, *POSITIVE_BAND_COLUMNS)


def is_beverage() -> Column:
    return is_true(col(CATEGORIES).contains(BEVERAGE_TAG))


def bands() -> dict[str, Column]:
    """Return the six band expressions for cleaned rows by column name; null if the nutrient is."""
    scale = when(is_beverage(), 0.5).otherwise(1.0)
    band_exprs = {}
    for nutrient, (low, medium) in TRAFFIC_LIGHT_THRESHOLDS.items():
        amount = col(f"{nutrient}_100g")
        band_exprs[f"{nutrient}_band"] = (
            when(amount <= scale * low, "low")
            .when(amount <= scale * medium, "medium")
            .when(amount.isNotNull(), "high")
        )
    for nutrient, (good, moderate) in POSITIVE_NUTRIENT_THRESHOLDS.items():
        amount = col(f"{nutrient}_100g")
        band_exprs[f"{nutrient}_band"] = (
            when(amount >= good, "good")
            .when(amount >= moderate, "moderate")
            .when(amount.isNotNull(), "low")
        )
    return band_exprs


def nutrition_facts_struct() -> Column:
    """Return a struct of the eight nutrients shown on the nutrition facts panel."""
    return struct(
        *(col(name).alias(name.removesuffix("_100g")) for name in PANEL_NUTRIENTS)
    )


def lacks_traffic_light_bands() -> Column:
    return coalesce(*TRAFFIC_LIGHT_BAND_COLUMNS).isNull()


def format_high_nutrients() -> Column:
    """Format the nutrients in the high band as 'a', 'a and b' or 'a, b and c'; '' if none."""
    labels = (
        when(col(f"{name}_band") == "high", label)
        for name, label in NUTRIENT_DISPLAY_NAMES.items()
    )
    return regexp_replace(concat_ws(", ", *labels), ", (?=[^,]*$)", " and ")


def headline(nova: Column, data_sparse: Column) -> Column:
    """Summarize processing and nutrition in one line. Requires the traffic light band columns.

    The clauses are joined by 'and' if both are positive or both negative, by 'but' if they
    disagree, and by a dash if either is unknown.
    """
    is_sparse = is_true(data_sparse)
    bands_missing = lacks_traffic_light_bands()
    high_nutrients = format_high_nutrients()
    is_minimally_processed = ~is_sparse & (nova <= 2)
    processing_clause = (
        when(is_sparse, "Not enough information to classify processing")
        .when(is_minimally_processed, "Minimally processed")
        .when(nova == 3, "Processed")
        .when(nova == 4, "Ultra-processed")
    )
    clauses_agree = is_minimally_processed == (high_nutrients == "")
    separator = (
        when(is_sparse | bands_missing, " — ")
        .when(clauses_agree, " and ")
        .otherwise(", but ")
    )
    nutrition_clause = (
        when(bands_missing, "nutrition data unavailable")
        .when(high_nutrients != "", concat(lit("high in "), high_nutrients))
        .when(is_minimally_processed, "nutritionally solid")
        .otherwise("nutritionally decent")
    )
    return concat(processing_clause, separator, nutrition_clause)
