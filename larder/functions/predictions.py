"""Validation, class prediction and display labels for class probability vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    coalesce,
    concat,
    create_map,
    get,
    isnull,
    lit,
    overlay,
    raise_error,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    substring,
    translate,
    try_element_at,
    upper,
    when,
)

from larder.columns import CLASSES
from larder.functions.numbers import nan_as_null, total

SUM_TOLERANCE = 0.001

# Names of the processing classes 1 to 4.
CLASS_LABELS = (
    "Unprocessed / minimally processed",
    "Processed culinary ingredient",
    "Processed food",
    "Ultra-processed food",
)

# User-facing display labels, keyed by feature name.
FEATURE_LABELS = {
    "num__energy_100g": "Energy (kcal/100g)",
    "num__fat_100g": "Fat",
    "num__saturated_fat_100g": "Saturated fat",
    "num__carbohydrates_100g": "Carbohydrates",
    "num__sugars_100g": "Sugars",
    "num__fiber_100g": "Fibre",
    "num__proteins_100g": "Protein",
    "num__salt_100g": "Salt",
    "num__additives_n": "Number of additives",
    "num__ingredients_n": "Number of ingredients",
    "num__unknown_ingredients_n": "Unrecognised ingredients (count)",
    "num__fiber_100g_was_missing": "Fibre not reported",
    "num__sodium_100g_was_missing": "Sodium not reported",
    "num__text_was_missing": "No ingredient list",
    "num__nutrients_all_missing": "No nutrients reported",
    "num__sugar_fiber_ratio": "Sugar-to-fibre ratio",
    "num__sat_fat_fat_ratio": "Saturated-to-total fat ratio",
    "brand_freq__brands_freq": "How common this brand is (our data)",
    "cat_tagfreq__categories_tags_tagfreq": "How common this category is (our data)",
}


def vector_fault(probabilities: Column | str) -> Column:
    """Return the error code of the first failed validation check, or null for a valid vector."""
    probability_sum = total(get(probabilities, index) for index in range(len(CLASSES)))
    return (
        when(isnull(probabilities), "missing")
        .when(size(probabilities) != len(CLASSES), "wrong_length")
        .when(nan_as_null(probability_sum).isNull(), "not_a_number")
        .when(
            (array_min(probabilities) < 0) | (array_max(probabilities) > 1),
            "out_of_range",
        )
        .when(F.abs(probability_sum - 1) > SUM_TOLERANCE, "bad_sum")
    )


def guarded(probabilities: Column) -> Column:
    """Return the vector unchanged if valid; otherwise fail the job so it is never served."""
    error_code = vector_fault(probabilities)
    error_expr = raise_error(
        concat(lit("the model broke a scoring guard: "), error_code)
    )
    return when(error_code.isNull(), probabilities).otherwise(error_expr)


def likeliest_class(probabilities: Column | str) -> Column:
    """Return the class with the highest probability, breaking ties by the lowest class."""
    return array_position(probabilities, array_max(probabilities)).cast("int")


def top_class_margin_points(probabilities: Column | str) -> Column:
    """Return the margin between the top two class probabilities, in percentage points."""
    sorted_probabilities = sort_array(probabilities, asc=False)
    return 100 * (get(sorted_probabilities, 0) - get(sorted_probabilities, 1))


def confidence_tier(
    confidence: Column, margin_points: Column, data_sparse: Column
) -> Column:
    return (
        when(data_sparse, "Low information")
        .when((confidence < 0.6) | (margin_points < 15), "Borderline")
        .when(confidence >= 0.8, "Confident")
        .otherwise("Fairly sure")
    )


def class_label(nova: Column) -> Column:
    return get(lit(list(CLASS_LABELS)), nova - 1)


def feature_label(feature: Column) -> Column:
    """Return a feature's display label, falling back to a formatted version of its name."""
    label_map = create_map(
        *(lit(text) for entry in FEATURE_LABELS.items() for text in entry)
    )
    svd_component = regexp_extract(feature, r"^text__truncatedsvd(\d+)$", 1)
    cleaned_name = translate(regexp_replace(feature, "^.*__|_100g$", ""), "_", " ")
    return coalesce(
        try_element_at(label_map, feature),
        when(
            svd_component != "",
            concat(lit("Ingredient wording pattern #"), svd_component),
        ),
        overlay(cleaned_name, upper(substring(cleaned_name, 1, 1)), 1),
    )
