"""Row-level features that need no fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from larder import columns as C
from larder.functions.text import null_to_empty, trim_whitespace

RATIO_FEATURES = ("sugar_fiber_ratio", "sat_fat_fat_ratio")
# Keeps the ratio of a product without fiber finite and proportional to its sugar.
FIBER_FLOOR = 0.5


def with_row_features(df: DataFrame) -> DataFrame:
    """Add the combined ``text_all``, the ``category`` join key and both ratios to cleaned rows."""
    fiber, fat = col(C.FIBER), col(C.FAT)
    clipped_fiber = when(fiber < FIBER_FLOOR, FIBER_FLOOR).otherwise(fiber)
    is_uncategorized = null_to_empty(C.CATEGORIES) == ""
    return df.withColumns(
        {
            "text_all": trim_whitespace(concat_ws(" ", C.PRODUCT_NAME, C.INGREDIENTS)),
            "category": when(is_uncategorized, C.UNKNOWN).otherwise(col(C.CATEGORIES)),
            "sugar_fiber_ratio": col(C.SUGARS) / clipped_fiber,
            "sat_fat_fat_ratio": when(fat <= 0, 0.0).otherwise(
                col(C.SATURATED_FAT) / fat
            ),
        }
    )
