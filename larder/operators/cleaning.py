"""Data cleaning rules shared by training and serving."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count_if, expr, isnull, lit

from larder import columns as C
from larder.functions import text
from larder.operators.leakage import check_no_leakage
from larder.operators.ranking import SortOrder, first_per_group

MAX_MASS = 100
MAX_ENERGY = 900
# Energy in kcal estimated with the Atwater factors. Fiber is the only optional term.
ENERGY_ESTIMATE_SQL = f"(4 * {C.CARBOHYDRATES} + 4 * {C.PROTEINS} + 9 * {C.FAT} + 2 * coalesce({C.FIBER}, 0))"


@dataclass(frozen=True)
class CleaningRule:
    """Replaces values in ``columns`` that match the SQL ``condition`` with ``replacement``.

    ``$cell`` in the condition is a placeholder for the column name.
    """

    columns: tuple[str, ...]
    condition: str
    replacement: int | str = "NULL"

    def hits(self) -> dict[str, str]:
        """Return the SQL condition for each column."""
        return {name: self.condition.replace("$cell", name) for name in self.columns}

    def repairs(self) -> dict[str, Column]:
        conditions = self.hits().items()
        return {
            name: expr(f"if({condition}, {self.replacement}, {name})")
            for name, condition in conditions
        }


# Order matters: each rule is applied to the output of the previous one.
CLEANING_RULES = {
    "negative_mass": CleaningRule(C.MASS_NUTRIENTS, "$cell < 0"),
    "mass_over_100": CleaningRule(C.MASS_NUTRIENTS, f"$cell > {MAX_MASS}", MAX_MASS),
    "energy_over_900": CleaningRule((C.ENERGY,), f"$cell > {MAX_ENERGY}"),
    "saturated_over_fat": CleaningRule((C.SATURATED_FAT,), f"$cell > {C.FAT}"),
    # With an estimate this high, a reported energy of 0 is a missing value, not a rounded one.
    "zero_energy": CleaningRule(
        (C.ENERGY,), f"$cell = 0 AND {ENERGY_ESTIMATE_SQL} >= 20"
    ),
    "energy_mismatch": CleaningRule(
        (C.ENERGY,), f"try_divide($cell, {ENERGY_ESTIMATE_SQL}) NOT BETWEEN 0.3 AND 3"
    ),
    # The source omits zeros, so a null count means 0 when an ingredient list is present.
    "count_zero_fill": CleaningRule(
        C.COUNT_COLUMNS, "$cell IS NULL AND text_was_missing = 0", 0
    ),
}


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: expr(f"nanvl({name}, NULL)") for name in C.NUMERIC_COLUMNS}
    )


def missing_flag_columns() -> dict[str, Column]:
    """Return the four 0/1 missing-value indicators used as model features."""
    conditions = (
        isnull(C.FIBER),
        isnull(C.SODIUM),
        text.is_blank(C.INGREDIENTS),
        coalesce(*C.NUTRIENTS).isNull(),
    )
    return {
        name: is_missing.cast("int")
        for name, is_missing in zip(C.FLAG_COLUMNS, conditions, strict=True)
    }


def ensure_input_columns(df: DataFrame) -> DataFrame:
    """Add missing input columns as nulls, replace NaN with null and derive any missing flags."""
    existing_columns = set(df.columns)
    missing_columns = {
        name: lit(None).cast("string" if name in C.TEXT_COLUMNS else "double")
        for name in C.RAW_INPUTS
        if name not in existing_columns
    }
    df = replace_nans_with_null(
        df.withColumns(missing_columns) if missing_columns else df
    )
    if existing_columns.issuperset(C.FLAG_COLUMNS):
        return df
    return df.withColumns(
        {
            name: flag
            for name, flag in missing_flag_columns().items()
            if name not in existing_columns
        }
    )


def normalized_text_columns() -> dict[str, Column]:
    return {
        C.PRODUCT_NAME: text.display_text(C.PRODUCT_NAME),
        C.BRANDS: text.canonical_brand(C.BRANDS),
        C.CATEGORIES: text.trim_whitespace(text.null_to_empty(C.CATEGORIES)),
        C.INGREDIENTS: text.plain_words(C.INGREDIENTS),
    }


def clean_values(raw_df: DataFrame) -> DataFrame:
    """Flag missing values, apply the numeric cleaning rules and normalize text, row by row."""
    df = ensure_input_columns(raw_df)
    for rule in CLEANING_RULES.values():
        df = df.withColumns(rule.repairs())
    return df.withColumns(normalized_text_columns())


def deduplicate_by_code(
    raw_df: DataFrame, order_by: SortOrder = ("row_id",)
) -> DataFrame:
    return first_per_group(raw_df, ["code"], order_by)


def clean_training_rows(
    raw_df: DataFrame, order_by: SortOrder = ("row_id",)
) -> DataFrame:
    """Deduplicate labeled rows by barcode, keeping the first, and clean them without imputation."""
    deduplicated_df = deduplicate_by_code(
        check_no_leakage(raw_df, allowed=[C.LABEL]), order_by
    )
    return check_no_leakage(clean_values(deduplicated_df), allowed=[C.LABEL])


def clean_serving_rows(raw_df: DataFrame) -> DataFrame:
    """Clean unlabeled rows with the same rules as training rows."""
    return check_no_leakage(clean_values(raw_df))


def mark_repairs(raw_df: DataFrame) -> tuple[DataFrame, list[dict[str, object]]]:
    """Return repaired rows with a flag per rule and column, and aggregates counting the changes."""
    df, metrics = ensure_input_columns(raw_df), []
    for rule_name, rule in CLEANING_RULES.items():
        flags = {
            f"_{rule_name}_{name}": expr(condition)
            for name, condition in rule.hits().items()
        }
        df = df.withColumns({**flags, **rule.repairs()})
        metrics += [
            {"rule_name": rule_name, "column_name": name, "changed": count_if(flag)}
            for name, flag in zip(rule.columns, flags, strict=True)
        ]
    return df, metrics
