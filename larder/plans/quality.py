"""Data quality reports for the raw table and the live catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    try_divide,
    zeroifnull,
)

from larder import columns as C
from larder.functions.numbers import total
from larder.functions.text import is_blank
from larder.operators import cleaning, profiling
from larder.operators.joins import lookup_join
from larder.operators.reshaping import summarize, union_all
from larder.plans.common import load_clean_rows, live_rows, publish
from larder.session import report
from larder.sources.tables import read_table
from larder.sources.workspace import checkpoint, materialize


def raw_quality_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return a single row of anomaly counts for the raw table, before cleaning.

    Each check runs on the original values, so counts can overlap. Mass checks count cells; all
    others count rows. The result is written to ``raw_quality_report``.
    """
    raw_df = cleaning.replace_nans_with_null(
        read_table(spark, data_dir, "raw_products")
    )

    def count_violations(rule: str) -> Column:
        return total(
            count_if(F.expr(predicate))
            for predicate in cleaning.CLEANING_RULES[rule].hits().values()
        )

    macro_sum = total(map(zeroifnull, (C.FAT, C.CARBOHYDRATES, C.PROTEINS, C.SALT)))
    missing_flags = cleaning.missing_flag_columns()
    aggregates = {
        "total_rows": count(lit(1)),
        "duplicate_codes": count(lit(1)) - raw_df.select("code").distinct().count(),
        "negative_masses": count_violations("negative_mass"),
        "masses_over_100": count_violations("mass_over_100"),
        "energy_over_900": count_violations("energy_over_900"),
        "saturated_over_fat": count_violations("saturated_over_fat"),
        "macro_sum_over_100": count_if(macro_sum > cleaning.MAX_MASS),
        "zero_energy": count_violations("zero_energy"),
        "energy_mismatch": count_violations("energy_mismatch"),
        "no_nutrients": count_if(missing_flags["nutrients_all_missing"] == 1),
        "list_brands": count_if(col(C.BRANDS).startswith("[")),
        "blank_text": count_if(missing_flags["text_was_missing"] == 1),
        "entity_names": count_if(col(C.PRODUCT_NAME).rlike("&([a-z]++|#[0-9]++);")),
    }
    counts_df = raw_df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
    return publish(counts_df, output, "raw_quality_report")


def duplicate_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate barcodes with the row that deduplication keeps and a label conflict flag.

    Codes are compared as exact strings, and all null codes form one group. A conflict means that
    the training label is determined by ingestion order rather than by the community.
    """
    raw_df = read_table(spark, data_dir, "raw_products")
    return profiling.find_duplicate_groups(raw_df, ["code"], "row_id", C.LABEL).select(
        col("first_key").alias("kept_row_id"),
        "code",
        col("first_label").alias("kept_label"),
        (col("size") - 1).alias("dropped_rows"),
        col("labels").alias("label_values"),
        "label_conflict",
    )


def near_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows that share a raw name and brand, and flag groups with conflicting labels.

    These are usually one product in several pack sizes, and can inflate test scores by leaking
    across the train/test split. They are reported, not removed; ``group_row_id`` identifies the
    group.
    """
    named_df = read_table(spark, data_dir, "raw_products").filter(
        ~is_blank(C.PRODUCT_NAME)
    )
    group_keys = [C.PRODUCT_NAME, C.BRANDS]
    groups_df = materialize(
        profiling.find_duplicate_groups(named_df, group_keys, "row_id", C.LABEL)
    )
    totals_df = groups_df.agg(
        zeroifnull(F.sum("size")).alias("rows"),
        count("size").alias("groups"),
        count_if("label_conflict").alias("label_conflicts"),
        F.max("size").alias("largest_group"),
    )
    report("near duplicates", **totals_df.first().asDict())
    products_df = named_df.select("row_id", "code", C.LABEL, *group_keys)
    return lookup_join(products_df, groups_df, group_keys, "inner").select(
        "row_id",
        "code",
        C.LABEL,
        col("first_key").alias("group_row_id"),
        col("size").alias("group_size"),
        "label_conflict",
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column before and after cleaning, with a total for each stage.

    Null, NaN and the empty string count as missing. Comparing the two stages shows what the
    cleaning rules removed and filled.
    """
    raw_df = read_table(spark, data_dir, "raw_products")
    stages = {"raw": raw_df, "clean": load_clean_rows(spark, data_dir)}
    return union_all(
        profiling.missing_cells(df.drop("row_id")).select(
            lit(stage).alias("stage"), "*"
        )
        for stage, df in stages.items()
    )


def nutrient_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw nutrient's range and count its physically impossible values.

    Values cannot be negative, or exceed 100 g of a nutrient or 900 kcal per 100 g of food.
    """
    upper_bounds = {
        C.ENERGY: cleaning.MAX_ENERGY,
        **dict.fromkeys(C.MASS_NUTRIENTS, cleaning.MAX_MASS),
    }
    return profiling.compute_value_ranges(
        read_table(spark, data_dir, "raw_products"), upper_bounds
    )


def class_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class balance and missingness by class, separating omitted zeros from unknown counts.

    The source omits zeros, so a missing additive count means zero when an ingredient list is
    present. If missing values are concentrated in one class, a model would learn the missingness
    pattern instead of the properties of the food.
    """
    raw_df = cleaning.replace_nans_with_null(
        read_table(spark, data_dir, "raw_products")
    )
    raw_counts = dict(raw_df.groupBy(C.LABEL).count().collect())
    no_text = col("no_text")
    no_nutrients = col("no_nutrients")
    reported = col("reported")
    flagged_df = raw_df.withColumns(
        {
            "no_text": is_blank(C.INGREDIENTS),
            "no_nutrients": coalesce(*C.NUTRIENTS).isNull(),
            "reported": isnotnull("additives_n"),
        }
    )
    conditions = {
        "no_text": no_text,
        "no_nutrients": no_nutrients,
        "no_text_no_nutrients": no_text & no_nutrients,
        "additives_reported": reported,
        "additives_lost_zero": ~reported & ~no_text,
        "additives_unknown": ~reported & no_text,
    }

    def build_class_aggregates(nova_class: int) -> dict[str, object]:
        in_class = col(C.LABEL) == nova_class
        return {
            C.LABEL: nova_class,
            "raw_rows": lit(raw_counts.get(nova_class, 0)).cast("bigint"),
            "kept_rows": count_if(in_class),
            "class_share": avg(in_class.cast("int")),
            **{
                name: count_if(in_class & condition)
                for name, condition in conditions.items()
            },
        }

    return summarize(
        cleaning.deduplicate_by_code(flagged_df), map(build_class_aggregates, C.CLASSES)
    )


def thin_record_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of records too incomplete to predict confidently, per brand and overall.

    A thin record lacks ingredients or categories; a stub lacks both and also has a missing count.
    Their share indicates how much test scores on complete records overstate production performance.
    """
    no_ingredients = col("text_was_missing") == 1
    no_categories = col(C.CATEGORIES) == ""
    conditions = {
        "products": lit(True),
        "no_ingredients": no_ingredients,
        "no_categories": no_categories,
        "thin_products": no_ingredients | no_categories,
        "stub_products": col("data_sparse"),
        "no_nutrients": col("nutrients_all_missing") == 1,
    }
    aggregates = (
        count_if(condition).alias(name) for name, condition in conditions.items()
    )
    by_brand_df = checkpoint(
        live_rows(spark, data_dir).groupBy(C.BRANDS).agg(*aggregates)
    )
    overall_df = by_brand_df.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in conditions)
    )
    combined_df = by_brand_df.select(lit(False).alias("is_total"), "*").unionByName(
        overall_df.withColumns({"is_total": lit(True), C.BRANDS: lit("")})
    )
    return combined_df.withColumn("thin_share", try_divide("thin_products", "products"))
