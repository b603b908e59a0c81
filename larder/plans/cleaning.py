"""Jobs that clean training rows and live documents and report data quality metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from larder import columns as C
from larder.functions.numbers import total
from larder.operators import cleaning
from larder.operators.fingerprint import fingerprints
from larder.operators.joins import repartition_if_small
from larder.operators.reshaping import summarize
from larder.plans.common import (
    class_count_aggregates,
    load_clean_rows,
    live_rows,
    publish,
    raw_rows,
)
from larder.sources.store import StoredTable
from larder.sources.tables import read_table


def clean_training_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Deduplicate by barcode, flag missing values, repair invalid nutrients and normalise text.

    Among rows with exactly the same code, the lowest ``row_id`` is kept. Nothing is imputed, so no
    value depends on another row and the table can be split without leakage. Overwrites the
    ``clean_products`` table, and fails if the input has a grade column.
    """
    return _clean_and_publish(raw_rows(spark, data_dir), output, file_format)


def clean_table(
    spark: SparkSession, source: str, output: str, *, file_format: str = "parquet"
) -> DataFrame:
    """Like ``clean_training_table``, but read the Parquet data or job output at ``source``."""
    source_table = StoredTable(spark, source)
    raw_df = (
        source_table.read() if source_table.exists() else spark.read.parquet(source)
    )
    return _clean_and_publish(raw_df, output, file_format)


def live_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog documents as model inputs, cleaned like training rows, with stubs flagged.

    Sharing the cleaning rules prevents training-serving skew. ``data_sparse`` marks records with
    no ingredients, categories or counts, whose predictions are unreliable.
    """
    return live_rows(spark, data_dir).select("code", *C.MODEL_INPUTS, "data_sparse")


def normalize_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one canonical brand per raw row, handling list strings, entities and placeholders.

    ``['Zeb &amp; Kin', 'Oth']`` becomes ``zeb & kin`` and 'N/A' becomes 'unknown', so that all
    spellings of a brand count towards the same frequency.
    """
    return _load_normalized_rows(spark, data_dir).select("row_id", C.BRANDS)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's decoded name, trimmed categories and normalised ingredients.

    Names keep their case and accents because they are shown to shoppers. Ingredients are only used
    for the vocabulary, so they are reduced to words of a-z and digits.
    """
    return _load_normalized_rows(spark, data_dir).select(
        "row_id", C.PRODUCT_NAME, C.CATEGORIES, C.INGREDIENTS
    )


def cleaning_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by cleaning and the values changed by each rule in each column.

    Rules are counted in execution order, so a value that is capped and later removed counts twice.
    A spike in one count suggests a change in the source data.
    """
    raw_df = read_table(spark, data_dir, "raw_products")
    duplicate_count = {
        "rule_name": "duplicate_code",
        "column_name": "code",
        "changed": raw_df.count() - count(lit(1)),
    }
    flagged_df, rule_counts = cleaning.mark_repairs(
        cleaning.deduplicate_by_code(raw_df)
    )
    return summarize(flagged_df, [duplicate_count, *rule_counts])


def train_serve_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the training and serving inputs of products present in both datasets.

    Rows are joined on code and counted per input column as equal, different or missing on either
    side. Differences reveal training-serving skew that test metrics would not detect.
    """

    def nest_inputs(df: DataFrame, name: str) -> DataFrame:
        return df.select("code", struct(*C.MODEL_INPUTS).alias(name))

    def get_input_value(source: str, name: str) -> Column:
        value = col(f"{source}.{name}")
        return when(value != "", value) if name in C.TEXT_COLUMNS else value

    def build_parity_counts(name: str) -> dict[str, object]:
        train = get_input_value("train", name)
        live = get_input_value("live", name)
        return {
            "column_name": name,
            "pairs": count(lit(1)),
            "both_missing": count_if(train.isNull() & live.isNull()),
            "train_only_missing": count_if(train.isNull() & live.isNotNull()),
            "live_only_missing": count_if(train.isNotNull() & live.isNull()),
            "same_value": count_if(train == live),
            "different_value": count_if(train != live),
        }

    training_df = load_clean_rows(spark, data_dir)
    serving_df = live_rows(spark, data_dir)
    joined_df = nest_inputs(training_df, "train").join(
        nest_inputs(serving_df, "live"), "code"
    )
    return summarize(joined_df, map(build_parity_counts, C.MODEL_INPUTS))


def clean_table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean table's row count and fingerprint, the data version for training runs.

    The fingerprint changes with any value or duplicate row, but not with row order or file layout.
    """
    return fingerprints(load_clean_rows(spark, data_dir))


def _clean_and_publish(
    raw_df: DataFrame, output: str | None, file_format: str
) -> DataFrame:
    return publish(
        cleaning.clean_training_rows(raw_df).select("row_id", *C.CLEAN_COLUMNS),
        output,
        "clean_products",
        file_format,
        dropped_rows=raw_df.count() - count(lit(1)),
        null_cells=total(count_if(isnull(name)) for name in C.NUMERIC_COLUMNS),
        **class_count_aggregates(),
    )


def _load_normalized_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = repartition_if_small(read_table(spark, data_dir, "raw_products"))
    return raw_df.withColumns(cleaning.normalized_text_columns())
