"""Input table schemas, with batch and streaming readers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.columns import LABEL, MASS_NUTRIENTS, NUMERIC_COLUMNS, RAW_COLUMNS
from larder.session import apply_required_settings
from larder.sources import csv_files, files, workspace

RAW_TYPES = {
    **dict.fromkeys(RAW_COLUMNS, "string"),
    **dict.fromkeys(NUMERIC_COLUMNS, "double"),
    LABEL: "int",
}

SCHEMAS = {
    "raw_products": "row_id bigint, " + ", ".join(map(" ".join, RAW_TYPES.items())),
    "search_pages": "page_id bigint, nova_class int, fetched_at timestamp, body string",
    "csv_records": "record_id bigint, record_text string",
    "product_docs": f"""
        code string, product_name string, brands string, categories_tags array<string>,
        ingredients_tags array<string>, ingredients_text string,
        additives_n int, ingredients_n int, unknown_ingredients_n int,
        nutriments struct<energy_kcal_100g double, energy_100g double,
                          {", ".join(f"{nutrient} double" for nutrient in MASS_NUTRIENTS)}>,
        image_front_url string, image_url string,
        nova_group int, nutriscore_grade string, nutriscore_score int""",
    "product_responses": """
        response_id bigint, barcode string, fetched_at timestamp, http_status int, body string""",
    "barcode_requests": "request_id bigint, list_id bigint, barcode string",
    "scan_events": """
        event_id bigint, scanned_at timestamp, session_id bigint, barcode string,
        latency_ms double, status int, predicted_nova int, data_sparse boolean""",
    "log_lines": "line_id bigint, logged_at timestamp, instance_id bigint, line_text string",
    "experiment_runs": """
        run_id bigint, experiment_id bigint, started_at timestamp, run_name string,
        run_role string, run_no string, model_family string, include_text string,
        include_categorical string, text_dropout_frac string, data_sha256 string,
        f1_macro double, accuracy double, sparse_f1_macro double, sparse_f1_class_3 double,
        sparse_f1_class_4 double, log_loss double""",
    "model_versions": """
        version_id bigint, experiment_id bigint, version_no int, source_run_id bigint,
        alias_name string""",
    "run_predictions": """
        prediction_id bigint, run_id bigint, nova_group int, probabilities array<double>,
        stub_probabilities array<double>""",
    "stop_words": "word string",
}

# Fail fast on schema mismatches; malformed payloads are expected only inside string columns.
_READ_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {**csv_files.READ_OPTIONS, "mode": "FAILFAST", "enforceSchema": "false"},
}


def locate_table(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Return a table's location and format, inferred from its file or folder extension."""
    apply_required_settings(spark)
    workspace.init_workspace(spark)
    for file_format in _READ_OPTIONS:
        if files.exists(spark, location := f"{data_dir}/{name}.{file_format}"):
            return location, file_format
    raise FileNotFoundError(
        f"{data_dir} has no {name}.parquet, {name}.json or {name}.csv"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from Parquet or JSON files are null."""
    location, file_format = locate_table(spark, data_dir, name)
    return spark.read.load(
        location, file_format, SCHEMAS[name], **_READ_OPTIONS[file_format]
    )


def read_with_source_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema of its files, so validation can detect unexpected columns."""
    location, file_format = locate_table(spark, data_dir, name)
    return spark.read.load(location, file_format, **_READ_OPTIONS[file_format])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    location, file_format = locate_table(spark, data_dir, name)
    if files.is_file(spark, location):
        # The file source only accepts directories and globs, so use a glob matching just this file.
        location = f"{location[:-1]}[{location[-1]}]"
    reader = spark.readStream.options(**_READ_OPTIONS[file_format])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(location, file_format, SCHEMAS[name])


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from a few in-memory rows, such as fitted statistics."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
