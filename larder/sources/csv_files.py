"""CSV readers for training records and barcode lists, and the shared CSV dialect options."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    from_csv,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring,
    to_csv,
    transform,
    when,
)

from larder.columns import CLASSES, LABEL, NUMERIC_COLUMNS, RAW_COLUMNS
from larder.functions.numbers import any_of, parse_decimal
from larder.operators.joins import lookup_join
from larder.sources import workspace

# Field values that are read as null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "None", "nan", "NaN")

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {**_DIALECT, "header": "true"}
READ_OPTIONS = {**WRITE_OPTIONS, "multiLine": "true"}

# Matches a field and its trailing comma. A field that is not properly quoted is taken literally.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,]*+),'
_HEADER = ",".join(RAW_COLUMNS)
_STRING_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)


def parse_training_records(records_df: DataFrame) -> DataFrame:
    """Parse the CSV in ``record_text``, adding ``reject_reason`` and the 18 raw columns.

    Header records are dropped, and the raw columns of a rejected record are null.
    """
    record_text = col("record_text")
    delimiter_count = length(regexp_replace(record_text, '"[^"]*+"|[^,"]++', ""))
    fields_df = records_df.filter(record_text != _HEADER).select(
        "*",
        (delimiter_count != len(RAW_COLUMNS) - 1).alias("_miscounted"),
        inline(array(from_csv(record_text, _STRING_SCHEMA, _DIALECT))),
    )
    return _cast_and_validate_fields(fields_df, records_df.columns)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header and validate them like :func:`parse_training_records`.

    Each file is read by a single task, since multiline CSV is not splittable. ``row_id`` increases
    in order of file name, then position within the file.
    """
    workspace.init_workspace(spark)
    fields_df = spark.read.csv(
        path,
        f"{_STRING_SCHEMA}, _malformed string",
        columnNameOfCorruptRecord="_malformed",
        enforceSchema=False,
        **READ_OPTIONS,
    )
    record_text = coalesce("_malformed", to_csv(struct(*RAW_COLUMNS), _DIALECT))
    annotated_df = fields_df.withColumns(
        {"record_text": record_text, "_miscounted": isnotnull("_malformed")}
    )
    records_df = _number_rows_in_file_order(annotated_df, "row_id")
    return _cast_and_validate_fields(
        records_df.filter(col("record_text") != _HEADER), ["row_id", "record_text"]
    )


def _cast_and_validate_fields(
    fields_df: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    def typed_value(name: str) -> Column:
        if name in NUMERIC_COLUMNS:
            return col(f"_{name}")
        return col(name).try_cast("int") if name == LABEL else col(name)

    normalized_df = fields_df.replace(list(MISSING_TOKENS), None, list(RAW_COLUMNS))
    parsed_df = normalized_df.withColumns(
        {f"_{name}": parse_decimal(name) for name in NUMERIC_COLUMNS}
    )
    reject_reason = (
        when(col("_miscounted"), "field_count")
        .when(isnull(LABEL) | ~col(LABEL).isin(*map(str, CLASSES)), "bad_label")
        .when(
            any_of(
                isnotnull(name) & typed_value(name).isNull() for name in NUMERIC_COLUMNS
            ),
            "bad_number",
        )
    )
    is_valid = isnull("reject_reason")
    return parsed_df.withColumn("reject_reason", reject_reason).select(
        *passthrough_columns,
        "reject_reason",
        *(when(is_valid, typed_value(name)).alias(name) for name in RAW_COLUMNS),
    )


def read_barcode_list(
    spark: SparkSession,
    path: str,
    column: str = "barcode",
    *,
    or_first_column: bool = False,
) -> DataFrame:
    """Read barcode CSV files into ``request_id``, ``barcode`` and ``file_name``.

    Barcodes are read as strings to preserve leading zeros, and ``column`` is resolved from each
    file's own header. Each line is parsed as one request, so an unbalanced quote affects no other
    row and large files are splittable; quoted line breaks are not supported. IDs increase in order
    of file name, then line.
    """
    workspace.init_workspace(spark)
    lines_df = _number_rows_in_file_order(
        spark.read.text(path).filter("value != ''"), "request_id"
    )
    header_names = _fields(min_by("value", "request_id"))
    header_row_id = F.min("request_id")
    headers_df = lines_df.groupBy("file_path").agg(
        header_row_id.alias("first"), header_names.alias("names")
    )
    headers_df = workspace.materialize(
        headers_df.withColumn("place", array_position("names", column))
    )
    if not or_first_column:
        if (
            invalid_header := headers_df.filter("place = 0")
            .orderBy("file_path")
            .first()
        ):
            raise ValueError(
                f"{invalid_header.file_path} has no column {column!r}, only {invalid_header.names}"
            )
        if headers_df.isEmpty():
            raise ValueError(f"{path} has no column {column!r}, nor any header")

    requests_df = lookup_join(lines_df, headers_df.drop("names"), ["file_path"]).filter(
        "request_id > first"
    )
    barcode = get(_fields(col("value")), greatest(col("place").cast("int") - 1, lit(0)))
    return requests_df.select(
        "request_id", nullif(barcode, lit("")).alias("barcode"), "file_name"
    )


def _fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.rlike('(?s)^".*"$'), unescaped).otherwise(field)

    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN)), unquote
    )


def _number_rows_in_file_order(scan_df: DataFrame, id_column: str) -> DataFrame:
    """Number the rows of a file scan from 0, and add their ``file_path`` and ``file_name``.

    Spark reads the largest files first, so its generated IDs follow file order only within a file
    split. The IDs are materialized, then offset by the row counts of the preceding splits. The
    offsets table has just one row per task and file.
    """
    split_keys = ["file_path", "file_block_start"]
    metadata_columns = (col(f"_metadata.{name}") for name in (*split_keys, "file_name"))
    indexed_df = scan_df.select(
        "*", *metadata_columns, monotonically_increasing_id().alias(id_column)
    )
    indexed_df = workspace.materialize(indexed_df)
    row_count = count(id_column)
    offset = (
        F.sum(row_count).over(Window.orderBy(*split_keys))
        - row_count
        - F.min(id_column)
    )
    offsets_df = workspace.materialize(
        indexed_df.groupBy(*split_keys).agg(offset.alias("_shift"))
    )
    numbered_df = lookup_join(indexed_df, offsets_df, split_keys).withColumn(
        id_column, col(id_column) + col("_shift")
    )
    return numbered_df.drop("_shift", "file_block_start")
