"""Strict parsing of loosely typed JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    get,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)


def with_json_object(
    df: DataFrame, json_col: Column | str, output_col: str, schema: str
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``, with the fields declared in ``schema``.

    The struct is null unless the text is exactly one complete object. A value that doesn't match
    its declared type becomes null without affecting other fields. For duplicate keys the last
    value is used, provided ``session.REQUIRED_SETTINGS`` is applied.
    """
    # Spark's parser stops after the first value, so append a sentinel to detect trailing content.
    variant = try_parse_json(concat(lit("["), json_col, lit(',{"_end_of_text":true}]')))
    typed_array = try_cast_variant(
        variant, f"array<struct<{schema}, _end_of_text boolean>>"
    )
    # Use a generator (explode) so the JSON is parsed once, not again for each filter on its fields.
    parsed_df = df.withColumn(output_col, explode(array(typed_array)))
    return parsed_df.withColumn(
        output_col, when(get(output_col, 1)["_end_of_text"], get(output_col, 0))
    )


def try_cast_variant(value: Column | str, sql_type: str) -> Column:
    """Cast a variant to ``sql_type``, returning null if the cast fails."""
    return try_variant_get(value, "$", sql_type)


def json_string(value: Column | str) -> Column:
    """Return a variant's text if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", try_cast_variant(value, "string"))


def json_boolean(value: Column | str) -> Column:
    return when(
        schema_of_variant(value) == "BOOLEAN", try_cast_variant(value, "boolean")
    )


def json_number(value: Column | str) -> Column:
    """Return a JSON number as a double; null for anything else, including numeric strings."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, try_cast_variant(value, "double"))


def json_whole_number(value: Column | str) -> Column:
    number = json_number(value)
    return when(number % 1 == 0, number.try_cast("int"))
