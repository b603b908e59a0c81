"""Parse service stdout logs, which mix JSON scan events with other output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, to_json, when

from larder.functions import json_values as J
from larder.functions.numbers import all_of

SCAN_EVENT = "predict"
START_PREFIX = "model loaded in "

_FIELD_PARSERS = {
    "barcode": J.json_string,
    "latency_ms": J.json_number,
    "status": J.json_whole_number,
    "predicted_nova": J.json_whole_number,
    "data_sparse": J.json_boolean,
}
_REQUIRED_FIELDS = ("barcode", "latency_ms", "status")
SCAN_FIELDS = tuple(_FIELD_PARSERS)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``kind`` and, for scans, the typed fields. Supports batch and streaming.

    ``kind`` is one of 'scan', 'start', 'incomplete_scan', 'broken_json' or 'other'.
    """
    line = col("line_text")
    looks_like_json = line.rlike(r"\A\s*\{")
    scan_schema = ", ".join(f"{name} variant" for name in SCAN_FIELDS)
    json_text = when(looks_like_json, line)
    parsed_df = J.with_json_object(
        lines_df, json_text, "json", f"event string, {scan_schema}"
    )
    typed_df = parsed_df.withColumns(
        {name: parser(f"json.{name}") for name, parser in _FIELD_PARSERS.items()}
    )
    is_scan = col("json.event") == SCAN_EVENT
    kind = (
        when(is_scan & all_of(map(isnotnull, _REQUIRED_FIELDS)), "scan")
        .when(is_scan, "incomplete_scan")
        .when(looks_like_json & isnull("json"), "broken_json")
        .when(line.startswith(START_PREFIX), "start")
        .otherwise("other")
    )
    scan_columns = (
        when(col("kind") == "scan", col(name)).alias(name) for name in SCAN_FIELDS
    )
    return typed_df.withColumn("kind", kind).select(
        *lines_df.columns, "kind", *scan_columns
    )


def format_scan_line() -> Column:
    """Serialize a row's scan fields as a JSON log line that :func:`parse_lines` can parse."""
    payload = struct(lit(SCAN_EVENT).alias("event"), *SCAN_FIELDS)
    return to_json(payload, {"ignoreNullFields": "false"})
