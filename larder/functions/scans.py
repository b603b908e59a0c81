"""Column expressions for barcodes, scan timestamps and service metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    unix_seconds,
)

from larder.columns import CLASSES

HTTP_OK = 200
HTTP_NOT_FOUND = 404
HTTP_UNPROCESSABLE_ENTITY = 422
HTTP_SERVICE_UNAVAILABLE = 503

_SECONDS_PER_DAY = 86_400


def is_valid_barcode(barcode: Column) -> Column:
    """Return whether the barcode consists solely of 6 to 14 ASCII digits."""
    return barcode.rlike(r"\A[0-9]{6,14}\z")


def without_float_suffix(barcode: Column | str) -> Column:
    """Strip the trailing '.0' that spreadsheets add when they parse a barcode as a number."""
    return regexp_replace(barcode, r"\.0\z", "")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def is_classified() -> Column:
    """Return whether a scan succeeded and has a valid predicted class."""
    return (col("status") == HTTP_OK) & col("predicted_nova").isin(*CLASSES)


def service_metric_aggregates() -> list[Column]:
    """Build the scan metric aggregates. Rows with null status and latency are not counted as scans."""
    status = col("status")
    nova = col("predicted_nova")
    is_success = status == HTTP_OK
    return [
        count(status).alias("requests"),
        count_if(~is_success).alias("errors"),
        coalesce(avg("latency_ms"), lit(0.0)).alias("avg_latency_ms"),
        *(
            count_if(is_success & (nova == label)).alias(f"class_{label}")
            for label in CLASSES
        ),
        count_if(is_success & nova.isNotNull() & col("data_sparse")).alias(
            "sparse_scans"
        ),
    ]
