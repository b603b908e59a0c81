"""Per-session history of recently scanned products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull

from larder.functions.scans import HTTP_OK
from larder.operators.ranking import first_per_group, top_per_group

HISTORY_LENGTH = 10
SCAN_COLUMNS = ("scanned_at", "event_id", "barcode", "predicted_nova")


def filter_session_scans(events_df: DataFrame) -> DataFrame:
    """Return successful scans that have a session ID. Accepts a batch or streaming DataFrame."""
    successful_df = events_df.filter(
        (col("status") == HTTP_OK) & isnotnull("session_id")
    )
    return successful_df.select("session_id", *SCAN_COLUMNS)


def get_recent_products(scans_df: DataFrame, limit: int = HISTORY_LENGTH) -> DataFrame:
    """Return the latest scan of each session's last ``limit`` barcodes, ranked in ``recency``.

    Duplicate scans and scans dropped by an earlier call do not affect the result, so a history can
    be updated incrementally by passing it back in together with the new scans.
    """
    latest_first = [desc("scanned_at"), desc("event_id")]
    latest_df = first_per_group(scans_df, ["session_id", "barcode"], latest_first)
    return top_per_group(latest_df, ["session_id"], latest_first, limit, "recency")
