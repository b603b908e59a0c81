"""Streaming results match batch results for any arrival order, batching, redelivery or restart."""

import json
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from larder.models.training import EARLY_STOPPED_TREES, RANDOM_FOREST
from larder.plans.training import package_champion
from larder.sources.store import StoredTable
from larder.statements import load_statement
from larder.streaming import products, scans
from larder.streaming.runner import STATE_SETTINGS, StreamSettings
from tests.helpers import (
    assert_same_rows,
    at,
    found,
    make_response,
    collect_rows,
    run_sql,
    collect_by_key,
)

STREAM_SOURCE_TABLES = {
    products.stream_latest_facts: "product_responses",
    products.stream_daily_drift: "product_responses",
    scans.stream_scan_log_ingest: "log_lines",
    scans.stream_service_counters: "scan_events",
    scans.stream_error_rates: "scan_events",
    scans.stream_scan_history: "scan_events",
}


def split_into_overlapping_batches(data_dir, table):
    """Shuffle a table into two overlapping batches, adding many copies of one row to the second."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    order = np.random.default_rng(2).permutation(len(rows))
    third = len(rows) // 3
    duplicates = rows.take([order[0]] * third)
    return rows.take(order[:-third]), pa.concat_tables(
        [rows.take(order[third:]), duplicates]
    )


def scan(event_id, minute, barcode="1"):
    fields = {"session_id": 1, "latency_ms": 1.0, "status": 200, "predicted_nova": 1}
    return {
        "event_id": event_id,
        "scanned_at": at(minute),
        "barcode": barcode,
        **fields,
    }


@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES)
def test_restarted_stream_matches_batch_result(spark, tiny_dir, tables, output, job):
    tables(raw_products=pq.read_table(f"{tiny_dir}/raw_products.parquet"))
    for batch in split_into_overlapping_batches(tiny_dir, STREAM_SOURCE_TABLES[job]):
        result = job(spark, tables(**{STREAM_SOURCE_TABLES[job]: batch}), output=output)
    assert_same_rows(result.toArrow(), run_sql(tiny_dir, load_statement(job.__name__)))


@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES)
def test_stream_starts_with_empty_source_directory(spark, tables, job):
    input_dir = tables(raw_products=[])
    (Path(input_dir) / f"{STREAM_SOURCE_TABLES[job]}.parquet").mkdir()
    assert job(spark, input_dir).count() == 0
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def inject_failure_after_write(patch, method):
    """Patch a write method to raise after writing, before the stream can commit the batch."""
    original_write = getattr(StoredTable, method)

    def write_then_fail(*args):
        original_write(*args)
        raise OSError("stopped")

    patch.setattr(StoredTable, method, write_then_fail)


def test_replayed_batch_is_not_double_counted(spark, tables, output, monkeypatch):
    tables(scan_events=[scan(1, 0), scan(2, 0)])
    input_dir = tables(scan_events=[scan(2, 0), scan(3, 0)])
    job_kwargs = {"output": output, "stream": StreamSettings(files_per_batch=1)}
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_failure_after_write(patch, "upsert")
        scans.stream_service_counters(spark, input_dir, **job_kwargs)
    counters = scans.stream_service_counters(spark, input_dir, **job_kwargs)
    assert collect_by_key(counters, "window_start", "requests") == {at(0): 3}


def test_malformed_scan_lines_are_quarantined_once(spark, tables, output):
    # Synthetic malformed log lines.
    texts = ['{"event": "predict", "barc', '{"event": "predict"}', "GET /health 200"]
    lines = [
        {"line_id": n, "logged_at": at(0), "instance_id": 1, "line_text": text}
        for n, text in enumerate(texts)
    ]
    assert scans.stream_scan_log_ingest(
        spark, tables(log_lines=lines * 2), output=output
    ).isEmpty()
    quarantined = collect_by_key(
        spark.read.parquet(f"{output}/scan_log"), "kind", "line_text"
    )
    assert quarantined == {"broken_json": texts[0], "incomplete_scan": texts[1]}


def test_evicted_product_reenters_history_when_rescanned(spark, tables, output):
    input_dir = tables(scan_events=[scan(n, n, str(n)) for n in range(12)])
    scans.stream_scan_history(spark, input_dir, output=output)
    tables(scan_events=[scan(20, 20, "0"), scan(21, 9.5, "late"), scan(22, -1, "11")])
    (history,) = collect_rows(
        scans.stream_scan_history(spark, input_dir, output=output)
    )
    assert history["recent_barcodes"] == "0 11 10 late 9 8 7 6 5 4".split()


def test_late_events_are_not_dropped(spark, tables, output):
    input_dir = tables(scan_events=[scan(1, 0), scan(2, 600_000)])
    scans.stream_service_counters(spark, input_dir, output=output)
    tables(scan_events=[scan(3, 0), scan(1, 0), scan(2, 600_000)])
    counters = scans.stream_service_counters(spark, input_dir, output=output)
    assert collect_by_key(counters, "window_start", "requests") == {
        at(0): 2,
        at(600_000): 1,
    }


@contextmanager
def unreadable_except(table, part):
    """Temporarily corrupt every partition except `part`, so that reading any of them fails."""
    paths = [
        path
        for path in Path(table).glob("*/part=*/*.parquet")
        if path.parent.name != part
    ]
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path in paths:
        path.write_bytes(b"spoiled")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


@pytest.mark.slow
def test_new_batch_touches_only_its_bucket_after_forty_batches(spark, tables, output):
    def make_bucket_scan(bucket, n):
        return scan(n, n, str(n)) | {"session_id": bucket * scans.SESSIONS_PER_RUN}

    for n in range(40):
        input_dir = tables(
            scan_events=[make_bucket_scan(0 if n < 15 else n % 2 + 1, n)]
        )
    job_kwargs = {"output": output, "stream": StreamSettings(files_per_batch=1)}
    scans.stream_scan_history(spark, input_dir, **job_kwargs)
    table = Path(output) / "scan_histories"
    existing_partitions = set(table.glob("*/part=*"))
    with unreadable_except(table, "part=0"):
        scans.stream_scan_history(
            spark, tables(scan_events=[make_bucket_scan(0, 40)]), **job_kwargs
        )
    histories = scans.stream_scan_history(spark, input_dir, **job_kwargs)
    written_and_compacted = set(table.glob("*/part=*")) - existing_partitions
    assert [partition.name for partition in written_and_compacted] == ["part=0"] * 2
    latest = [
        row["recent_barcodes"][:2] for row in collect_rows(histories, "session_id")
    ]
    assert latest == [["40", "14"], ["38", "36"], ["39", "37"]]


def test_late_response_reads_only_its_date_partition(spark, tiny_dir, tables, output):
    def make_day_response(n, day):
        return make_response(n, "1", found({"additives_n": n}), minute=1440 * day)

    tables(raw_products=pq.read_table(f"{tiny_dir}/raw_products.parquet"))
    input_dir = tables(product_responses=[make_day_response(n, n) for n in range(3)])
    products.stream_daily_drift(spark, input_dir, output=output)
    tables(product_responses=[make_day_response(3, 0)])
    with unreadable_except(f"{output}/daily_value_counts", f"part={at(0).date()}"):
        drift_df = products.stream_daily_drift(spark, input_dir, output=output)
    daily_rows = collect_rows(
        drift_df.filter("column_name = 'additives_n'"), "fetch_date"
    )
    assert [row["live_rows"] for row in daily_rows] == [2, 1, 1]
