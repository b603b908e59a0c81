"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.sources.tables import SCHEMAS


def at(minutes: float) -> datetime:
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(minutes=minutes)


def found(product: object) -> str:
    """Return the JSON response body of a successful lookup of ``product``."""
    return json.dumps({"status": 1, "product": product})


def make_response(
    response_id: int,
    barcode: str,
    body: str | None,
    minute: float = 0,
    http_status: int | None = 200,
) -> dict:
    return {
        "response_id": response_id,
        "barcode": barcode,
        "fetched_at": at(minute),
        "http_status": http_status,
        "body": body,
    }


def collect_rows(df: DataFrame, *order_by: str) -> list[dict]:
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: [_sort_key(row[name]) for name in order_by])


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each unique key to its column value, or to a tuple if several columns are given."""
    rows = collect_rows(df)
    assert len({row[key] for row in rows}) == len(rows)
    if len(columns) == 1:
        return {row[key]: row[columns[0]] for row in rows}
    return {row[key]: tuple(row[name] for name in columns) for row in rows}


def add_file(data_dir: str | Path, table: str, rows: Sequence[dict] | pa.Table) -> None:
    """Add a Parquet file to an input table. Columns omitted from a row are null."""
    folder = Path(data_dir) / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        )
    pq.write_table(rows, folder / f"part-{len(list(folder.iterdir())):04d}.parquet")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return connection.sql(sql).arrow().read_all()


def get_logged_reports(caplog, report_name: str) -> list[dict]:
    entries = (
        json.loads(record.message)
        for record in caplog.records
        if record.name == "larder"
    )
    return [entry for entry in entries if entry.pop("report") == report_name]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def macro_f1(pairs: Iterable[tuple[int, int]]) -> float:
    """Compute macro-F1 from (label, prediction) pairs."""
    pairs = list(pairs)
    class_counts = Counter(nova for pair in pairs for nova in pair)
    true_positives = Counter(
        label for label, prediction in pairs if label == prediction
    )
    return sum(
        2 * true_positives[nova] / count for nova, count in class_counts.items()
    ) / len(class_counts)


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal columns and rows, ignoring row order and comparing floats within ``tolerance``."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(actual.schema, key=lambda field: "double" in str(field.type))

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [_sort_key(row[f.name]) for f in sort_fields],
        )

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        mismatched = [
            name
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        ]
        assert not mismatched, f"{mismatched} differ:\n{actual_row}\n{expected_row}"


def _sort_key(value) -> tuple:
    if isinstance(value, list):
        return 1, [_sort_key(item) for item in value]
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b, strict=True)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return type(a) is type(b) and a == b
