"""Tests for reading user-supplied CSV files: per-file headers, unclosed quotes and varying sizes."""

import pytest

from larder.columns import RAW_COLUMNS
from larder.session import default_settings
from larder.sources.csv_files import read_barcode_list, read_training_csv
from tests.helpers import collect_rows


@pytest.fixture
def folder(tmp_path):
    def write_csv_files(**contents):
        for name, content in contents.items():
            (tmp_path / f"{name}.csv").write_bytes(content.encode())
        return str(tmp_path)

    return write_csv_files


def collect_file_barcodes(df):
    return [
        (row["file_name"], row["barcode"]) for row in collect_rows(df, "request_id")
    ]


def test_header_is_parsed_per_file(spark, folder):
    csv_dir = folder(
        a="barcode,note\n001,x\n", b='﻿"note","barcode"\r\n"y, ""z""","002"\r\nw\r\n'
    )
    expected = [("a.csv", "001"), ("b.csv", "002"), ("b.csv", None)]
    assert collect_file_barcodes(read_barcode_list(spark, csv_dir)) == expected


def test_missing_column_raises_or_falls_back_to_first_column(spark, folder):
    csv_dir = folder(
        a="note,barcode\nlonger than the other file,001\n", b="qty,note\n5,x\n"
    )
    with pytest.raises(
        ValueError, match=r"b\.csv has no column 'barcode', only \['qty', 'note'\]"
    ):
        read_barcode_list(spark, csv_dir)
    fallback_df = read_barcode_list(spark, csv_dir, or_first_column=True)
    assert collect_file_barcodes(fallback_df) == [("a.csv", "001"), ("b.csv", "5")]


def test_empty_file_raises_missing_header_error(spark, folder):
    with pytest.raises(ValueError, match="nor any header"):
        read_barcode_list(spark, folder(a=""))


def test_unclosed_quote_affects_only_its_own_row(spark, folder):
    # Synthetic malformed CSV.
    df = read_barcode_list(spark, folder(a='barcode,note\n1,a\n"2,b\n3,"c\n4,d\n5,e'))
    assert [barcode for _, barcode in collect_file_barcodes(df)] == [
        "1",
        '"2',
        "3",
        "4",
        "5",
    ]


def test_large_file_is_read_in_parallel_and_preserves_order(spark, folder):
    csv_dir = folder(a="barcode\n" + "".join(f"{n:013d}\n" for n in range(1, 20_001)))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        df = read_barcode_list(spark, csv_dir)
    assert len(df.inputFiles()) > 8
    actual = [
        (row["request_id"], int(row["barcode"]))
        for row in collect_rows(df, "request_id")
    ]
    assert actual == [(n, n) for n in range(1, 20_001)]


def test_training_row_ids_are_ordered_by_file_name_not_size(spark, folder):
    def build_csv(*codes):
        records = (
            dict.fromkeys(RAW_COLUMNS, "") | {"code": c, "nova_group": "1"}
            for c in codes
        )
        return "\n".join(
            [",".join(RAW_COLUMNS), *(",".join(row.values()) for row in records)]
        )

    df = read_training_csv(
        spark,
        folder(part0=build_csv("a"), part1=build_csv(*"bcd"), part2=build_csv(*"ef")),
    )
    assert [(r["row_id"], r["code"]) for r in collect_rows(df, "row_id")] == list(
        enumerate("abcdef")
    )
