"""Test parsing of search pages, API responses, CSV and logs. All malformed inputs are synthetic."""

import csv
import io
import json
import random
from pathlib import Path

import pytest

from larder.columns import RAW_COLUMNS
from larder.plans import catalog, cleaning, ingest
from larder.sources.csv_files import MISSING_TOKENS
from larder.sources.service_logs import parse_lines
from larder.sources.store import StoredTable
from larder.sources.tables import read_table, create_small_table
from tests.helpers import (
    at,
    found,
    get_logged_reports,
    make_response,
    collect_rows,
    collect_by_key,
)


def page(page_id, body, nova_class=1):
    text = json.dumps({"hits": body}) if isinstance(body, list) else body
    return {
        "page_id": page_id,
        "nova_class": nova_class,
        "fetched_at": at(0),
        "body": text,
    }


def record(**values):
    buffer = io.StringIO()
    fields = {"nova_group": "1", **values}
    csv.writer(buffer).writerow([fields.get(name, "") for name in RAW_COLUMNS])
    return buffer.getvalue().removesuffix("\r\n")


def test_read_table_supports_json_and_csv(spark, tmp_path):
    document = {
        "code": "007",
        "ingredients_tags": ["en:sea-salt"],
        "nutriments": {"salt_100g": 2},
    }
    (tmp_path / "product_docs.json").write_text(json.dumps(document))
    features_df = cleaning.live_feature_rows(spark, str(tmp_path))
    (row,) = collect_rows(features_df)
    assert (row["code"], row["ingredients_pseudo_text"], row["salt_100g"]) == (
        "007",
        "sea salt",
        2,
    )

    with pytest.raises(FileNotFoundError, match="barcode_requests.csv"):
        read_table(spark, str(tmp_path), "barcode_requests")
    (tmp_path / "barcode_requests.csv").write_text(
        "request_id,list_id,barcode\n1,2, 007\n"
    )
    assert read_table(spark, str(tmp_path), "barcode_requests").collect() == [
        (1, 2, " 007")
    ]


def test_malformed_values_do_not_affect_other_fields_or_hits(spark, tables, output):
    malformed_hit = {
        "code": "007",
        "brands": ["A", None, "B"],
        "categories_tags": 5,
        "ingredients_tags": ["en:sea-salt", None],
        "additives_n": True,
        "ingredients_n": " 3 ",
        "nutriments": {
            "energy-kcal_100g": "1e2",
            "energy_100g": 418,
            "fat_100g": [1],
            "salt_100g": 2,
        },
    }
    hits = [
        7,
        malformed_hit,
        {"code": "1", "nutriscore_grade": None},
        None,
        {"nutriments": []},
    ]
    input_dir = tables(
        search_pages=[
            page(1, hits, nova_class=3),
            page(2, '{"hits": [{"code": "2"}, {"co'),
            page(3, '{"hits": [{"code": "3"}]} trailing'),
            page(4, '{"hits": {"code": "4"}}'),
            page(5, None),
        ]
    )
    first, second = collect_rows(
        ingest.flatten_search_hits(spark, input_dir, output=output), "hit_no"
    )
    assert {name: value for name, value in first.items() if value is not None} == {
        "page_id": 1,
        "hit_no": 2,
        "code": "007",
        "brands": "['A', 'B']",
        "categories_tags": "",
        "ingredients_pseudo_text": "sea salt",
        "ingredients_n": 3.0,
        "nova_group": 3,
        "energy_100g": 100.0,
        "salt_100g": 2.0,
    }
    assert (second["hit_no"], second["code"], second["brands"]) == (5, None, None)
    rejected = collect_rows(
        StoredTable(spark, f"{output}/rejected_hits").read(), "page_id", "hit_no"
    )
    assert [row["reject_reason"] for row in rejected] == [
        *("not_an_object", "grade_field", "not_an_object"),
        *("unreadable_page", "unreadable_page", "no_hits", "unreadable_page"),
    ]


def test_pull_training_set_writes_first_hits_per_class_to_csv(
    spark, tables, output, caplog
):
    name = ' "Quoted", padded\nand broken \\ '
    input_dir = tables(
        search_pages=[
            page(9, [{"code": "late"}]),
            page(5, [{"code": "b"}, {"code": "c"}]),
            page(1, [{"nutrition_grades": "a"}, {"code": "007", "product_name": name}]),
            page(2, "<html>"),
            page(3, [{"code": "only"}], nova_class=4),
        ]
    )
    ingest.pull_training_set(spark, input_dir, output=output)
    training_df = ingest.pull_training_set(
        spark, input_dir, output=output, target_per_class=2
    )
    assert collect_by_key(training_df, "code", "class_rank") == {
        "007": 1,
        "b": 2,
        "only": 1,
    }
    expected_counts = {
        "rows": 3,
        "class_1": 2,
        "class_2": 0,
        "class_3": 0,
        "class_4": 1,
    }
    assert get_logged_reports(caplog, "raw_training_set")[-1] == expected_counts

    written = {}
    latest_version = StoredTable(spark, f"{output}/raw_training_set").versions.latest()
    for part_file in Path(latest_version.folder).glob("*.csv"):
        reader = csv.DictReader(io.StringIO(part_file.read_text()))
        assert tuple(reader.fieldnames) == RAW_COLUMNS
        written |= {row["code"]: row["product_name"] for row in reader}
    assert written == {"007": name, "b": "", "only": ""}


def test_discover_barcodes_selects_string_codes_and_raises_if_none(spark, tables):
    input_dir = tables(search_pages=[page(1, [{"code": 5}, {"code": ""}, 3, {}])])
    with pytest.raises(ValueError, match="no barcode"):
        ingest.discover_barcodes(spark, input_dir)
    tables(
        search_pages=[
            page(3, [{"code": "z"}]),
            page(2, [None, {"code": " a"}, {"code": " a"}]),
        ]
    )
    barcodes_df = ingest.discover_barcodes(spark, input_dir, n=2)
    assert collect_by_key(barcodes_df, "pick_no", "barcode", "hit_no") == {
        1: (" a", 2),
        2: (" a", 3),
    }


def test_csv_round_trip_preserves_text(spark, tables):
    rng = random.Random(1)
    symbols = ['"', ",", "\n", "\r\n", "\r", " ", "\t", "\\", "#", "é", "a", "0", "'"]
    texts = ["".join(rng.choices(symbols, k=rng.randint(0, 6))) for _ in range(3000)]
    texts += [*MISSING_TOKENS, " NA", "x" * 100_000]
    records = [
        {
            "record_id": n,
            "record_text": record(code=text, brands=text[::-1], sodium_100g="1"),
        }
        for n, text in enumerate(texts)
    ]
    loaded_df = ingest.load_training_csv(spark, tables(csv_records=records))
    assert collect_by_key(loaded_df, "record_id", "code", "brands", "sodium_100g") == {
        n: (
            *(
                None if value in MISSING_TOKENS else value
                for value in (text, text[::-1])
            ),
            1.0,
        )
        for n, text in enumerate(texts)
    }


REJECTED_RECORDS = {
    record() + ",extra": "field_count",
    "too,few": "field_count",
    record(nova_group="1.0", fat_100g="junk"): "bad_label",
    record(nova_group="NA"): "bad_label",
    record(fat_100g=" "): "bad_number",
    record(additives_n="inf"): "bad_number",
}


def test_invalid_csv_records_are_quarantined(spark, tables, output):
    lines = [",".join(RAW_COLUMNS), record(fat_100g=" 1e1 "), *REJECTED_RECORDS]
    input_dir = tables(
        csv_records=[{"record_id": n, "record_text": x} for n, x in enumerate(lines)]
    )
    loaded_rows = collect_rows(
        ingest.load_training_csv(spark, input_dir, output=output), "record_id"
    )
    assert [row["fat_100g"] for row in loaded_rows] == [
        10.0,
        *[None] * len(REJECTED_RECORDS),
    ]
    quarantine_df = StoredTable(spark, f"{output}/rejected_records").read()
    assert (
        collect_by_key(quarantine_df, "record_text", "reject_reason")
        == REJECTED_RECORDS
    )
    assert StoredTable(spark, f"{output}/loaded_products").read().count() == 1


def test_csv_files_load_in_order_and_can_be_cleaned(spark, tmp_path, output):
    valid_records = [
        record(code="007", product_name="two\nlines"),
        record(code="007", nova_group="2"),
    ]
    csv_path = tmp_path / "pull.csv"
    csv_path.write_text(
        "\n".join([",".join(RAW_COLUMNS), *valid_records, *REJECTED_RECORDS])
    )
    loaded_rows = collect_rows(
        ingest.load_training_files(spark, str(csv_path), output), "row_id"
    )
    assert [row["reject_reason"] for row in loaded_rows] == [
        None,
        None,
        *REJECTED_RECORDS.values(),
    ]
    clean_df = cleaning.clean_table(spark, f"{output}/loaded_products", output)
    assert collect_by_key(clean_df, "code", "product_name", "nova_group") == {
        "007": ("two\nlines", 1)
    }


def test_lookup_outcomes_distinguish_outages_from_missing_products(spark, tables):
    cases = {
        (None, found({})): "timeout",
        (404, found({})): "http_404",
        (429, '{"status": 0}'): "http_error",
        (200, None): "bad_body",
        (200, found({"code": "1"})[:-1]): "bad_body",
        (200, found({}) + "]"): "bad_body",
        (200, found({}) + "," + found({})): "bad_body",
        (200, f"[{found({})}]"): "bad_body",
        (200, "{'status': 0}"): "bad_body",
        (200, ' {"status": 0.0}\n'): "status_0",
        (200, '{"status": "1", "product": {}}'): "bad_shape",
        (200, '{"status": true, "product": {}}'): "bad_shape",
        (200, found([])): "bad_shape",
        (200, found("{}")): "bad_shape",
        (200, found({})): "ok",
        (200, '{"status": 1, "product": {"code": [1], "code": {"a": 1}}}'): "ok",
    }
    responses = [
        make_response(n, "1", body, http_status=status)
        for n, (status, body) in enumerate(cases)
    ]
    outcomes_df = catalog.lookup_outcomes(
        spark, tables(product_responses=responses * 2)
    )
    assert collect_by_key(outcomes_df, "response_id", "reason") == dict(
        enumerate(cases.values())
    )


def test_unavailable_responses_are_quarantined(spark, tables, output):
    product = {
        "brands": " A , B",
        "ingredients_tags": [None],
        "ingredients_text": "Oats.",
    }
    responses = [
        make_response(1, "1", found(product)),
        make_response(2, "2", "busy", http_status=503),
    ]
    input_dir = tables(product_responses=responses)
    parsed_df = catalog.parse_product_responses(spark, input_dir, output=output)
    columns = "product_name", "brands", "ingredients_pseudo_text", "data_sparse"
    assert collect_by_key(parsed_df, "code", *columns) == {
        "1": ("", "A", "Oats.", False)
    }
    quarantine_df = StoredTable(spark, f"{output}/unavailable_responses").read()
    assert collect_by_key(quarantine_df, "response_id", "reason", "body") == {
        2: ("http_error", "busy")
    }


def test_strip_leaking_fields_preserves_other_fields(spark, tables):
    safe_fields = {
        "Nova_group": 1,
        "é": None,
        "deep": {"nova_group": [1.5, "a\n"]},
        "big": 10**30,
    }
    nutriments = {"salt_100g": 1e-7, "fat_100g": None}
    leaky_product = {
        **safe_fields,
        "nutriscore": None,
        "nutriments": {**nutriments, "nova-group_100g": 4},
    }
    responses = [
        make_response(1, "1", found(leaky_product)),
        make_response(2, "2", found({"nutriments": []})),
    ]
    stripped_df = catalog.strip_leaking_fields(
        spark, tables(product_responses=responses)
    )
    first, second = collect_rows(stripped_df, "response_id")
    assert first["removed_fields"] == ["nutriments.nova-group_100g", "nutriscore"]
    assert first["kept_fields"] == ["Nova_group", "big", "deep", "nutriments", "é"]
    assert json.loads(first["product_json"]) == {
        **safe_fields,
        "nutriments": nutriments,
    }
    assert (second["removed_fields"], second["product_json"]) == (
        [],
        '{"nutriments":[]}',
    )


def test_strip_leaking_fields_handles_double_overflow(spark, tables):
    body = '{"status": 1, "product": {"a": 1e999, "nutriments": {"b": -1e999, "nova-group": 1}}}'
    input_dir = tables(product_responses=[make_response(1, "1", body)])
    stripped_df = catalog.strip_leaking_fields(spark, input_dir)
    (row,) = collect_rows(stripped_df)
    assert json.loads(row["product_json"])["nutriments"].keys() == {"b"}


def test_stripped_payloads_match_originals_without_removed_keys(spark, data_dir):
    responses_df = read_table(spark, data_dir, "product_responses").select(
        "response_id", "body"
    )
    bodies = dict(responses_df.collect())
    for row in collect_rows(catalog.strip_leaking_fields(spark, data_dir)):
        product = json.loads(bodies[row["response_id"]])["product"]
        for path in row["removed_fields"]:
            parent, _, key = path.rpartition(".")
            del (product[parent] if parent else product)[key]
        assert json.loads(row["product_json"]) == product
        assert row["kept_fields"] == sorted(product)
        assert not any(
            word in row["product_json"] for word in ('"nova', '"nutriscore', "_grade")
        )


def test_catalog_upsert_handles_out_of_order_responses(spark, tables, output):
    def make_product_response(response_id, barcode, name, minute):
        return make_response(
            response_id, barcode, found({"product_name": name}), minute
        )

    input_dir = tables(
        product_docs=[
            {"code": code, "product_name": "old", "nova_group": 4} for code in "ab"
        ],
        product_responses=[
            make_product_response(2, "a", "newest", 9),
            make_product_response(3, "c", "first", 1),
        ],
    )
    catalog.upsert_product_catalog(spark, input_dir, output=output)
    not_found = make_response(7, "b", None, 20, http_status=404)
    tables(
        product_responses=[
            make_product_response(5, "a", "late", 1),
            make_product_response(6, "c", "tie winner", 1),
            not_found,
        ]
    )
    merged_df = catalog.upsert_product_catalog(spark, input_dir, output=output)
    assert collect_by_key(merged_df, "code", "product_name", "origin") == {
        "a": ("newest", "updated"),
        "b": ("old", "snapshot"),
        "c": ("tie winner", "inserted"),
    }


def test_log_parsing_enforces_field_types(spark):
    def make_log_line(**overrides):
        defaults = {
            "event": "predict",
            "barcode": "007",
            "latency_ms": 5,
            "status": 200,
        }
        return json.dumps({**defaults, **overrides})

    cases = {
        make_log_line(predicted_nova=4.0, data_sparse=True, extra=[1]): (
            "scan",
            200,
            4,
            True,
        ),
        make_log_line(predicted_nova="4", data_sparse=1): ("scan", 200, None, None),
        make_log_line(predicted_nova=2.5, status=404.0): ("scan", 404, None, None),
        make_log_line(barcode=7): ("incomplete_scan", None, None, None),
        make_log_line(status=200.5): ("incomplete_scan", None, None, None),
        make_log_line(latency_ms="5"): ("incomplete_scan", None, None, None),
        make_log_line()[:-1]: ("broken_json", None, None, None),
        make_log_line(event="health"): ("other", None, None, None),
        "model loaded in 2.3s": ("start", None, None, None),
        None: ("other", None, None, None),
    }
    parsed_df = parse_lines(
        create_small_table(spark, [[text] for text in cases], "line_text string")
    )
    fields = "kind", "status", "predicted_nova", "data_sparse"
    assert collect_by_key(parsed_df, "line_text", *fields) == cases
