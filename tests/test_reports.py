"""Test the reports against hand-computed results on small tables."""

import json
import math

import pytest
from pytest import approx

from larder.plans import (
    catalog,
    drift,
    evaluation,
    features,
    monitoring,
    nutrition,
    quality,
)
from tests.helpers import at, found, make_response, collect_rows


def products(*rows):
    return [
        {"row_id": n, "code": str(n), "nova_group": 1} | row
        for n, row in enumerate(rows)
    ]


def collect_tuples(df, *order_by):
    return [tuple(row.values()) for row in collect_rows(df, *order_by)]


def run(run_id, **fields):
    return {"run_id": run_id, "experiment_id": 1, "started_at": at(run_id)} | fields


def scan(event_id, barcode, predicted_nova=1, minute=0, status=200):
    fields = {
        "scanned_at": at(minute),
        "status": status,
        "predicted_nova": predicted_nova,
    }
    return {"event_id": event_id, "barcode": barcode, **fields}


def test_process_metrics_reset_on_restart(spark, tables):
    def make_log_line(latency, status, nova):
        fields = {"latency_ms": latency, "status": status, "predicted_nova": nova}
        return json.dumps(
            {"event": "predict", "barcode": "1", **fields, "data_sparse": nova == 4}
        )

    startup_line = "model loaded in 2.3s"
    texts = [
        make_log_line(5, 200, 1),
        startup_line,
        make_log_line(10, 200, 4),
        make_log_line(30, 404, None),
        startup_line,
    ]
    lines = [
        {"line_id": n, "logged_at": at(n), "instance_id": 7, "line_text": text}
        for n, text in enumerate(texts)
    ]
    report_df = monitoring.metrics_per_process(
        spark, tables(log_lines=lines + lines[1:3])
    )
    assert collect_tuples(report_df, "process_no") == [
        (7, 0, at(0), at(0), 1, 0, 5.0, 1, 0, 0, 0, 0),
        (7, 1, at(1), at(3), 2, 1, 20.0, 0, 0, 0, 1, 1),
        (7, 2, at(4), at(4), 0, 0, 0.0, 0, 0, 0, 0, 0),
    ]


def test_label_agreement_only_scores_products_with_community_label(spark, tables):
    documents = [
        {"code": "a", "nova_group": 1},
        {"code": "b", "nova_group": 2},
        {"code": "c"},
    ]
    events = [
        scan(1, "a"),
        scan(1, "a"),
        scan(2, "a"),
        scan(3, "b"),
        scan(4, "c", minute=1440),
    ]
    input_dir = tables(
        product_docs=documents, scan_events=[*events, scan(5, "a", None, status=503)]
    )
    assert collect_tuples(
        monitoring.served_label_agreement(spark, input_dir), "scan_date"
    ) == [
        (at(0).date(), False, 3, 3, 2, approx(2 / 3), approx((4 / 5 + 0) / 2)),
        (at(1440).date(), False, 1, 0, 0, None, None),
    ]


def test_drift_is_weighted_by_scan_count(spark, tables):
    input_dir = tables(
        raw_products=products({"additives_n": 1.0}, {"additives_n": 5.0}),
        product_docs=[
            {"code": code, "additives_n": n} for code, n in zip("abc", (1, 5, None))
        ],
        scan_events=[scan(n, code) for n, code in enumerate("aaabcx")] + [scan(0, "a")],
    )
    report_df = drift.scan_weighted_drift(spark, input_dir).filter(
        "column_name = 'additives_n'"
    )
    assert collect_tuples(report_df) == [
        ("additives_n", 4, approx(3 / 4 - 1 / 2), approx(1 / 5), True)
    ]


def test_prediction_flips_are_counted_in_both_directions(spark, tables):
    correct = [0.7, 0.1, 0.1, 0.1]
    wrong = [0.1, 0.7, 0.1, 0.1]
    confident_wrong = [0.1, 0.9, 0.0, 0.0]
    pairs = [
        (correct, correct),
        (correct, wrong),
        (correct, confident_wrong),
        (wrong, correct),
        (correct, None),
    ]
    rows = [
        {
            "run_id": 1,
            "nova_group": 1,
            "probabilities": full,
            "stub_probabilities": stub,
        }
        for full, stub in pairs
    ]
    report_df = evaluation.stub_flip_analysis(spark, tables(run_predictions=rows))
    assert collect_tuples(report_df) == [(1, 1, 4, 3, 2, 2, 1, 1, 0.5)]


def test_confidence_tier_thresholds_are_inclusive(spark, tables):
    vectors = [[0.2, 0.8, 0, 0], [0.6, 0.4, 0, 0], [0, 0, 0.5, 0.5], [0.5, 0.5, 0.5, 0]]
    rows = [
        {"prediction_id": n, "probabilities": vector}
        for n, vector in enumerate(vectors)
    ]
    rows[3]["stub_probabilities"] = [0, 0, 0, 1]
    report_df = evaluation.confidence_tiers(spark, tables(run_predictions=rows))
    assert collect_tuples(report_df, "prediction_id") == [
        (0, "full", 2, 0.8, approx(60), "Confident"),
        (1, "full", 1, 0.6, approx(20), "Fairly sure"),
        (2, "full", 3, 0.5, 0, "Borderline"),
        (3, "stub", 4, 1, 100, "Low information"),
    ]


def test_leakage_audit_counts_records_with_label_fields(spark, tables):
    hits = [{"nutriscore_grade": None}, {"nutriscore_grade": "a"}, {"code": "1"}]
    responses = [
        make_response(1, "1", found({"nova_group": 4})),
        make_response(2, "2", found({"code": "2"})),
    ]
    input_dir = tables(
        search_pages=[
            {"page_id": 1, "nova_class": 1, "body": json.dumps({"hits": hits})}
        ],
        product_responses=responses * 2,
        product_docs=[{"code": "1", "nutriscore_score": 0}, {"code": "2"}],
        raw_products=products({}),
    )
    assert collect_tuples(catalog.leakage_audit(spark, input_dir), "source_name") == [
        ("product_docs", "nutriscore_score", 1, 2),
        ("product_responses", "nova_group", 1, 2),
        ("search_pages", "nutriscore_grade", 2, 3),
    ]


def test_barcode_list_totals_assign_each_barcode_to_one_category(spark, tables):
    barcodes = ["000123", " 000123", "123000", "000123.0", "12", " ", None]
    input_dir = tables(
        barcode_requests=[{"list_id": 9, "barcode": barcode} for barcode in barcodes],
        product_docs=[{"code": "000123"}, {"code": "12"}],
    )
    assert collect_tuples(catalog.barcode_list_totals(spark, input_dir)) == [
        (9, 7, 2, 2, 1, 2, 3, 1)
    ]


def test_raw_quality_report_counts_each_issue_type(spark, tables):
    macros = {"fat_100g": 0.0, "carbohydrates_100g": 5.0, "proteins_100g": 0.0}
    raw = products(
        {"salt_100g": -1.0, "fiber_100g": -2.0, "ingredients_pseudo_text": "salt"},
        {
            "fat_100g": 101.0,
            "saturated_fat_100g": 102.0,
            "energy_100g": 901.0,
            "code": "0",
        },
        {"energy_100g": 0.0, "brands": "['A']", **macros},
        {"energy_100g": 61.0, "product_name": "A &amp; B", **macros},
        {
            "energy_100g": math.nan,
            "product_name": "A & B;",
            "ingredients_pseudo_text": " ",
        },
    )
    report_df = quality.raw_quality_report(spark, tables(raw_products=raw))
    assert collect_tuples(report_df) == [(5, 1, 2, 2, 1, 1, 1, 1, 2, 1, 1, 4, 1)]


def test_missing_values_are_counted_per_class_after_deduplication(spark, tables):
    raw = products(
        {},
        {"ingredients_pseudo_text": "oats", "fat_100g": 1.0},
        {"nova_group": 4, "additives_n": 2.0, "fat_100g": 1.0},
        {"nova_group": 2, "code": "0"},
    )
    assert collect_tuples(
        quality.class_missingness(spark, tables(raw_products=raw)), "nova_group"
    ) == [
        (1, 2, 2, approx(2 / 3), 1, 1, 1, 0, 1, 1),
        (2, 1, 0, 0, 0, 0, 0, 0, 0, 0),
        (3, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        (4, 1, 1, approx(1 / 3), 1, 0, 0, 1, 0, 0),
    ]


def test_sparse_record_counts_roll_up_across_brands(spark, tables):
    complete_fields = {
        "ingredients_text": "oats",
        "categories_tags": ["a"],
        "nutriments": {"fat_100g": 1.0},
    }
    documents = [
        {"code": "1", "brands": "Acme", **complete_fields},
        {"code": "2", "brands": "ACME, Other", "ingredients_text": "oats"},
        {"code": "3"},
    ]
    assert collect_tuples(
        quality.thin_record_shares(spark, tables(product_docs=documents)), "brands"
    ) == [
        (True, "", 3, 1, 2, 2, 1, 2, approx(2 / 3)),
        (False, "acme", 2, 0, 1, 1, 0, 1, 0.5),
        (False, "unknown", 1, 1, 1, 1, 1, 1, 1),
    ]


def test_product_is_counted_once_per_distinct_category_tag(spark, tables):
    raw = products(
        {"categories_tags": "a,b,a", "sugars_100g": 30.0, "salt_100g": 2.0},
        {"categories_tags": "a,", "sugars_100g": 1.0},
        {"nova_group": 3},
    )
    assert collect_tuples(
        nutrition.two_axis_summary(spark, tables(raw_products=raw)), "category_tag"
    ) == [
        ("a", 1, 2, 0, 1, 1, 1, 0, 0, 1),
        ("b", 1, 1, 0, 1, 0, 1, 0, 0, 1),
        ("unknown", 3, 1, 1, 0, 0, 0, 0, 0, 0),
    ]


def test_vocabulary_excludes_rare_common_and_stop_words(spark, tables):
    names = ["Oat and milk, oat food"] * 5 + ["rare food"] * 4 + ["food x"]
    raw = products(*({"product_name": name} for name in names))
    vocabulary_df = features.text_vocabulary(
        spark, tables(raw_products=raw, stop_words=[{"word": "and"}])
    )
    terms = [
        ("oat", 10),
        ("milk", 5),
        ("milk oat", 5),
        ("oat food", 5),
        ("oat milk", 5),
    ]
    assert collect_tuples(vocabulary_df, "term_rank") == [
        (term, rank, occurrences, 5, approx(math.log(11 / 6) + 1))
        for rank, (term, occurrences) in enumerate(terms, 1)
    ]
