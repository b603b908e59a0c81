import pytest
from pyspark.sql.functions import lit

from larder.columns import COUNT_COLUMNS, FLAG_COLUMNS, MODEL_INPUTS
from larder.operators.cleaning import clean_serving_rows, ensure_input_columns
from larder.operators.leakage import LeakageError
from larder.plans import cleaning, nutrition, quality
from larder.sources.store import StoredTable
from larder.sources.tables import read_table, create_small_table
from tests.helpers import (
    physical_plan,
    get_logged_reports,
    collect_rows,
    collect_by_key,
)

NAN = float("nan")


def raw_rows(*products):
    return [
        {"row_id": n, "code": str(n), "nova_group": 1, **p}
        for n, p in enumerate(products)
    ]


def to_per_100g_columns(**amounts):
    return {f"{name}_100g": amount for name, amount in amounts.items()}


def test_value_rules_apply_in_order(spark, tables):
    macros = {"carbohydrates": 10.0, "proteins": 15.0, "fat": 0.0}
    cases = [
        (
            to_per_100g_columns(fat=-1.0, salt=1630.0, sugars=NAN),
            to_per_100g_columns(fat=None, salt=100.0, sugars=None),
        ),
        (to_per_100g_columns(energy=901.0), to_per_100g_columns(energy=None)),
        (to_per_100g_columns(energy=-5.0), to_per_100g_columns(energy=-5.0)),
        (
            to_per_100g_columns(fat=120.0, saturated_fat=130.0),
            to_per_100g_columns(fat=100.0, saturated_fat=100.0),
        ),
        (
            to_per_100g_columns(fat=5.0, saturated_fat=130.0),
            to_per_100g_columns(saturated_fat=None),
        ),
        (
            to_per_100g_columns(fat=-5.0, saturated_fat=3.0),
            to_per_100g_columns(saturated_fat=3.0),
        ),
        (to_per_100g_columns(energy=0.0, **macros), to_per_100g_columns(energy=None)),
        (to_per_100g_columns(energy=30.0, **macros), to_per_100g_columns(energy=30.0)),
        (to_per_100g_columns(energy=301.0, **macros), to_per_100g_columns(energy=None)),
        (
            to_per_100g_columns(energy=301.0, fiber=1.0, **macros),
            to_per_100g_columns(energy=301.0),
        ),
        (
            to_per_100g_columns(energy=50.0, carbohydrates=0.0, proteins=0.0, fat=0.0),
            to_per_100g_columns(energy=50.0),
        ),
    ]
    input_dir = tables(raw_products=raw_rows(*(product for product, _ in cases)))
    cleaned_rows = collect_rows(
        cleaning.clean_training_table(spark, input_dir), "row_id"
    )
    for row, (_, expected) in zip(cleaned_rows, cases, strict=True):
        assert {name: row[name] for name in expected} == expected


def test_flags_and_counts_are_derived_from_raw_values(spark, tables):
    products = raw_rows(
        {"ingredients_pseudo_text": "!!!", "fiber_100g": -1.0, "ingredients_n": 2.0},
        {"ingredients_pseudo_text": "\xa0\n", "sodium_100g": NAN},
    )
    cleaned_df = cleaning.clean_training_table(spark, tables(raw_products=products))
    assert collect_by_key(cleaned_df, "row_id", *FLAG_COLUMNS) == {
        0: (0, 1, 0, 0),
        1: (1, 1, 1, 1),
    }
    assert collect_by_key(cleaned_df, "row_id", *COUNT_COLUMNS) == {
        0: (0.0, 2.0, 0.0),
        1: (None, None, None),
    }


def test_deduplication_keeps_first_row_per_exact_code(spark, tables, output, caplog):
    codes = ["012", "12", None, "", "012", None, "12 "]
    input_dir = tables(raw_products=raw_rows(*({"code": code} for code in codes))[::-1])
    cleaning.clean_training_table(spark, input_dir, output=output)
    stored_df = StoredTable(spark, f"{output}/clean_products").read()
    assert collect_by_key(stored_df, "code", "row_id") == {
        "012": 0,
        "12": 1,
        None: 2,
        "": 3,
        "12 ": 6,
    }
    (metrics,) = get_logged_reports(caplog, "clean_products")
    assert (metrics["dropped_rows"], metrics["class_1"], metrics["null_cells"]) == (
        2,
        5,
        60,
    )
    duplicates_df = quality.duplicate_barcodes(spark, input_dir)
    assert collect_by_key(duplicates_df, "code", "dropped_rows") == {"012": 1, None: 1}


@pytest.mark.parametrize(
    "column", ["nutrition_grades", "nutrition_grade_fr", "nutriscore_score"]
)
def test_cleaning_raises_leakage_error_on_grade_column(spark, tiny_dir, output, column):
    raw_df = read_table(spark, tiny_dir, "raw_products").withColumn(column, lit("a"))
    raw_df.write.parquet(f"{output}/graded")
    with pytest.raises(LeakageError, match=column):
        cleaning.clean_table(spark, f"{output}/graded", output)


def test_fingerprint_ignores_differences_removed_by_cleaning(spark, tables):
    def compute_fingerprint(dir_name, *products):
        data_dir = tables(dir_name, raw_products=raw_rows(*products))
        return cleaning.clean_table_fingerprint(spark, data_dir).first()

    baseline = compute_fingerprint("plain", {"brands": "a"})
    assert compute_fingerprint("dirty", {"brands": "['A']"}, {"code": "0"}) == baseline
    assert compute_fingerprint("other", {"brands": "b"}) != baseline


def test_serving_raises_leakage_error_on_nested_label_field(spark):
    df = create_small_table(
        spark, [], "code string, extra array<struct<`nova-group_100g` int>>"
    )
    with pytest.raises(LeakageError, match="extra.nova-group_100g"):
        clean_serving_rows(df)


def test_missing_inputs_are_null_and_existing_flags_are_preserved(spark):
    input_df = create_small_table(
        spark, [(2.0, 1)], "fiber_100g double, fiber_100g_was_missing int"
    )
    (row,) = collect_rows(ensure_input_columns(input_df))
    assert set(row) == set(MODEL_INPUTS)
    assert [row[flag] for flag in FLAG_COLUMNS] == [1, 1, 1, 0]


def test_only_records_without_text_tags_and_counts_are_sparse(spark, tables):
    documents = [
        {
            "code": "stub",
            "ingredients_tags": [None],
            "ingredients_text": " ",
            "additives_n": 0,
        },
        {"code": "tagged", "categories_tags": ["en:sodas"]},
        {"code": "printed", "ingredients_tags": [], "ingredients_text": "Water"},
        {"code": "counted", "additives_n": 0, "ingredients_n": 1},
        {"code": "joules", "nutriments": {"energy_100g": 400.0}},
    ]
    live_df = cleaning.live_feature_rows(spark, tables(product_docs=documents))
    assert collect_by_key(
        live_df, "code", "data_sparse", "ingredients_pseudo_text", "energy_100g"
    ) == {
        "stub": (True, "", None),
        "tagged": (False, "", None),
        "printed": (False, "water", None),
        "counted": (False, "", None),
        "joules": (True, "", None),
    }


def test_unused_text_columns_and_udfs_are_pruned(spark, tiny_dir):
    plan = physical_plan(nutrition.nutrient_bands(spark, tiny_dir))
    assert "ingredients" not in plan and "Python" not in plan
