"""Table-driven tests for column expressions. All malformed strings here are synthetic."""

import sys

import pytest
from pyspark.sql.functions import col

from larder.functions import nutrition, predictions, scans, text
from larder.functions.numbers import parse_decimal
from larder.sources.tables import create_small_table
from larder.sources.workspace import init_workspace

NAN = float("nan")


def assert_function_outputs(spark, function, cases, input_type="string"):
    """Assert that ``function`` maps each input in ``cases`` to its expected output."""
    init_workspace(spark)
    cases = list(cases.items() if isinstance(cases, dict) else cases)
    df = create_small_table(
        spark, [[value] for value, _ in cases], f"given {input_type}"
    )
    results = [row[0] for row in df.select(function(col("given"))).collect()]
    assert results == [expected for _, expected in cases]


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    assert set(text.WHITESPACE) == spaces - separators


def test_brand_normalization(spark):
    cases = {
        "['Zeb &amp; Kin', 'Oth']": "zeb & kin",
        "['A','B']": "a",
        ' [["ÉPI\'S"]]\n': "épi's",
        "Zeb, Oth": "zeb, oth",
        "Old&nbsp; \tMill": "old mill",
        "['N/A']": "unknown",
        "&nbsp;": "unknown",
        "[]": "unknown",
        None: "unknown",
    }
    assert_function_outputs(spark, text.canonical_brand, cases)


def test_html_entities_are_decoded_once(spark):
    # The overlong numeric character references are synthetic.
    cases = {
        "&amp;amp;": "&amp;",
        " R&B &#39;n&#xE9;&#39; & co\xa0": "R&B 'né' & co",
        "&copy 2020 &NotEqualTilde;": "© 2020 ≂̸",
        "&#" + "9" * 5000 + ";": "�",
        "&#" + "0" * 5000 + "65;": "A",
        None: "",
    }
    assert_function_outputs(spark, text.display_text, cases)


def test_ingredient_text_is_normalized_at_any_length(spark):
    cases = {
        "Cr&egrave;me (12%), E330.": "cr me 12 e330",
        "穀粒": "",
        "Salt, " * 50_000 + "END": "salt " * 50_000 + "end",
    }
    assert_function_outputs(spark, text.plain_words, cases)


def test_tag_formatting(spark):
    cases = [
        (["en:wheat-flour", None, "fr:a:b", "plain"], "wheat flour a:b plain"),
        (["", "en:salt"], " salt"),
        (None, ""),
    ]
    assert_function_outputs(spark, text.tags_as_words, cases, "array<string>")
    list_cases = [(["A's", None, "B"], "['A's', 'B']"), ([], "[]"), (None, None)]
    assert_function_outputs(spark, text.printed_list, list_cases, "array<string>")


def test_parse_decimal_accepts_only_finite_decimals(spark):
    valid = {"\xa01.5\n": 1.5, "-2e-3": -0.002, "+.5": 0.5, "7.": 7.0}
    invalid = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        "<0.5",
        "1d",
        "0x10",
        "1_0",
        "１",
        "1 2",
        None,
    ]
    assert_function_outputs(spark, parse_decimal, {**valid, **dict.fromkeys(invalid)})


def test_barcode_validation_and_normalization(spark):
    invalid = ["12345", "1" * 15, "123456\n", "１２３４５６", "123456.0"]
    valid = {"000123": True, "1" * 14: True}
    assert_function_outputs(
        spark, scans.is_valid_barcode, {**valid, **dict.fromkeys(invalid, False)}
    )
    assert_function_outputs(
        spark,
        scans.without_float_suffix,
        {"12.0": "12", "1.0.0": "1.0", "1.0\n": "1.0\n"},
    )


@pytest.mark.parametrize(
    ("nutrient", "tags", "edges"),
    [
        ("sugars", "en:snacks", (5, 22.5)),
        ("fat", "en:plant-based-foods-and-beverages", (3, 17.5)),
        ("saturated_fat", None, (1.5, 5)),
        ("salt", "EN:BEVERAGES", (0.3, 1.5)),
        ("sugars", "en:sodas,en:beverages", (2.5, 11.25)),
        ("fat", "en:beverages", (1.5, 8.75)),
        ("saturated_fat", "en:beverages", (0.75, 2.5)),
        ("salt", "en:beverages-and-preparations", (0.15, 0.75)),
    ],
)
def test_traffic_light_bands_include_upper_bound(spark, nutrient, tags, edges):
    amounts = [edges[0], edges[0] + 0.001, edges[1], edges[1] + 0.001, None]
    schema = f"categories_tags string, {nutrient}_100g double"
    df = create_small_table(spark, [(tags, amount) for amount in amounts], schema)
    actual = [
        row[0] for row in df.select(nutrition.bands()[f"{nutrient}_band"]).collect()
    ]
    assert actual == ["low", "medium", "medium", "high", None]


def test_positive_bands_include_lower_bound(spark):
    amounts = [(6, 10), (3, 5), (2.9, 4.9), (None, None)]
    df = create_small_table(spark, amounts, "fiber_100g double, proteins_100g double")
    actual = df.select(
        *map(nutrition.bands().get, nutrition.POSITIVE_BAND_COLUMNS)
    ).collect()
    assert actual == [(band, band) for band in ("good", "moderate", "low", None)]


def test_headlines(spark):
    none_high = ("low", "medium", None, "low")
    all_null = (None,) * 4
    all_high = ("high",) * 4
    high_sugar = ("high", "low", "low", None)
    high_fat = ("low", "high", "high", "low")
    sparse_prefix = "Not enough information to classify processing"
    cases = {
        (1, False, *none_high): "Minimally processed and nutritionally solid",
        (2, None, *high_fat): "Minimally processed, but high in fat and saturated fat",
        (3, False, *none_high): "Processed, but nutritionally decent",
        (3, False, *high_sugar): "Processed and high in sugar",
        (
            4,
            False,
            *all_high,
        ): "Ultra-processed and high in sugar, fat, saturated fat and salt",
        (4, False, *all_null): "Ultra-processed — nutrition data unavailable",
        (1, True, *high_sugar): f"{sparse_prefix} — high in sugar",
        (1, True, *none_high): f"{sparse_prefix} — nutritionally decent",
        (4, True, *all_null): f"{sparse_prefix} — nutrition data unavailable",
    }
    band_schema = ", ".join(
        f"{band} string" for band in nutrition.TRAFFIC_LIGHT_BAND_COLUMNS
    )
    df = create_small_table(spark, cases, f"nova int, sparse boolean, {band_schema}")
    actual = df.select(nutrition.headline(col("nova"), col("sparse"))).collect()
    assert [row[0] for row in actual] == list(cases.values())


def test_probability_validation_reports_first_failed_check(spark):
    cases = [
        (None, "missing"),
        ([NAN, 1.0], "wrong_length"),
        ([None, 2.0, 0.0, 0.0], "not_a_number"),
        ([NAN, 1.0, 0.0, 0.0], "not_a_number"),
        ([1.5, -0.5, 0.0, 0.0], "out_of_range"),
        ([0.5, 0.4, 0.0, 0.0], "bad_sum"),
        ([0.5, 0.5, 0.0, 0.0005], None),
    ]
    assert_function_outputs(spark, predictions.vector_fault, cases, "array<double>")
    with pytest.raises(Exception, match="scoring guard: wrong_length"):
        assert_function_outputs(
            spark, predictions.guarded, [([1.0], None)], "array<double>"
        )


def test_ties_resolve_to_lowest_class(spark):
    assert_function_outputs(
        spark, predictions.likeliest_class, [([0.1, 0.4, 0.4, 0.1], 2)], "array<double>"
    )


def test_feature_labels(spark):
    cases = {
        "num__fiber_100g_was_missing": "Fibre not reported",
        "brand_freq__brands_freq": "How common this brand is (our data)",
        "text__truncatedsvd12": "Ingredient wording pattern #12",
        "num__trans_fat_100g": "Trans fat",
    }
    assert_function_outputs(spark, predictions.feature_label, cases)
