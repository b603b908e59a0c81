import numpy as np
import pytest
from pyspark.sql.functions import lit

from larder.columns import FLAG_COLUMNS, PANEL_NUTRIENTS
from larder.features.frequencies import FrequencyEncoder
from larder.features.matrix import Featurizer
from larder.features.numeric import IMPUTED_FEATURES, NUMERIC_FEATURES, MedianImputer
from larder.features.ratios import with_row_features
from larder.features.text import TextComponents, with_terms
from larder.operators.cleaning import ensure_input_columns
from larder.plans import diagnostics, features
from larder.plans.common import load_clean_rows
from larder.sources.store import VersionedFolder
from larder.sources.tables import create_small_table
from larder.statements import load_statement
from tests.helpers import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    run_sql,
    collect_by_key,
)


def build_feature_inputs(spark, rows, schema):
    return with_row_features(
        ensure_input_columns(create_small_table(spark, rows, schema))
    )


@pytest.fixture(scope="module")
def clean(data_dir):
    """Return the cleaned table with row-level features, computed without Spark."""
    clean_sql = load_statement("clean_training_table")
    ratios_sql = load_statement("ratio_features")
    join_sql = f"FROM ({clean_sql}) NATURAL JOIN ({ratios_sql})"
    return run_sql(data_dir, join_sql).to_pandas().set_index("row_id").sort_index()


@pytest.fixture(scope="module")
def weights(data_dir, clean):
    """Return the dense TF-IDF matrix, computed without Spark."""
    tfidf_pdf = run_sql(data_dir, load_statement("tfidf_weights")).to_pandas()
    dense_pdf = tfidf_pdf.pivot(index="row_id", columns="term", values="weight")
    return dense_pdf.reindex(clean.index).fillna(0)


def test_ratios(spark):
    rows = [(1, 10, 2, 10, 5), (2, 20, 0, 0, None), (3, 5, None, None, 1)]
    nutrient_schema = "sugars_100g double, fiber_100g double, fat_100g double, saturated_fat_100g double"
    result_df = build_feature_inputs(spark, rows, f"id int, {nutrient_schema}")
    assert collect_by_key(
        result_df, "id", "sugar_fiber_ratio", "sat_fat_fat_ratio"
    ) == {
        1: (5.0, 0.5),
        2: (40.0, 0.0),
        3: (None, None),
    }
    assert collect_by_key(result_df, "id", "text_all", "category")[1] == ("", "unknown")


def test_imputer_uses_category_median_with_global_fallback(spark):
    training_rows = [
        ("a", 10),
        ("a", 12),
        ("a", None),
        ("b", 100),
        ("b", 200),
        ("c", None),
    ]
    schema = "categories_tags string, salt_100g double"
    imputer = MedianImputer.fit(build_feature_inputs(spark, training_rows, schema))
    live_df = build_feature_inputs(
        spark, [("a", None), ("b", 1), ("c", None), ("new", None)], schema
    )
    output_cols = "salt_100g", "fat_100g", "from_category", "from_overall"
    assert collect_by_key(imputer.transform(live_df), "category", *output_cols) == {
        "a": (11.0, None, 1, 0),
        "b": (1.0, None, 0, 0),
        "c": (56.0, None, 0, 1),
        "new": (56.0, None, 0, 1),
    }


def test_approx_medians_cover_same_groups_within_rank_error(spark, data_dir, clean):
    approx = features.category_medians_approx(spark, data_dir).toArrow()
    exact = run_sql(data_dir, load_statement("category_medians"))
    assert_same_rows(
        approx.drop_columns("median_value"), exact.drop_columns("median_value")
    )
    groups = dict(iter(clean.groupby("category")))
    for row in approx.to_pylist():
        values = (clean if row["is_overall"] else groups[row["category"]])[
            row["feature"]
        ].values
        tail_counts = (values < row["median_value"]).sum(), (
            values > row["median_value"]
        ).sum()
        assert max(tail_counts) <= 0.505 * row["observed"]


def test_unseen_values_and_tags_are_encoded_as_mean_frequency(spark):
    def create_df(*values):
        return create_small_table(spark, [[value] for value in values], "v string")

    brand_encoder = FrequencyEncoder.of_values(create_df("a", "a", "a", "b"), "v")
    encoded_df = brand_encoder.encode_values(create_df("a", "b", "new"), "v", "f")
    assert collect_by_key(encoded_df, "v", "f") == {"a": 0.75, "b": 0.25, "new": 0.5}

    tag_encoder = FrequencyEncoder.of_tags(
        create_df("snack,chip", "snack,snack", "milk", ","), "v"
    )
    encoded_df = tag_encoder.encode_tags(
        create_df("snack,,chip,new", "new", ","), "v", "f"
    )
    assert collect_by_key(encoded_df, "v", "tag_count", "known_tags", "f") == {
        "snack,,chip,new": (3, 2, 0.5),
        "new": (1, 0, pytest.approx(5 / 12)),
        ",": (0, 0, pytest.approx(5 / 12)),
    }


def test_bigrams_are_built_after_stop_word_removal(spark):
    df = create_small_table(spark, [["Crème of a RICE_2, cafés"]], "text_all string")
    terms = with_terms(df, ["of"]).first().terms
    assert terms == ["crème", "rice_2", "cafe", "crème rice_2", "rice_2 cafe"]


def test_tfidf_is_vectorized_and_bigrams_do_not_span_rows(spark):
    texts = ["rice of salt", "salt rice rice", "", "of", "rice", "salt"] * 5 + [
        "rice rare salt"
    ]
    df = create_small_table(
        spark, enumerate(texts), "row_id int, text_all string"
    ).coalesce(1)
    text_model = TextComponents.fit(df, ["of"])
    terms = [entry.term for entry in text_model.vocabulary.terms]
    idf = np.array([entry.idf for entry in text_model.vocabulary.terms])
    assert sorted(terms) == ["rice", "rice rice", "rice salt", "salt", "salt rice"]
    for row in text_model.transform(
        text_model.vocabulary.transform(with_terms(df, ["of"]))
    ).collect():
        counts = np.array([row.terms.count(term) for term in terms])
        weights = counts * idf / (np.linalg.norm(counts * idf) or 1)
        assert row.term_ids == np.flatnonzero(counts).tolist()
        assert row.term_counts == counts[counts > 0].tolist()
        assert row.term_weights == pytest.approx(weights[counts > 0].tolist())
        assert row.text_features == pytest.approx(weights @ text_model.directions)
    assert "lambdafunction" not in physical_plan(text_model.transform(df))


def test_text_components_match_dense_svd(spark, data_dir, weights):
    _, singular_values, components = np.linalg.svd(weights.values, full_matrices=False)
    variance_ratios = (weights.values @ components[:25].T).var(
        axis=0
    ) / weights.values.var(axis=0).sum()
    actual = collect_rows(features.text_components(spark, data_dir), "component")
    assert [row["singular_value"] for row in actual] == pytest.approx(
        singular_values[:25]
    )
    assert [row["cumulative_share"] for row in actual] == pytest.approx(
        variance_ratios.cumsum()
    )
    assert actual[0]["top_terms"] == list(
        weights.columns[np.argsort(-abs(components[0]))[:5]]
    )


def test_feature_matrix_matches_reference_computation(
    spark, data_dir, output, clean, weights
):
    feature_table = features.build_feature_matrix(
        spark, data_dir, output=output
    ).toArrow()
    matrix = feature_table.to_pandas().set_index("row_id").sort_index()

    numeric_pdf = clean[list(NUMERIC_FEATURES)].astype(float)
    imputed_cols = list(IMPUTED_FEATURES)
    category_medians = (
        numeric_pdf[imputed_cols].groupby(clean.category).transform("median")
    )
    numeric_pdf = numeric_pdf.fillna(category_medians).fillna(numeric_pdf.median())
    numeric_pdf["energy_100g"] = np.sqrt(
        numeric_pdf.energy_100g.where(numeric_pdf.energy_100g >= 0)
    )
    numeric_pdf["sugars_100g"] = np.log1p(numeric_pdf.sugars_100g)
    numeric_pdf = numeric_pdf.fillna(numeric_pdf.median())
    scaled_pdf = (numeric_pdf - numeric_pdf.mean()) / numeric_pdf.std(ddof=0)
    assert np.allclose(np.stack(matrix.numeric_features), scaled_pdf)
    brand_frequencies = clean.brands.value_counts(normalize=True)
    assert np.allclose(matrix.brand_freq, clean.brands.map(brand_frequencies))
    components = np.linalg.svd(weights.values, full_matrices=False).Vh[:25]
    assert np.allclose(
        abs(np.stack(matrix.text_features)), abs(weights.values @ components.T)
    )

    saved = VersionedFolder(spark, f"{output}/featurizer").latest()
    loaded = Featurizer.load(spark, saved.folder, saved.record)
    assert loaded.names == saved.record["feature_names"] and len(loaded.names) == 44
    recomputed_df = loaded.transform(load_clean_rows(spark, data_dir)).select(
        *feature_table.column_names
    )
    assert_same_rows(recomputed_df.toArrow(), feature_table, tolerance=0)

    minimal_df = create_small_table(spark, [(-5.0,)], "energy_100g double")
    assert (
        np.isfinite(
            loaded.transform(minimal_df).select(loaded.vector()).first()[0]
        ).sum()
        == 44
    )


def test_featurizer_skips_disabled_stages_and_drops_constant_features(spark, tiny_dir):
    df = (
        load_clean_rows(spark, tiny_dir)
        .drop(*FLAG_COLUMNS)
        .withColumn("salt_100g", lit(0.1))
    )
    featurizer = Featurizer.fit(df, include_text=False, include_frequencies=False)
    # Salt is set in every row, so the derived nutrients_all_missing flag is constant too.
    constant_cols = "salt_100g", "nutrients_all_missing"
    assert featurizer.names == [
        f"num__{name}" for name in NUMERIC_FEATURES if name not in constant_cols
    ]
    assert featurizer.transform(df).columns == [*df.columns, "numeric_features"]


def test_principal_components_match_dense_svd(spark, data_dir, clean):
    nutrients_pdf = clean[list(PANEL_NUTRIENTS)]
    nutrients_pdf = nutrients_pdf.fillna(nutrients_pdf.median())
    _, singular_values, components = np.linalg.svd(
        (nutrients_pdf - nutrients_pdf.mean()) / nutrients_pdf.std(), False
    )
    for row in collect_rows(diagnostics.nutrient_pca(spark, data_dir)):
        component = components[row["component"] - 1]
        component = component * np.sign(component[abs(component).argmax()])
        loading = component[PANEL_NUTRIENTS.index(row["column_name"])]
        assert row["loading"] == pytest.approx(loading)
        assert row["loading_rank"] == (abs(component) >= abs(loading)).sum()
        variance_ratio = (
            singular_values[row["component"] - 1] ** 2 / (singular_values**2).sum()
        )
        assert row["explained_share"] == pytest.approx(variance_ratio)


def test_cardinality_estimates_are_within_tolerance(spark, data_dir, clean):
    live_pdf = run_sql(data_dir, load_statement("live_feature_rows")).to_pandas()
    estimates = collect_rows(diagnostics.cardinality_estimates(spark, data_dir))
    assert len(estimates) == 8
    for row in estimates:
        pdf = live_pdf if row["population"] == "live" else clean
        values = {
            "brands": pdf.brands,
            "category_combos": pdf.categories_tags,
            "category_tags": pdf.categories_tags.str.split(",").explode(),
            "ingredient_words": pdf.ingredients_pseudo_text.str.split(" ").explode(),
        }[row["subject"]]
        values = values[values != ""]
        assert row["occurrences"] == len(values)
        assert row["distinct_estimate"] == pytest.approx(values.nunique(), rel=0.03)


def test_feature_diagnostics_reports_expected_metrics(spark, data_dir, clean):
    report = collect_rows(
        diagnostics.feature_diagnostics(spark, data_dir, text_components=24)
    )
    actual = {(row["metric"], row["subject"]): row["metric_value"] for row in report}
    combo_frequencies = clean.categories_tags[clean.categories_tags != ""].value_counts(
        normalize=True
    )
    expected = {
        ("nulls", "fiber_100g"): clean.fiber_100g.isna().sum(),
        ("variance", "salt_100g"): clean.salt_100g.var(),
        ("near_zero_variance", "salt_100g"): 0,
        ("correlation", "salt_sodium"): clean.salt_100g.corr(clean.sodium_100g),
        ("modal_ratio", "salt_sodium"): 2.5,
        ("top50_coverage", "all"): combo_frequencies.head(50).sum(),
        ("vocabulary_size", "all"): 500,
        ("matrix_rows", "all"): len(clean),
        ("matrix_columns", "all"): 43,
        ("non_finite_cells", "all"): 0,
    }
    assert len(actual) == 37
    assert {key: actual[key] for key in expected} == pytest.approx(expected)
