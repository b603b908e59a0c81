"""End-to-end training tests, with models evaluated on held-out rows."""

import json
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from larder.columns import COUNT_COLUMNS, MODEL_INPUTS
from larder.models.training import WITH_TEXT, TrainingSet, split_for_training
from larder.operators.leakage import LeakageError
from larder.plans import training
from larder.plans.common import load_clean_rows
from larder.sources.store import StoredTable
from larder.sources.tables import read_table
from tests.helpers import assert_same_rows, macro_f1, collect_rows, collect_by_key


def test_augmentation_adds_masked_copies_of_a_fifth_of_each_class(spark, tiny_dir):
    rows = collect_rows(training.stub_augmentation(spark, tiny_dir))
    sources = {row["row_id"]: row for row in rows if not row["is_twin"]}
    augmented_rows = [row for row in rows if row["is_twin"]]
    masked_values = {
        "ingredients_pseudo_text": "",
        "categories_tags": "",
        "text_was_missing": 1,
    }
    for augmented in augmented_rows:
        assert augmented == sources[
            augmented["row_id"]
        ] | masked_values | dict.fromkeys(COUNT_COLUMNS) | {"is_twin": True}
    class_sizes = Counter(row["nova_group"] for row in sources.values())
    assert Counter(row["nova_group"] for row in augmented_rows) == {
        k: n // 5 for k, n in class_sizes.items()
    }


def test_training_rejects_leakage_missing_label_and_unknown_run(
    spark, tiny_dir, tables
):
    raw_df = read_table(spark, tiny_dir, "raw_products")
    leaky_dir = tables(
        "graded", raw_products=raw_df.withColumn("nutriscore_grade", lit("a")).toArrow()
    )
    with pytest.raises(LeakageError):
        training.train_run_matrix(spark, leaky_dir)
    with pytest.raises(ValueError, match="label column"):
        training.train_run_matrix(
            spark, tables(raw_products=raw_df.drop("nova_group").toArrow())
        )
    with pytest.raises(ValueError, match="choose runs"):
        training.train_run_matrix(spark, tiny_dir, runs=[7])


def test_preprocessing_is_not_fitted_on_test_rows(spark, tiny_dir):
    split_df = split_for_training(load_clean_rows(spark, tiny_dir))
    is_test = col("side") == "test"
    overrides = {
        "salt_100g": 99.0,
        "brands": "other",
        "product_name": "quite new words",
    }
    altered_df = split_df.withColumns(
        {
            name: when(is_test, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )
    datasets = (TrainingSet.build(df, (), [5]) for df in (split_df, altered_df))
    assert_same_rows(
        *(data.examples(data.featurizer).toArrow() for data in datasets), tolerance=1e-7
    )


def test_text_features_improve_linear_model(spark, data_dir):
    rows = collect_rows(training.logistic_text_ablation(spark, data_dir))
    splits = collect_by_key(
        training.stratified_split(spark, data_dir), "row_id", "side"
    )
    scores = {}
    for run_no in 1, 2:
        run_rows = [row for row in rows if row["run_no"] == run_no]
        assert {row["row_id"] for row in run_rows} == {
            n for n in splits if splits[n] == "test"
        }
        scores[run_no] = macro_f1(
            (row["nova_group"], row["predicted_nova"]) for row in run_rows
        )
    assert scores[1] >= 0.7 and scores[2] >= max(0.78, scores[1])


@pytest.mark.slow
def test_all_six_runs_meet_f1_thresholds_and_are_recorded(spark, data_dir, output):
    runs = collect_rows(
        training.train_run_matrix(spark, data_dir, output=output), "run_no"
    )
    assert [run["feature_count"] for run in runs] == [17, 42, 44, 44, 44, 44]
    f1_thresholds = [
        (0.7, 0),
        (0.78, 0),
        (0.8, 0.58),
        (0.82, 0.65),
        (0.82, 0.65),
        (0.7, 0.5),
    ]
    for run, (min_f1, min_sparse_f1) in zip(runs, f1_thresholds, strict=True):
        assert (
            run["f1_macro"] >= min_f1 and run["sparse_f1_macro"] >= min_sparse_f1
        ), run

    def read_output(name):
        return collect_rows(StoredTable(spark, f"{output}/{name}").read())

    matrices = read_output("confusion_matrices")
    rankings = read_output("feature_importance")
    assert len({run["data_sha256"] for run in read_output("runs")}) == 1
    for run in read_output("runs"):
        matrix = [row for row in matrices if row["run_id"] == run["run_id"]]
        assert (
            sum(row[f"predicted_{n}"] for row in matrix for n in (1, 2, 3, 4))
            == run["n_test"]
        )
        num_correct = sum(row[f"predicted_{row['true_class']}"] for row in matrix)
        assert num_correct / run["n_test"] == pytest.approx(run["accuracy"])
        ranking = [row for row in rankings if row["run_id"] == run["run_id"]]
        assert len(ranking) == (72 if run["run_no"] in "345" else 0)
        assert all(row["rows_explained"] == run["n_train"] for row in ranking)
        nova4_ranking = [row for row in ranking if row["nova_class"] == 4]
        top_features = {
            row["feature"] for row in nova4_ranking if row["importance_rank"] <= 5
        }
        assert not ranking or top_features & {"num__additives_n", "num__ingredients_n"}


@pytest.mark.slow
def test_augmentation_improves_f1_on_sparse_records(spark, data_dir, output):
    sweep = training.dropout_rate_sweep(spark, data_dir, output=output, rates=(0, 0.2))
    control, augmented = collect_rows(sweep, "dropout_percent")
    assert (control["n_twins"], augmented["dropout_percent"]) == (0, 20)
    assert 0 <= augmented["n_train_source"] / 5 - augmented["n_twins"] < 4
    assert augmented["sparse_f1_macro"] > control["sparse_f1_macro"]
    assert min(control["f1_macro"], augmented["f1_macro"]) >= 0.82
    roles = collect_by_key(
        StoredTable(spark, f"{output}/runs").read(), "run_id", "run_role"
    )
    assert list(roles.values()) == ["text-dropout-sweep"] * 2


@pytest.mark.slow
@pytest.mark.parametrize(
    ("job", "complete", "thin"),
    [
        (training.random_forest_model, 0.8, 0.58),
        (training.boosted_trees_model, 0.82, 0.65),
        (training.early_stopped_trees_model, 0.82, 0.65),
        (training.nearest_neighbour_model, 0.7, 0.5),
    ],
)
def test_model_job_scores_all_test_rows_and_meets_f1_thresholds(
    spark, data_dir, job, complete, thin
):
    rows = collect_rows(job(spark, data_dir), "row_id")
    test_df = training.stratified_split(spark, data_dir).filter("side = 'test'")
    assert [row["row_id"] for row in rows] == sorted(
        collect_by_key(test_df, "row_id", "side")
    )
    for row in rows:
        assert sum(row["probabilities"]) == pytest.approx(1)
        assert (
            row["predicted_nova"]
            == row["probabilities"].index(max(row["probabilities"])) + 1
        )
    assert (
        macro_f1((row["nova_group"], row["predicted_nova"]) for row in rows) >= complete
    )
    assert (
        macro_f1((row["nova_group"], row["stub_predicted_nova"]) for row in rows)
        >= thin
    )
