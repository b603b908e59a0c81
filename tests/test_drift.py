import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from larder.operators.drift import ks_p_value
from larder.plans import drift
from larder.plans.common import load_clean_rows, live_rows
from larder.sources.store import StoredTable
from tests.helpers import get_logged_reports, collect_rows, collect_by_key


def compute_ks_statistic(a, b):
    support = np.union1d(a, b)
    ecdf_a, ecdf_b = (
        np.searchsorted(np.sort(x), support, "right") / len(x) for x in (a, b)
    )
    return np.abs(ecdf_a - ecdf_b).max()


@pytest.fixture
def folder(tables):
    """Write training and live data with identical salt, disjoint fat and mostly blank live names."""
    training_rows = [
        {"row_id": n, "code": str(n), "nova_group": 1, "product_name": "a"}
        | {"salt_100g": n, "fat_100g": n, "fiber_100g": n}
        for n in range(5)
    ]
    documents = [
        {"code": f"00{n}", "product_name": " " if n else "a"}
        | {"nutriments": {"salt_100g": n, "fat_100g": 50 + n if n < 3 else None}}
        for n in range(5)
    ]
    return tables(raw_products=training_rows, product_docs=documents)


def test_drift_is_ranked_by_severity_against_stored_baseline(
    spark, folder, output, caplog
):
    StoredTable(spark, f"{output}/baseline").replace(load_clean_rows(spark, folder))
    drift_df = drift.drift_check(
        spark, folder, output=output, baseline=f"{output}/baseline"
    )
    actual = collect_by_key(
        drift_df, "column_name", "worst_rank", "ks_stat", "null_delta", "drifted"
    )
    assert len(actual) == 20
    assert actual["fat_100g"] == (1, 1.0, 0.4, True)
    assert actual["salt_100g"] == (2, 0.0, 0.0, False)
    assert actual["fiber_100g"] == (3, None, 1.0, False)
    assert actual["product_name"] == (4, None, 0.8, False)
    (summary,) = get_logged_reports(caplog, "drift")
    assert (summary["worst_column"], summary["null_shift_column"]) == (
        "fat_100g",
        "fiber_100g",
    )
    assert (summary["drifted_columns"], summary["verdict"]) == (1, "DRIFT")


def test_drift_check_requires_live_rows(spark, tables):
    with pytest.raises(ValueError, match="no live rows"):
        drift.drift_check(spark, tables(raw_products=[], product_docs=[]))


def test_each_csv_file_is_checked_as_separate_barcode_list(
    spark, folder, tmp_path, output, caplog
):
    lists_dir = tmp_path / "lists"
    lists_dir.mkdir()
    (lists_dir / "shop.csv").write_text("Barcode,note\n004.0,a\n004,b\n4,c\n")
    (lists_dir / "other.csv").write_text("Barcode,note\nunknown,a\n")
    verdicts_df = drift.drift_check_barcode_lists(
        spark, folder, lists=str(lists_dir), output=output
    )
    assert collect_by_key(
        verdicts_df, "list_id", "requested", "live_rows", "worst_ks", "verdict"
    ) == {
        "shop.csv": (3, 2, 0.8, "DRIFT"),
        "other.csv": (1, 0, None, None),
    }
    assert get_logged_reports(caplog, "list_verdicts") == [
        {"rows": 2, "skipped_barcodes": 2}
    ]
    skipped_df = StoredTable(spark, f"{output}/skipped_barcodes").read()
    assert collect_by_key(skipped_df, "code", "list_id") == {
        "4": "shop.csv",
        "unknown": "other.csv",
    }


def test_sampled_drift_check_is_exact_for_its_sample(spark, data_dir):
    results = collect_rows(drift.drift_check_sampled(spark, data_dir))
    codes = results[0]["sample_codes"]
    assert len(results) == 12 and len(codes) == 100 and codes == sorted(set(codes))
    training_pdf = load_clean_rows(spark, data_dir).toArrow().to_pandas()
    sample_pdf = (
        live_rows(spark, data_dir).where(col("code").isin(codes)).toArrow().to_pandas()
    )
    for row in results:
        reference = training_pdf[row["column_name"]]
        live = sample_pdf[row["column_name"]]
        assert (row["sample_rows"], row["live_values"]) == (100, live.count())
        assert row["ks_stat"] == pytest.approx(
            compute_ks_statistic(reference.dropna(), live.dropna())
        )
        assert row["ref_null_frac"] == pytest.approx(reference.isna().mean())


def test_ks_p_values_match_tabulated_distribution(spark):
    expected = {
        0.0: 1.0,
        0.05: 0.9639,
        0.099: 0.2809,
        0.1: 0.27,
        0.1358: 0.05,
        0.1628: 0.01,
        1.0: 0.0,
    }
    p_value_cols = (
        ks_p_value(lit(statistic), lit(200), lit(200)) for statistic in expected
    )
    assert spark.range(1).select(*p_value_cols).first() == pytest.approx(
        tuple(expected.values()), abs=1e-4
    )
