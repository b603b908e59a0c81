import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, isnotnull, lit, spark_partition_id

from larder.operators import (
    cells,
    joins,
    medians,
    neighbours,
    profiling,
    ranking,
    sampling,
)
from larder.sources.tables import create_small_table
from larder.sources.workspace import materialize
from tests.helpers import physical_plan, collect_rows, collect_by_key


@pytest.fixture(scope="module")
def skewed():
    """Return (id, key, value) rows where about half share a hot key and a sixth have a null key."""
    rng = random.Random(7)
    keys = ["hot"] * 30 + [None] * 10 + [f"key {n}" for n in range(20)]
    return [(n, rng.choice(keys), float(rng.randint(-50, 400))) for n in range(3000)]


@pytest.fixture
def frame(spark, skewed):
    return create_small_table(
        spark, skewed, "id bigint, key string, value double"
    ).repartition(8)


def group_rows(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    return groups


def compute_largest_group_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_running_sums_are_exact_and_split_hot_key_across_partitions(
    frame, skewed, many_slices
):
    sums_df = ranking.add_running_sums(frame, ["key"], ["id"], reached=col("value"))
    expected = {}
    for rows in group_rows(skewed).values():
        totals = list(accumulate(value for _, _, value in rows))
        expected |= {
            row[0]: (running_sum, totals[-1]) for row, running_sum in zip(rows, totals)
        }
    assert collect_by_key(sums_df, "id", "reached", "reached_total") == expected
    assert compute_largest_group_fraction(sums_df.filter(isnotnull("reached"))) < 0.25
    assert (
        "Exchange hashpartitioning"
        not in physical_plan(sums_df).split("BroadcastHashJoin")[0]
    )


def test_running_max_carries_across_partitions(frame, skewed, many_slices):
    running_max_df = ranking.add_running_max(
        frame, ["key"], [desc("id")], col("value"), "peak"
    )
    expected = {}
    for rows in group_rows(skewed[::-1]).values():
        expected |= dict(
            zip((row[0] for row in rows), accumulate((row[2] for row in rows), max))
        )
    assert collect_by_key(running_max_df, "id", "peak") == expected


@pytest.mark.parametrize("k", [3, 1200])
def test_top_per_group(frame, skewed, many_slices, k):
    top_df = ranking.top_per_group(frame, ["key"], [desc("value"), "id"], k, "rank")
    expected = {}
    for rows in group_rows(skewed).values():
        top_rows = sorted(rows, key=lambda row: (-row[2], row[0]))[:k]
        expected |= {row[0]: rank for rank, row in enumerate(top_rows, 1)}
    assert collect_by_key(top_df, "id", "rank") == expected


def test_first_per_group_applies_group_limit_before_shuffle(frame):
    plan = physical_plan(ranking.first_per_group(frame, ["key"], ["id"]))
    assert plan.index("Exchange hashpartitioning(key") < plan.index(
        "row_number(), 1, Partial"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_broadcast_and_salted_lookup_joins_return_same_rows(
    spark, frame, skewed, monkeypatch, how
):
    entries = {"hot": 1, None: 2, "key 3": 3, "unused": 4}
    lookup_df = create_small_table(spark, entries.items(), "key string, found int")
    expected = {
        n: entries.get(key) for n, key, _ in skewed if how == "left" or key in entries
    }
    broadcast_join_df = joins.lookup_join(frame, lookup_df, ["key"], how)
    assert "BroadcastHashJoin" in physical_plan(broadcast_join_df)
    assert collect_by_key(broadcast_join_df, "id", "found") == expected

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    salted_join_df = joins.lookup_join(frame, lookup_df.hint("merge"), ["key"], how)
    assert "SortMergeJoin" in physical_plan(salted_join_df)
    assert collect_by_key(salted_join_df, "id", "found") == expected


def test_salting_reduces_partition_skew(spark, frame, many_slices, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    lookup_df = create_small_table(spark, [("hot", 1)], "key string, found int").hint(
        "merge"
    )
    assert (
        compute_largest_group_fraction(joins.lookup_join(frame, lookup_df, ["key"]))
        < 0.3
    )


@pytest.mark.parametrize("small_group_rows", [0, 100, 10_000])
def test_medians_are_exact_for_small_and_large_groups(
    frame, skewed, many_slices, monkeypatch, small_group_rows
):
    monkeypatch.setattr(medians, "SMALL_GROUP_ROWS", small_group_rows)
    rows = frame.withColumn("never", lit(None).cast("double"))
    medians_df = medians.compute_exact_medians(rows, ["value", "never"], ["key"])
    assert collect_by_key(medians_df, "key", "value", "never") == {
        key: (
            {
                "observed": len(rows),
                "median_value": statistics.median(row[2] for row in rows),
            },
            {"observed": 0, "median_value": None},
        )
        for key, rows in group_rows(skewed).items()
    }


def test_column_medians_are_exact_for_extreme_distributions(spark):
    rng = np.random.default_rng(4)
    columns = {
        "crowded": 1 + rng.random(4000) ** 9 * 1e-7,
        "wide": rng.choice([-1, 1], 4001) * 10.0 ** rng.uniform(-300, 300, 4001),
        "tied": rng.integers(3, size=4000) - 1.0,
        "halves": np.repeat([-1e308, 1.7e308], 5),
        "single": np.array([-2.5]),
        "empty": np.array([]),
    }
    rows = ({name: value} for name, values in columns.items() for value in values)
    df = create_small_table(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    )
    assert medians.compute_column_medians(materialize(df), list(columns)) == {
        name: (len(values), np.median(values))
        for name, values in columns.items()
        if len(values)
    }


def test_approximate_medians_are_within_rank_error_bound(frame, skewed):
    actual = collect_by_key(
        medians.compute_approximate_medians(frame, ["value"], ["key"]), "key", "value"
    )
    for key, rows in group_rows(skewed).items():
        values = np.array([row[2] for row in rows])
        median = actual[key]["median_value"]
        assert actual[key]["observed"] == len(values)
        assert max((values < median).mean(), (values > median).mean()) <= 0.503


def create_labelled_df(spark, class_sizes):
    labels = [nova for nova, size in class_sizes.items() for _ in range(size)]
    return create_small_table(spark, enumerate(labels), "row_id bigint, nova_group int")


def test_stratified_split_is_exact_and_independent_of_partitioning(spark, monkeypatch):
    df = create_labelled_df(spark, {1: 20_003, 2: 2, 3: 3, 4: 402})
    assignments = collect_by_key(
        sampling.assign_train_test_split(df), "row_id", "nova_group", "side"
    )
    test_counts = Counter(
        nova for nova, split in assignments.values() if split == "test"
    )
    assert test_counts == {1: 4001, 3: 1, 4: 80}
    assert (
        1800 < sum(assignments[row_id][1] == "test" for row_id in range(10_000)) < 2200
    )

    monkeypatch.setattr(sampling, "MAX_CONTENDERS", 1)
    repartitioned_df = sampling.assign_train_test_split(
        df.orderBy(desc("row_id")).repartition(5)
    )
    assert (
        collect_by_key(repartitioned_df, "row_id", "nova_group", "side") == assignments
    )


@pytest.mark.parametrize(
    ("rate", "expected"), [(0, {}), (0.29, {1: 29, 2: 1}), (1, {1: 100, 2: 2})]
)
def test_augmentation_samples_every_class_unless_rate_is_zero(spark, rate, expected):
    df = create_labelled_df(spark, {1: 100, 2: 2})
    sampled_df = df.filter(sampling.augmentation_condition(df, rate=rate))
    assert dict(sampled_df.groupBy("nova_group").count().collect()) == expected


def test_correlation_and_skewness_handle_constant_and_sparse_columns(spark):
    values = [(1.0, 0.1, None), (2.0, 0.1, None), (4.0, 0.1, 1.0)]
    df = create_small_table(spark, values, "a double, flat double, scarce double")
    correlations_df = profiling.compute_correlations(
        df, [("a", "a"), ("a", "flat"), ("a", "scarce")]
    )
    assert collect_by_key(correlations_df, "column_b", "pair_rows", "correlation") == {
        "a": (3, pytest.approx(1)),
        "flat": (3, None),
        "scarce": (1, None),
    }
    skewness = df.agg(
        *(profiling.sample_skewness(col(name)) for name in df.columns)
    ).first()
    assert tuple(skewness) == (pytest.approx(0.93522, abs=1e-5), 0.0, None)


def search(spark, queries, points, k, reach=1.0):
    neighbours_df = neighbours.find_nearest_neighbours(
        create_small_table(
            spark, enumerate(queries.tolist()), "query_id int, vector array<double>"
        ),
        create_small_table(
            spark,
            ((n, n % 4, vector) for n, vector in enumerate(points.tolist())),
            "point_id bigint, label int, vector array<double>",
        ),
        k,
        reach,
    )
    return collect_rows(neighbours_df, "query_id", "neighbour_rank")


@pytest.fixture(scope="module")
def cloud():
    """Return clustered queries and points; a third of each are identical and a few are outliers."""
    rng = np.random.default_rng(3)
    noise = rng.normal(size=(2100, 6))
    centroids = 3 * rng.normal(size=(7, 6))
    vectors = noise + centroids[rng.integers(7, size=2100)]
    vectors[::3] = vectors[0]
    vectors[1::500] *= 1000
    return vectors[:300], vectors[300:]


@pytest.mark.parametrize("fan_out", [40, 3], ids=["one level", "three levels"])
def test_knn_join_matches_brute_force(spark, cloud, monkeypatch, fan_out):
    monkeypatch.setattr(cells, "FAN_OUT", fan_out)
    monkeypatch.setattr(cells, "TILE_PARTNERS", 40)
    monkeypatch.setattr(cells, "TILE_ROWS", 30)
    queries, points = cloud
    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    rows = search(spark, queries, points, 15)
    assert len({(row["query_id"], row["point_id"]) for row in rows}) == 300 * 15
    actual_distances = [row["distance"] for row in rows]
    assert actual_distances == pytest.approx(np.sort(distances)[:, :15].ravel())
    assert actual_distances == pytest.approx(
        [distances[row["query_id"], row["point_id"]] for row in rows]
    )
    assert all(row["label"] == row["point_id"] % 4 for row in rows)


@pytest.mark.parametrize("points", [0, 1, 9])
def test_knn_join_returns_all_points_when_fewer_than_k(spark, cloud, points):
    assert len(search(spark, cloud[0][:5], cloud[1][:points], 15)) == 5 * points


def test_query_is_shuffled_at_most_once_per_cell_group(spark, monkeypatch):
    probe_counts = []

    def spy_compare_in_tiles(probes_df, *args, **kwargs):
        probe_counts.append(probes_df.count())
        return cells.compare_in_tiles(probes_df, *args, **kwargs)

    monkeypatch.setattr(neighbours, "compare_in_tiles", spy_compare_in_tiles)
    monkeypatch.setattr(cells, "FAN_OUT", 6)
    # Use unclustered, high-dimensional data so that almost none of the 36 cells can be pruned.
    queries, points = np.split(np.random.default_rng(1).normal(size=(2350, 30)), [50])
    nearest = np.linalg.norm(queries[:, None] - points, axis=2).argsort(axis=1)[:, :15]
    assert [row["point_id"] for row in search(spark, queries, points, 15)] == list(
        nearest.ravel()
    )
    assert sum(probe_counts) <= 6 * len(queries)
