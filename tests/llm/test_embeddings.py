import math
from collections import Counter

import numpy as np
import pytest

from larder.llm import cover_tree, embedding_links, multi_index
from larder.llm.cover_tree import CoverTree, find_similar_node_pairs
from larder.llm.embedding_links import find_near_duplicate_vectors, find_similar_pairs
from larder.llm.multi_index import (
    BinaryEncoder,
    HashSearchConfig,
    MultiIndex,
    find_nearest_neighbours,
)
from tests.helpers import collect_rows
from tests.llm import plain
from tests.llm.plain import EMBEDDINGS_SCHEMA, as_counter

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def clustered(seed, num_points, dim, num_clusters=12):
    rng = np.random.default_rng(seed)
    noise_scale = rng.choice([0.01, 0.2, 0.35, 2], (num_points, 1))
    points = rng.choice(rng.normal(size=(num_clusters, dim)), num_points)
    points += noise_scale * rng.normal(size=(num_points, dim))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(clustered(1, 600, 6), np.zeros(600))
    for node in np.flatnonzero(tree.size > 1):
        children = tree.first_child[node] + np.arange(tree.children[node])
        node_points = tree.points[tree.first[node] : tree.first[node] + tree.size[node]]
        scale = 2.0 ** math.ceil(math.log2(0.99 * tree.radius[node])) / 2
        child_distances = np.linalg.norm(
            tree.centres(children)[:, None] - tree.centres(children), axis=2
        )
        assert np.linalg.norm(
            node_points - node_points[0], axis=1
        ).max() == pytest.approx(tree.radius[node])
        assert tree.first[children[0]] == tree.first[node]
        assert tree.size[children].sum() == len(node_points)
        assert (
            tree.radius[children].max()
            <= scale
            < child_distances[child_distances > 0].min()
        )


def test_distant_trees_are_pruned_and_dense_clusters_match_at_root(monkeypatch):
    def build_cluster_tree(centre):
        points = centre + 0.01 * np.random.default_rng(0).normal(size=(500, 3))
        return CoverTree(
            points / np.linalg.norm(points, axis=1, keepdims=True), np.zeros(500)
        )

    tree = build_cluster_tree([1, 0, 0])
    distant_tree = build_cluster_tree([0, 1, 0])
    monkeypatch.delattr(cover_tree, "_unpruned_children")
    assert np.array(list(find_similar_node_pairs(tree, distant_tree, 0.9))).shape == (
        1,
        2,
        0,
    )
    assert np.array(list(find_similar_node_pairs(tree, tree, 0.9))).tolist() == [
        [[0], [0]]
    ]


@pytest.mark.parametrize("tree_points", [2048, 150, 20])
def test_near_duplicate_vectors_match_brute_force(frame, tree_points):
    vectors = (
        clustered(2, 700, 12) * np.random.default_rng(3).uniform(0.1, 9, (700, 1))
    ).tolist()
    vectors += (
        [vectors[0]] * 300
        + INVALID_VECTORS
        + [[1e300, 1e300], [1e-320, 1e-320], [2.0, 2.0, 0.0]]
    )
    ids = np.random.default_rng(4).permutation(len(vectors)).tolist()
    rows = [
        *zip(ids, vectors),
        (None, vectors[0]),
        (ids[1], vectors[1]),
        (ids[2], vectors[3]),
    ]
    result_df = find_near_duplicate_vectors(
        frame(rows, EMBEDDINGS_SCHEMA), tree_points=tree_points
    )
    assert as_counter(result_df) == plain.vector_components(rows)


def test_similar_pairs_match_brute_force_and_threshold_is_exact(frame):
    boundary_vectors = [
        [1.0, 0.0],
        *([c, math.sqrt(1 - c * c)] for c in (0.8 + 1e-12, 0.8 - 1e-12)),
    ]
    rows = list(enumerate(boundary_vectors + clustered(5, 400, 8).tolist()))
    pairs = as_counter(
        find_similar_pairs(frame(rows, EMBEDDINGS_SCHEMA), 0.8, tree_points=64)
    )
    adjacency = np.triu(plain.find_cosine_edges(rows, 0.8)[2])
    assert pairs == Counter(map(tuple, np.argwhere(adjacency).tolist()))
    assert (0, 1) in pairs and (0, 2) not in pairs


def test_tile_side_grows_with_table_size_up_to_memory_limit():
    tile_sides = [
        embedding_links._compute_tile_side(num_trees, 1 << 20, cores=4)
        for num_trees in (2, 80, 10**6)
    ]
    assert tile_sides == [1, 20, 32]
    assert embedding_links._compute_tile_side(10**6, 1 << 30, cores=4) == 1


@pytest.mark.parametrize("radius", [0, 3, 4, 17, 26, 64])
def test_multi_index_finds_every_code_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    codes = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)), axis=1).view(
        np.uint16
    )
    index = MultiIndex(codes)
    for code in codes[:10]:
        distances = np.bitwise_count(codes ^ code).sum(axis=1)
        match_indices, match_distances = index.within(code, radius)
        assert list(match_indices) == list(np.flatnonzero(distances <= radius))
        assert list(match_distances) == list(distances[match_indices])


def test_learned_rotation_outperforms_random_rotation():
    points = clustered(6, 2000, 32)
    encoder = BinaryEncoder(points, 32, seed=0)
    centred = points - points.mean(axis=0)
    random_rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(32, 32))).Q
    assert encoder.projection.T @ encoder.projection == pytest.approx(
        np.eye(32), abs=1e-9
    )
    assert (
        np.abs(centred @ encoder.projection).sum()
        > 1.05 * np.abs(centred @ random_rotation).sum()
    )


@pytest.mark.parametrize("shape", ["even", "clustered", "uneven lengths", "wide"])
def test_recall_against_brute_force(frame, shape):
    rng = np.random.default_rng(7)
    points = {
        "even": rng.normal(size=(4000, 64)),
        "clustered": clustered(8, 4000, 64),
        "uneven lengths": 5
        + rng.normal(size=(4000, 16)) * rng.lognormal(size=(4000, 1)),
        "wide": clustered(9, 4000, 200),
    }[shape]
    rows = list(enumerate(points.tolist()))
    df = frame(rows, EMBEDDINGS_SCHEMA)
    config = HashSearchConfig(shard_rows=1500, block_queries=120)
    neighbours = collect_rows(
        find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"), config)
    )
    ground_truth = plain.nearest(rows, range(0, 4000, 20))
    assert Counter(row["rank"] for row in neighbours) == dict.fromkeys(
        range(1, 11), 200
    )
    for row in neighbours:
        distance = np.linalg.norm(points[row["query_id"]] - points[row["vec_id"]])
        assert row["score"] == pytest.approx(distance, rel=1e-12)
    hits = [
        row["vec_id"] in {n for _, n in ground_truth[row["query_id"]]}
        for row in neighbours
    ]
    assert np.mean(hits) >= 0.95


def test_search_expands_radius_and_breaks_ties_by_smallest_id(frame):
    rows = [
        (0, [1.0]),
        (9, [1.0, 0.0]),
        (8, [1.0]),
        (8, [1.0]),
        (8, [7.0]),
        (3, [-2.0, 4.0]),
    ]
    df = frame(
        [*rows, (None, [1.0]), *enumerate(INVALID_VECTORS, 20)], EMBEDDINGS_SCHEMA
    )
    result_df = find_nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), HashSearchConfig(radius=0)
    )
    assert sorted(as_counter(result_df).elements()) == [
        (0, 1, 8, 0),
        (0, 2, 9, 0),
        (0, 3, 3, 5),
    ]


def test_only_incomplete_queries_are_retried_and_sharding_preserves_results(
    frame, monkeypatch
):
    def spy_nearest_within(table, queries, num_queries, radius):
        queries_per_pass.append(num_queries)
        return nearest_within(table, queries, num_queries, radius)

    queries_per_pass = []
    nearest_within = multi_index._ShardedTable.nearest_within
    monkeypatch.setattr(multi_index._ShardedTable, "nearest_within", spy_nearest_within)
    rng = np.random.default_rng(10)
    points = rng.normal(size=(41, 32)).repeat([1] + [15] * 40, axis=0)
    df = frame(
        enumerate((points + 0.01 * rng.normal(size=points.shape)).tolist()),
        EMBEDDINGS_SCHEMA,
    )
    queries_df = df.filter("vec_id % 20 = 0")
    sharded_config = HashSearchConfig(radius=12, shard_rows=50, block_queries=8)
    neighbours = as_counter(find_nearest_neighbours(df, queries_df, sharded_config))
    assert (
        len(neighbours) == 310
        and queries_per_pass[0] == 31
        and set(queries_per_pass[1:]) == {1}
    )
    assert neighbours == as_counter(
        find_nearest_neighbours(df, queries_df, HashSearchConfig(radius=12))
    )


def test_tiling_uses_all_cores_and_respects_memory_limit():
    tiling = HashSearchConfig().tiling
    assert tiling(count=2**18, asked=100, width=64, cores=8) == (8, 1)
    assert tiling(count=2**26, asked=2**20, width=64, cores=8) == (2**10, 2**4)
    assert tiling(count=2**26, asked=2**20, width=4096, cores=8) == (2**16, 2**10)


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_handles_empty_and_single_row_input(frame, rows):
    df = frame(rows, EMBEDDINGS_SCHEMA)
    assert as_counter(find_near_duplicate_vectors(df)) == Counter(
        [(0, 0, 0, True)] * len(rows)
    )
    assert find_nearest_neighbours(df, df).count() == 0
