"""Exact cosine similarity search over embeddings using dual-tree traversal of cover trees.

Distinct vectors are partitioned by locality into trees of bounded size. The roots of those trees,
with their covering radii, are indexed recursively until a single tree remains. Traversing a pair
of trees yields the candidate pairs of lower-level trees that may contain a link, and only those
are joined. Pruning depends on the data: for uniformly distributed high-dimensional vectors, every
pair of trees has to be traversed.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    xxhash64,
)

from larder.functions.arrays import cache_sized_slices
from larder.llm import batches, vectors
from larder.llm.components import connected_components
from larder.llm.cover_tree import CoverTree, find_similar_node_pairs
from larder.llm.staging import sort_merge_join, materialize

POINTS_PER_TREE = 2048
NUM_LANDMARKS = 1024
TILE_SIDE_BYTES = 32 << 20

_TILES_PER_CORE = 2
# Per-point storage in a tree, excluding the vector: its id, its weight and up to two nodes.
_POINT_OVERHEAD_BYTES = 112


class _IndexedTree(NamedTuple):
    """A cover tree with each point's id, vector hash and row count, stored in tree order."""

    tree: CoverTree
    id: np.ndarray
    version: np.ndarray
    weight: np.ndarray

    def rows_under(self, nodes: np.ndarray) -> np.ndarray:
        prefix_sums = batches.sizes_to_offsets(self.weight)
        starts = self.tree.first
        return (prefix_sums[starts + self.tree.size] - prefix_sums[starts])[nodes]


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.9,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    tree_points: int = POINTS_PER_TREE,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (minimum reachable id) and ``kept``.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``.
    Links are counted per tree node rather than enumerated, so a large cluster of duplicates does
    not cause a row explosion.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. Shorter
    vectors are zero-padded. Rows with the same id have separate link counts but share a component.
    A row with a null id has no links or component and is kept. Other columns are ignored.
    """
    df = vectors.select_id_and_vector(df, vec_id, vector)
    valid_df = df.filter(vectors.has_valid_id_and_vector())
    points = _deduplicate_points(df)
    canonical_df = points.selectExpr("vector", "version", "id AS original")
    members = materialize(
        sort_merge_join(valid_df, canonical_df, "vector").drop("vector")
    )

    schema = "original long, version long, links long, root long"
    pairs = _build_candidate_tree_pairs(points, threshold, tree_points)
    partial_counts = materialize(
        pairs.mapInArrow(partial(_count_links, threshold), schema)
    )
    edges = partial_counts.select("original", "root").union(
        members.select("id", "original")
    )
    link_counts = partial_counts.groupBy("original", "version").agg(
        (F.sum("links") - 1).alias("n_links")
    )

    counts_df = sort_merge_join(members, link_counts, ["original", "version"]).select(
        "id", "n_links"
    )
    invalid_df = df.filter(~vectors.has_valid_id_and_vector()).select("id", lit(0))
    component = coalesce("component", "id")
    return sort_merge_join(
        counts_df.union(invalid_df), connected_components(edges), "id", "left"
    ).select(
        col("id").alias(vec_id),
        "n_links",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def find_similar_pairs(
    df: DataFrame,
    threshold: float = 0.9,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    tree_points: int = POINTS_PER_TREE,
) -> DataFrame:
    """Return the links of ``find_near_duplicate_vectors`` as id pairs with ``a < b``.

    Identical vectors are represented by their minimum id.
    """
    points = _deduplicate_points(vectors.select_id_and_vector(df, vec_id, vector))
    return _find_point_pairs(points, threshold, tree_points).filter("a < b")


def _deduplicate_points(df: DataFrame) -> DataFrame:
    by_vector = df.filter(vectors.has_valid_id_and_vector()).groupBy("vector")
    points = by_vector.agg(F.min("id").alias("id"), count("*").alias("weight"))
    return materialize(
        points.withColumns({"version": xxhash64("vector"), "extent": lit(0.0)})
    )


def _find_point_pairs(
    points: DataFrame, threshold: float, tree_points: int
) -> DataFrame:
    pairs = _build_candidate_tree_pairs(points, threshold, tree_points)
    return pairs.mapInArrow(partial(_emit_point_pairs, threshold), "a long, b long")


def _build_candidate_tree_pairs(
    points: DataFrame, threshold: float, tree_points: int
) -> DataFrame:
    """Build cover trees and co-locate the tree pairs that the parent level cannot prune.

    A ``tile`` groups the pairs between two ranges of trees, so each tree is shuffled once per tile
    rather than once for each of its ``partners``. Rows are sorted by tile within each partition.
    """
    num_points, dim = vectors.count_and_width(points)
    schema = "id long, vector array<double>, extent double, planted binary"

    def build_tree(members: pa.Table) -> pa.Table:
        members = members.sort_by([("id", "ascending"), ("version", "ascending")])
        tree = CoverTree(
            _to_unit_vectors(members["vector"], dim), members["extent"].to_numpy()
        )
        metadata = (
            members[name].to_numpy()[tree.order] for name in _IndexedTree._fields[1:]
        )
        root = {
            "id": members["tree"][:1],
            "vector": [tree.points[0]],
            "extent": tree.radius[:1],
        }
        return pa.table(
            {**root, "planted": [pickle.dumps(_IndexedTree(tree, *metadata))]}
        )

    assigned_df = _assign_points_to_trees(points, num_points, dim, tree_points)
    trees = materialize(assigned_df.groupBy("tree").applyInArrow(build_tree, schema))
    if num_points <= tree_points:
        return trees.selectExpr("id AS tile", "id", "array(id) AS partners", "planted")
    roots = trees.selectExpr(
        "id", "vector", "extent", "xxhash64(id) AS version", "1L AS weight"
    )
    pairs = _find_point_pairs(roots, threshold, tree_points)
    cores = points.sparkSession.sparkContext.defaultParallelism
    side = _compute_tile_side(
        num_points // tree_points,
        tree_points * (8 * dim + _POINT_OVERHEAD_BYTES),
        cores,
    )
    tile_expr = f"shiftleft(a div {side}, 32) + b div {side} AS tile"
    endpoints = pairs.selectExpr(
        tile_expr, "stack(2, a, b, b, bigint(NULL)) AS (id, partner)"
    )
    partners_df = endpoints.groupBy("tile", "id").agg(
        collect_list("partner").alias("partners")
    )
    joined_df = sort_merge_join(partners_df, trees.select("id", "planted"), "id")
    return joined_df.repartition("tile").sortWithinPartitions("tile")


def _compute_tile_side(num_trees: int, tree_bytes: int, cores: int) -> int:
    """Return the number of trees per tile side.

    Larger tiles shuffle each tree fewer times, but use more memory and can leave cores idle.
    """
    num_ranges = math.ceil(math.sqrt(2 * _TILES_PER_CORE * cores))
    return max(min(math.ceil(num_trees / num_ranges), TILE_SIDE_BYTES // tree_bytes), 1)


def _assign_points_to_trees(
    points: DataFrame, num_points: int, dim: int, tree_points: int
) -> DataFrame:
    """Add a ``tree`` column that partitions the points into balanced groups of neighbours.

    Points are bucketed by their nearest sampled landmark, and the landmarks are ordered by their
    own cover tree. This ordering is split into equal ranges, so a skewed bucket spans several trees.
    """
    if num_points <= tree_points:
        return points.withColumn("tree", lit(0).cast("long"))
    sample = _to_unit_vectors(
        vectors.sample_rows(points, num_points, NUM_LANDMARKS).toArrow()["vector"], dim
    )
    landmarks = CoverTree(sample, np.zeros(len(sample))).points

    @arrow_udf("long")
    def find_nearest_landmark(embeddings: pa.Array) -> pa.Array:
        chunks = cache_sized_slices(len(embeddings), len(landmarks))
        indices = [
            (_to_unit_vectors(embeddings[chunk], dim) @ landmarks.T).argmax(axis=1)
            for chunk in chunks
        ]
        return pa.array(np.concatenate(indices))

    bucketed_df = materialize(
        points.withColumn("landmark", find_nearest_landmark("vector"))
    )
    sizes = np.zeros(len(landmarks), np.int64)
    for landmark, size in bucketed_df.groupBy("landmark").count().collect():
        sizes[landmark] = size
    offset_expr, size_expr = (
        f"array({', '.join(map(str, values))})[landmark]"
        for values in (batches.sizes_to_offsets(sizes), sizes)
    )
    position_expr = f"{offset_expr} + pmod(version, {size_expr})"
    return bucketed_df.withColumn("tree", expr(f"({position_expr}) div {tree_points}"))


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return vectors.directions(vectors.to_padded_matrix(embeddings, dim))


def _deserialize_tree_pairs(
    pairs: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_IndexedTree, _IndexedTree]]:
    for batch in batches.rebatch_by_key(pairs, "tile"):
        for tile in batches.equal_value_slices(batch["tile"].to_numpy()):
            ids = batch["id"][tile].to_pylist()
            partners = batch["partners"][tile].to_pylist()
            deserialized = map(pickle.loads, batch["planted"][tile].to_pylist())
            trees = dict(zip(ids, deserialized, strict=True))
            for tree_id, partner_ids in zip(ids, partners, strict=True):
                yield from (
                    (trees[tree_id], trees[partner_id]) for partner_id in partner_ids
                )


def _emit_point_pairs(
    threshold: float, pairs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for left, right in _deserialize_tree_pairs(pairs):
        for a, b in find_similar_node_pairs(left.tree, right.tree, threshold):
            counts = left.tree.size[a] * right.tree.size[b]
            a, b = np.repeat(a, counts), np.repeat(b, counts)
            row, column = np.divmod(
                batches.concat_ranges(0, counts), right.tree.size[b]
            )
            left_ids = left.id[left.tree.first[a] + row]
            right_ids = right.id[right.tree.first[b] + column]
            batch = pa.record_batch(
                {
                    "a": np.minimum(left_ids, right_ids),
                    "b": np.maximum(left_ids, right_ids),
                }
            )
            yield batch.filter(left_ids <= right_ids) if left is right else batch


def _count_links(
    threshold: float, pairs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each tree pair, yield every linked point's link count and local component root."""
    for left, right in _deserialize_tree_pairs(pairs):
        # Both trees share one index space; right-hand indices are offset unless it is a self-pair.
        trees, offset = ([left], 0) if left is right else ([left, right], len(left.id))
        ids = np.concatenate([tree.id for tree in trees])
        link_counts = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for a, b in find_similar_node_pairs(left.tree, right.tree, threshold):
            link_counts[: len(left.id)] += left.tree.sum_over_points(
                a, right.rows_under(b)
            )
            if left is not right:
                link_counts[offset:] += right.tree.sum_over_points(
                    b, left.rows_under(a)
                )
            _union_sets(roots, left.tree.first[a], offset + right.tree.first[b])
            _union_sets(roots, *left.tree.points_and_centres(a))
            _union_sets(roots, *(offset + right.tree.points_and_centres(b)))

        min_ids = ids.copy()
        np.minimum.at(min_ids, roots, ids)
        versions = np.concatenate([tree.version for tree in trees])
        columns = {
            "original": ids,
            "version": versions,
            "links": link_counts,
            "root": min_ids[roots],
        }
        yield pa.record_batch(columns).filter(link_counts > 0)


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of ``a`` and ``b`` pairwise, keeping ``roots`` fully path-compressed."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
