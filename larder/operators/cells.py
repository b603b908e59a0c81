"""Partition vectors into Voronoi cells so that nearby vectors can be joined on a shuffle key.

Centroids are fitted with k-means, and each cell holds about ``POINTS_PER_CELL`` points regardless
of table size. If that requires more than ``FAN_OUT`` cells, larger cells are split recursively.
Only the top level is broadcast; deeper levels remain DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, explode, expr, least, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.functions.arrays import (
    masked_lists,
    cache_sized_slices,
    squared_distances,
    to_list_array,
    to_matrix,
)
from larder.operators.joins import lookup_join, repartition_if_small
from larder.session import get_shuffle_partitions
from larder.sources.workspace import materialize

FAN_OUT = 1000
POINTS_PER_CELL = 64
TILE_ROWS = 16_384
TILE_PARTNERS = 65_536
# Allows for floating-point error in distances computed from dot products.
DISTANCE_TOLERANCE = 1e-6

_SAMPLES_PER_CENTROID = 16
_KMEANS_ITERATIONS = 6

CompareFn = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class ChildCells:
    """Centroids, point counts and radii of the children of one cell."""

    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray

    @classmethod
    def around(
        cls, centroids: np.ndarray, vectors: np.ndarray
    ) -> tuple[ChildCells, list[np.ndarray]]:
        """Group ``vectors`` by nearest centroid; return the cells and each cell's row indices."""
        labels = _find_nearest_centroids(vectors, centroids)
        non_empty, sizes = np.unique(labels, return_counts=True)
        members = np.split(labels.argsort(kind="stable"), sizes.cumsum()[:-1])
        distances = np.linalg.norm(vectors - centroids[labels], axis=1)
        return (
            cls(
                centroids[non_empty],
                sizes,
                np.array([distances[idx].max() for idx in members]),
            ),
            members,
        )

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return a per-vector mask of the fewest nearest cells that together hold ``k`` points."""
        sq_dists = squared_distances(vectors, self.centres)
        mask = np.zeros(sq_dists.shape, bool)
        pending = np.arange(len(vectors))
        remaining = np.full(len(vectors), min(k, self.sizes.sum()))
        while len(pending):
            cell = sq_dists[pending].argmin(axis=1)
            mask[pending, cell], sq_dists[pending, cell] = True, np.inf
            remaining[pending] -= self.sizes[cell]
            pending = pending[remaining[pending] > 0]
        return mask

    def within(self, vectors: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Return a per-vector mask of the cells that may contain a point within ``radius``.

        Cells are pruned with two bounds: a cell lies inside the ball around its centroid, and
        beyond the hyperplane halfway between that centroid and the one nearest to the vector.
        """
        sq_dists = squared_distances(vectors, self.centres)
        limit = radius[:, None] + DISTANCE_TOLERANCE
        centroid_dists = np.sqrt(
            squared_distances(self.centres[sq_dists.argmin(axis=1)], self.centres)
        )
        crosses_plane = (
            sq_dists - sq_dists.min(axis=1, keepdims=True)
            <= 2 * centroid_dists * limit + DISTANCE_TOLERANCE
        )
        return crosses_plane & (np.sqrt(sq_dists) - self.radii <= limit)


@dataclass(frozen=True)
class CellIndex:
    """Hierarchical k-means index: points with their ``cell``, inner levels and leaf centroids.

    Each level has one row per ``child`` of each ``cell`` in the level above. Leaf cells are built
    from the centroids in ``centres`` by the task that searches them.
    """

    points: DataFrame
    levels: tuple[DataFrame, ...]
    centres: DataFrame

    @classmethod
    def build(cls, points: DataFrame) -> CellIndex:
        """Index a materialized, non-empty DataFrame with ``point_id`` first and a ``vector``."""
        num_cells = math.ceil(points.count() / POINTS_PER_CELL)
        depth = max(1, math.ceil(math.log(num_cells, FAN_OUT)))

        indexed_df = repartition_if_small(points).withColumn(
            "cell", lit(0).cast("bigint")
        )
        levels = []
        for level in range(depth - 1):
            centroids_df = materialize(_fit_centroids(indexed_df, depth - level))
            assigned_df = _apply_per_cell(
                indexed_df,
                centroids_df,
                level,
                _assign_to_child_cells,
                "child int, offset double",
            )
            cell_stats_df = assigned_df.groupBy("child", "cell").agg(
                count("offset").alias("size"), F.max("offset").alias("radius")
            )
            levels.append(
                materialize(centroids_df.join(cell_stats_df, ["child", "cell"]))
            )
            indexed_df = assigned_df.select(
                *points.columns, expr(f"cell * {FAN_OUT} + child AS cell")
            )
        return cls(
            indexed_df, tuple(levels), materialize(_fit_centroids(indexed_df, 1))
        )

    def visits(
        self,
        queries: DataFrame,
        select_cells: Callable[[ChildCells, np.ndarray, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Return a row per query and ``cell`` picked by ``select_cells(cells, vectors, bounds)``."""

        def route_queries(rows: pa.Table, cells: pa.Table) -> pa.Table:
            child_ids, sizes, radii = (
                cells[name].to_numpy() for name in ("child", "size", "radius")
            )
            child_cells = ChildCells(to_matrix(cells["vector"]), sizes, radii)
            vectors = to_matrix(rows["vector"])
            bounds = rows["bound"].to_numpy()
            selected_ids = [
                masked_lists(
                    select_cells(child_cells, vectors[chunk], bounds[chunk]), child_ids
                )
                for chunk in cache_sized_slices(len(rows), len(cells))
            ]
            return rows.append_column("children", pa.concat_arrays(selected_ids))

        frontier_df = queries.withColumn("cell", lit(0).cast("bigint"))
        for level, cells in enumerate(self.levels):
            routed_df = _apply_per_cell(
                frontier_df, cells, level, route_queries, "children array<int>"
            )
            frontier_df = routed_df.withColumn("child", explode("children")).select(
                *queries.columns, expr(f"cell * {FAN_OUT} + child AS cell")
            )
        return frontier_df


def compare_in_tiles(
    rows: DataFrame,
    candidates: DataFrame,
    compare_fn: CompareFn,
    schema: StructType,
    shared: DataFrame | None = None,
) -> DataFrame:
    """Cogroup ``rows`` and ``candidates`` by ``cell`` and apply ``compare_fn``; both are read twice.

    Each side of a skewed cell is split by a hash of its first column, limiting each call to one
    tile. The few ``shared`` rows of a cell are replicated to the candidates of all its tiles.
    """

    def count_splits(df: DataFrame, max_rows: int, alias: str) -> DataFrame:
        return df.groupBy("cell").agg(expr(f"ceil(count(*) / {max_rows}) AS {alias}"))

    row_splits = count_splits(rows, TILE_ROWS, "lanes")
    candidate_splits = count_splits(candidates, TILE_PARTNERS, "shards")
    grid_df = materialize(row_splits.join(candidate_splits, "cell"))
    num_partitions = get_shuffle_partitions(rows.sparkSession)

    def assign_tiles(df: DataFrame, split_axis: str | None) -> DataFrame:
        tiled_df = lookup_join(df, grid_df, ["cell"], "inner")
        for axis in "lane", "shard":
            bucket_sql = f"pmod(hash({df.columns[0]}), {axis}s)"
            replicate_sql = f"explode(sequence(0, {axis}s - 1))"
            tiled_df = tiled_df.withColumn(
                axis, expr(bucket_sql if axis == split_axis else replicate_sql)
            )
        return tiled_df.drop("lanes", "shards")

    empty_result = to_arrow_schema(schema).empty_table()

    def compare_tile(tile_rows: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        if len(tile_rows) == 0 or len(tile_candidates) == 0:
            return empty_result
        return compare_fn(tile_rows.drop_columns(["lane", "shard"]), tile_candidates)

    sides = [assign_tiles(rows, "lane"), assign_tiles(candidates, "shard")]
    tile_keys = ("cell", "lane", "shard")
    if shared is not None:
        sides[1] = sides[1].unionByName(
            assign_tiles(shared, None), allowMissingColumns=True
        )
    left, right = (
        side.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for side in sides
    )
    return left.cogroup(right).applyInArrow(compare_tile, schema)


def _fit_centroids(indexed_df: DataFrame, remaining_levels: int) -> DataFrame:
    """Fit each cell's child centroids on a sample, with their number based on the cell's size."""
    num_children = ceil((count("point_id") / POINTS_PER_CELL) ** (1 / remaining_levels))
    cell_stats_df = indexed_df.groupBy("cell").agg(
        least(num_children, lit(FAN_OUT)).alias("children"),
        count("point_id").alias("size"),
        F.min("point_id").alias("first"),
    )
    joined_df = lookup_join(indexed_df, materialize(cell_stats_df), ["cell"], "inner")
    sample_df = joined_df.withColumn(
        "draw", xxhash64(lit(remaining_levels), "point_id")
    ).where(
        f"pmod(draw, size) < {_SAMPLES_PER_CENTROID} * children OR point_id <=> first"
    )
    schema = "child int, cell long, vector array<double>"
    return sample_df.groupBy("cell").applyInArrow(_fit_kmeans, schema)


def _fit_kmeans(sample: pa.Table) -> pa.Table:
    vectors = to_matrix(sample.sort_by("draw")["vector"])
    centroids = vectors[: sample["children"][0].as_py()]
    for _ in range(_KMEANS_ITERATIONS):
        _, labels = np.unique(
            _find_nearest_centroids(vectors, centroids), return_inverse=True
        )
        sums = [np.bincount(labels, coordinates) for coordinates in vectors.T]
        centroids = (
            np.reshape(sums, (-1, labels.max() + 1)).T / np.bincount(labels)[:, None]
        )
    cell_ids = np.full(len(centroids), sample["cell"][0].as_py())
    child_ids = np.arange(1, len(centroids) + 1, dtype=np.int32)
    return pa.table(
        {"child": child_ids, "cell": cell_ids, "vector": to_list_array(centroids)}
    )


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = cache_sized_slices(len(vectors), len(centroids))
    return np.concatenate(
        [squared_distances(vectors[chunk], centroids).argmin(1) for chunk in chunks]
    )


def _apply_per_cell(
    rows: DataFrame,
    cells: DataFrame,
    level: int,
    compare_fn: CompareFn,
    added_columns_ddl: str,
) -> DataFrame:
    """Materialize ``rows`` with the columns ``compare_fn`` derives from their cell's children."""
    schema = StructType(
        [*rows.schema, *StructType.fromDDL(added_columns_ddl)]
    ).toNullable()
    if level > 0:
        return materialize(compare_in_tiles(rows, cells, compare_fn, schema))
    broadcast_cells = rows.sparkSession.sparkContext.broadcast(cells.toArrow())

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from compare_fn(pa.table(batch), broadcast_cells.value).to_batches()

    return materialize(rows.mapInArrow(compare_batches, schema))


def _assign_to_child_cells(points: pa.Table, cells: pa.Table) -> pa.Table:
    """Add each point's nearest ``child`` and its distance to that centroid as ``offset``."""
    cells = cells.sort_by("child")
    vectors = to_matrix(points["vector"])
    centroids = to_matrix(cells["vector"])
    labels = _find_nearest_centroids(vectors, centroids)
    distances = np.linalg.norm(vectors - centroids[labels], axis=1)
    assigned = points.append_column("child", cells["child"].take(labels))
    return assigned.append_column("offset", pa.array(distances))
