"""A k-nearest-neighbour join that prunes cells which cannot contain a neighbour.

Each query first searches its nearest cells to get an upper bound on its k-th distance, then every
other cell that the triangle inequality cannot rule out (Lu, Shen, Chen and Ooi, "Efficient
Processing of k Nearest Neighbor Joins using MapReduce", 2012). A query is shuffled once per group
of sibling cells and routed to individual cells within the task. Distances are also reduced within
the task: a tile emits at most k points per query. Queries are deduplicated by vector before the
search.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    collect_list,
    collect_set,
    inline,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.functions.arrays import cache_sized_slices, squared_distances, to_matrix
from larder.operators.cells import (
    DISTANCE_TOLERANCE,
    CellIndex,
    ChildCells,
    compare_in_tiles,
)
from larder.operators.joins import lookup_join
from larder.operators.ranking import first_per_group, top_per_group
from larder.session import run_concurrently
from larder.sources.workspace import materialize


def find_nearest_neighbours(
    queries: DataFrame, points: DataFrame, k: int, reach: float = 1.0
) -> DataFrame:
    """Return up to ``k`` nearest points for each query, by Euclidean distance.

    ``queries`` has ``query_id`` and ``vector``; ``points`` has ``point_id``, ``label`` and
    ``vector``. The result has both ids, ``label``, ``distance`` and ``neighbour_rank``.

    The search is exact when ``reach`` is 1. A smaller value makes it approximate: cells further
    away than that fraction of the current k-th distance are skipped, so neighbours may be missed.
    """
    # A query can match at most k points with the same vector, so drop any further duplicates.
    capped_points = top_per_group(
        points, ["vector"], [xxhash64("point_id"), "point_id"], k, "copy"
    )
    points, queries = run_concurrently(
        queries.sparkSession,
        lambda: materialize(capped_points.select("point_id", "label", "vector")),
        lambda: materialize(
            queries.select("query_id", "vector", _vector_hash().alias("digest"))
        ),
    )
    unique_queries = materialize(first_per_group(queries, ["digest"], ["query_id"]))
    matches_df = _search_neighbours(
        unique_queries.select("query_id", "vector"), points, k, reach
    )
    neighbours = collect_list(struct("point_id", "label", "distance", "neighbour_rank"))
    results_df = (
        matches_df.groupBy("query_id")
        .agg(neighbours.alias("found"))
        .join(unique_queries, "query_id")
    )
    joined_df = lookup_join(
        queries, materialize(results_df.select("digest", "found")), ["digest"], "inner"
    )
    return joined_df.select("query_id", inline("found"))


def _vector_hash() -> Column:
    """Return a 128-bit hash of ``vector`` for use as a grouping and join key."""
    return struct(*(xxhash64(lit(n), "vector").alias(f"half_{n}") for n in range(2)))


def _search_neighbours(
    queries: DataFrame, points: DataFrame, k: int, reach: float
) -> DataFrame:
    fields = [
        queries.schema["query_id"],
        points.schema["point_id"],
        points.schema["label"],
    ]
    schema = StructType(
        [*fields, *StructType.fromDDL("cell long, distance double, scope double")]
    )
    if points.isEmpty():
        return _keep_k_nearest(
            queries.sparkSession.createDataFrame([], schema), k
        ).drop("cell", "scope")
    index = CellIndex.build(points)

    def search(probes_df: DataFrame, at_home: bool) -> DataFrame:
        compare = partial(
            _search_tile, schema=schema, k=k, reach=reach, at_home=at_home
        )
        return compare_in_tiles(
            probes_df, index.points, compare, schema, shared=index.centres
        )

    unbounded_queries = queries.withColumn("bound", lit(math.inf))
    first_probes = index.visits(
        unbounded_queries, lambda cells, matrix, _: cells.nearest(matrix, k)
    )
    first_pass_df = materialize(search(first_probes, at_home=True))
    if not index.levels:
        return _keep_k_nearest(first_pass_df.drop("cell", "scope"), k)
    kth_distance = array_max(F.slice(sort_array(collect_list("distance")), 1, k))
    bounds_df = first_pass_df.groupBy("query_id").agg(
        kth_distance.alias("farthest"),
        least(kth_distance, F.min("scope")).alias("bound"),
        collect_set("cell").alias("searched"),
    )
    pending_queries = queries.join(bounds_df.where("farthest > 0"), "query_id")
    second_probes = index.visits(pending_queries, ChildCells.within).where(
        "NOT array_contains(searched, cell)"
    )
    second_pass_df = search(second_probes.drop("searched"), at_home=False)
    return _keep_k_nearest(
        first_pass_df.unionByName(second_pass_df).drop("cell", "scope"), k
    )


def _keep_k_nearest(candidates_df: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        candidates_df, ["query_id"], ["distance", "point_id"], k, "neighbour_rank"
    )


def _search_tile(
    queries: pa.Table,
    partners: pa.Table,
    schema: StructType,
    k: int,
    reach: float,
    at_home: bool,
) -> pa.Table:
    """Return each query's ``k`` nearest points in a tile, with its search radius as ``scope``.

    ``partners`` contains both the points and their cell centres. In the first pass (``at_home``),
    the radius is derived from the query's nearest cells. In the second pass, the radius is the
    query's ``bound``, and only points closer than ``farthest`` are returned.
    """
    is_centre = pc.field("child").is_valid()
    centres = to_matrix(partners.filter(is_centre).sort_by("child")["vector"])
    # Sort so that ties are broken deterministically, regardless of input order.
    points = partners.filter(~is_centre).sort_by("point_id")
    if len(points) == 0:
        return to_arrow_schema(schema).empty_table()
    query_vectors = to_matrix(queries["vector"])
    point_vectors = to_matrix(points["vector"])
    cells, cell_members = ChildCells.around(centres, point_vectors)
    batches = cache_sized_slices(len(query_vectors), len(cell_members))
    top_k = _TopKNeighbours(
        np.full((len(query_vectors), k), np.inf), np.full((len(query_vectors), k), -1)
    )

    def search_cells(cell_mask: np.ndarray) -> None:
        for query_indices, point_indices in zip(
            np.ascontiguousarray(cell_mask.T), cell_members, strict=True
        ):
            query_indices = np.flatnonzero(query_indices)
            for batch in cache_sized_slices(
                len(query_indices), max(len(point_indices), k * point_vectors.shape[1])
            ):
                top_k.improve(
                    query_vectors, query_indices[batch], point_vectors, point_indices
                )

    if at_home:
        searched = np.concatenate(
            [cells.nearest(query_vectors[batch], k) for batch in batches]
        )
        search_cells(searched)
        radius = top_k.distances[:, -1].copy()
        radius[np.isfinite(radius)] *= reach
    else:
        searched, radius = np.False_, queries["bound"].to_numpy()
        top_k.distances[:] = queries["farthest"].to_numpy()[:, None]
    search_cells(
        np.concatenate(
            [cells.within(query_vectors[batch], radius[batch]) for batch in batches]
        )
        & ~searched
    )

    row, slot = np.nonzero(top_k.points >= 0)
    matches = points.select(["point_id", "label", "cell"]).take(top_k.points[row, slot])
    matches = matches.add_column(0, "query_id", queries["query_id"].take(row))
    matches = matches.append_column("distance", pa.array(top_k.distances[row, slot]))
    return matches.append_column("scope", pa.array(radius[row]))


class _TopKNeighbours(NamedTuple):
    """Running top-k points per query, nearest first. A point index of -1 marks an empty slot."""

    distances: np.ndarray
    points: np.ndarray

    def improve(
        self,
        asked: np.ndarray,
        query_indices: np.ndarray,
        held: np.ndarray,
        point_indices: np.ndarray,
    ) -> None:
        """Merge the points ``held[point_indices]`` into the top k of ``asked[query_indices]``."""
        if len(point_indices) == 0:
            return
        k = self.points.shape[1]
        origin = held[point_indices[0]]
        # Shift the origin to a point in the cell to keep coordinates and rounding errors small.
        squared = squared_distances(
            asked[query_indices] - origin, held[point_indices] - origin
        )
        can_improve = (
            squared.min(axis=1)
            <= self.distances[query_indices, -1] ** 2 + DISTANCE_TOLERANCE
        )
        query_indices = query_indices[can_improve]
        candidates = point_indices[
            squared[can_improve].argpartition(min(k, len(point_indices)) - 1, axis=1)[
                :, :k
            ]
        ]
        distances = np.linalg.norm(
            asked[query_indices, None] - held[candidates], axis=2
        )
        distances = np.hstack([self.distances[query_indices], distances])
        candidates = np.hstack([self.points[query_indices], candidates])
        top_indices = np.lexsort((candidates, distances))[:, :k]
        self.distances[query_indices] = np.take_along_axis(
            distances, top_indices, axis=1
        )
        self.points[query_indices] = np.take_along_axis(candidates, top_indices, axis=1)
