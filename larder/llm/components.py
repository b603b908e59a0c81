"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from larder.llm.staging import sort_merge_join, materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``component``, the minimum reachable id. Root nodes are omitted.

    ``pairs_df`` has two id columns; self-loops, duplicates and nulls are ignored. Only per-node
    minima are aggregated, never adjacency lists, so a high-degree node costs no more than its
    edges. Each iteration is materialized.
    """
    endpoints_df = pairs_df.toDF("a", "b").filter("a != b")
    edges_df = materialize(
        endpoints_df.selectExpr(
            "greatest(a, b) AS id", "least(a, b) AS parent"
        ).distinct()
    )
    while _count_unconverged_nodes(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.withColumnRenamed("parent", "component")


def _min_parent_per_node(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("id").agg(F.min("parent").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_parent_df = _min_parent_per_node(edges_df).withColumnRenamed("id", "parent")
    joined_df = sort_merge_join(edges_df, min_parent_df, "parent", "left")
    return joined_df.select("id", coalesce("least", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined_df = sort_merge_join(edges_df, _min_parent_per_node(edges_df), "id")
    return joined_df.selectExpr(
        "if(parent = least, id, parent) AS id", "least AS parent"
    ).distinct()


def _count_unconverged_nodes(edges_df: DataFrame) -> int:
    """Count nodes with multiple parents, or both a parent and a child. Star graphs have none."""
    roles_df = edges_df.selectExpr("stack(2, id, 1, parent, 0) AS (node, is_child)")
    role_count = F.sum("is_child") + 1 - F.min("is_child")
    return (
        roles_df.groupBy("node")
        .agg(role_count.alias("duties"))
        .filter("duties > 1")
        .count()
    )
