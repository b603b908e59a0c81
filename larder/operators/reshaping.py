"""Helpers for unpivoting columns into rows, so that one aggregation covers many columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def _to_struct_array(entries: Iterable[Mapping[str, object]]) -> Column:
    return array(
        *(
            struct(*(lit(value).alias(name) for name, value in entry.items()))
            for entry in entries
        )
    )


def explode_entries(entries: Iterable[Mapping[str, object]]) -> Column:
    """Explode entries into one row each. An entry maps column names to expressions or literals."""
    return inline(_to_struct_array(entries))


def summarize(df: DataFrame, entries: Iterable[Mapping[str, object]]) -> DataFrame:
    """Return one row per entry of aggregates and literals, in one pass, even for empty input."""
    return df.agg(_to_struct_array(entries).alias("entries")).select(inline("entries"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)
