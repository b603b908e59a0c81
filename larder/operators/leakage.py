"""Prevent target leakage by keeping the catalog's classes and grades out of model inputs."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    isnotnull,
    lit,
    map_filter,
    map_keys,
    parse_json,
    sort_array,
    to_json,
    transform,
    transform_values,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from larder.functions.json_values import try_cast_variant

# Matches the names of fields that hold a stored class or grade.
LEAKING_NAME_PATTERN = (
    "nutrition_grades|nutrition_grade_fr|(nutriscore|nova_group|nova-group).*"
)

JSON_OBJECT_TYPE = "map<string, variant>"
_NUTRIMENTS_KEY = "nutriments"


class LeakageError(ValueError):
    """Raised when a stored class or grade could leak into the model's features."""


def find_leaking_columns(df: DataFrame, allowed: Collection[str] = ()) -> list[str]:
    """Return the dotted paths of leaking columns, including nested fields."""

    def walk_schema(data_type: DataType, prefix: str) -> Iterator[str]:
        if isinstance(data_type, ArrayType):
            yield from walk_schema(data_type.elementType, prefix)
        elif isinstance(data_type, StructType):
            for field in data_type:
                if re.fullmatch(LEAKING_NAME_PATTERN, field.name, re.DOTALL):
                    yield prefix + field.name
                yield from walk_schema(field.dataType, f"{prefix}{field.name}.")

    return [path for path in walk_schema(df.schema, "") if path not in allowed]


def check_no_leakage(df: DataFrame, allowed: Collection[str] = ()) -> DataFrame:
    """Return ``df`` unchanged, or raise before any job runs if its schema has a leaking column."""
    if leaking_columns := find_leaking_columns(df, allowed):
        raise LeakageError(
            f"stored class or grade columns are not allowed here: {leaking_columns}"
        )
    return df


def _is_leaking_key(key: Column) -> Column:
    return key.rlike(rf"(?s)\A(?:{LEAKING_NAME_PATTERN})\z")


def _extract_nutriments(product: Column) -> Column:
    return try_cast_variant(
        try_element_at(product, lit(_NUTRIMENTS_KEY)), JSON_OBJECT_TYPE
    )


def find_leaking_keys(product: Column) -> Column:
    """Return a JSON object's sorted leaking keys, including nested ones as 'nutriments.<key>'."""
    nested_keys = F.filter(map_keys(_extract_nutriments(product)), _is_leaking_key)
    prefixed_keys = transform(
        nested_keys, lambda key: concat(lit(f"{_NUTRIMENTS_KEY}."), key)
    )
    top_level_keys = F.filter(map_keys(product), _is_leaking_key)
    return sort_array(concat(top_level_keys, coalesce(prefixed_keys, array())))


def drop_leaking_keys(product: Column) -> Column:
    """Remove leaking keys from a JSON object and its nested nutriments."""

    def filter_safe_entries(entries: Column) -> Column:
        return map_filter(entries, lambda key, _: ~_is_leaking_key(key))

    def sanitize_nutriments(key: Column, value: Column) -> Column:
        sanitized = parse_json(
            to_json(filter_safe_entries(try_cast_variant(value, JSON_OBJECT_TYPE)))
        )
        return coalesce(when(key == _NUTRIMENTS_KEY, sanitized), value)

    return transform_values(filter_safe_entries(product), sanitize_nutriments)


def non_null_leaking_columns(df: DataFrame, allowed: Collection[str] = ()) -> Column:
    """Return an array column with the names of each row's non-null leaking columns."""
    names = (when(isnotnull(name), name) for name in find_leaking_columns(df, allowed))
    return array_compact(array(*names).cast("array<string>"))
