"""Numeric and boolean helpers. Missing values are null, as Spark sorts NaN above every number."""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    lit,
    nanvl,
    regexp_extract,
    when,
    zeroifnull,
)

_DECIMAL_PATTERN = (
    r"(?U)^\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def nan_as_null(value: Column | str) -> Column:
    return nanvl(value, lit(None))


def parse_decimal(text: Column | str) -> Column:
    """Parse trimmed ``text`` as a finite double, allowing an exponent; null if invalid."""
    number = regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")
    return when(F.abs(number) < math.inf, number)


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array that is a single literal in the query plan, whatever its length."""
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def sql_double(value: float) -> str:
    """Format ``value`` as a SQL double, since Spark would parse a plain ``0.1`` as a decimal."""
    return f"double('{float(value)!r}')"


def array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def total(values: Iterable[Column]) -> Column:
    return reduce(operator.add, values)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return condition.eqNullSafe(True)


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum ``amount`` over the rows that match ``condition``, returning 0 if none do."""
    value = col(amount) if isinstance(amount, str) else amount
    return zeroifnull(F.sum(when(condition, value)))
