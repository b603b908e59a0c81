"""Seeded sampling with exact per-class counts, independent of row order and partitioning."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from larder.columns import CATEGORIES, COUNT_COLUMNS, INGREDIENTS, LABEL
from larder.functions.numbers import any_of

SEED = 42
TEST_FRACTION = 0.2
DROPOUT_RATE = 0.2

MAX_CONTENDERS = 4096
_HASH_BITS = 60
_PREFIX_BITS = range(8, _HASH_BITS, 12)


def ticket(key: str, salt: str, seed: int = SEED) -> Column:
    """Return a seeded pseudo-random hash of ``key``. Different salts give independent samples."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}/{seed}"), key), 64 - _HASH_BITS)


def sample_rows(rows: DataFrame, key: str, n: int, seed: int = SEED) -> DataFrame:
    """Sample ``n`` rows without replacement; each task emits only its local top ``n``."""
    return rows.orderBy(ticket(key, "sample", seed), key).limit(n)


@dataclass(frozen=True)
class _HashRange:
    """A bucket of ``size`` hashes sharing ``prefix``, whose lowest ``wanted`` are sampled."""

    prefix: int
    size: int
    wanted: int


def _find_cutoff_range(histogram: dict[int, int], wanted: int) -> _HashRange:
    for prefix, size in sorted(histogram.items()):
        if wanted <= size:
            return _HashRange(prefix, size, wanted)
        wanted -= size
    raise ValueError("cannot draw more rows than a class has")


def stratified_sample_condition(
    rows: DataFrame,
    key: str,
    sample_size: Callable[[int], int],
    salt: str,
    seed: int = SEED,
) -> Column:
    """Return a condition that selects exactly ``sample_size(n)`` of the ``n`` rows in each class.

    The rows with the lowest hashes are selected; ``key`` must be unique. Instead of ranking each
    class, histograms of hash prefixes narrow down its cutoff hash until at most ``MAX_CONTENDERS``
    candidate rows remain. The input rows are never sorted or shuffled.
    """
    label = col(LABEL)
    row_hash = ticket(key, salt, seed)
    candidates_df, ranges = rows, None
    for bits in _PREFIX_BITS:
        prefix = shiftright(row_hash, _HASH_BITS - bits)
        histograms = defaultdict(dict)
        for nova, bucket, size in (
            candidates_df.groupBy(label, prefix).count().collect()
        ):
            histograms[nova][bucket] = size
        target_counts = {
            nova: (
                ranges[nova].wanted
                if ranges
                else sample_size(sum(histograms[nova].values()))
            )
            for nova in histograms
        }
        ranges = {
            nova: _find_cutoff_range(histograms[nova], n)
            for nova, n in target_counts.items()
            if n
        }
        if not ranges:
            return lit(False)
        candidates_df = rows.filter(
            any_of(
                (label == nova) & (prefix == hash_range.prefix)
                for nova, hash_range in ranges.items()
            )
        )
        if all(hash_range.size <= MAX_CONTENDERS for hash_range in ranges.values()):
            break

    sorted_candidates = sorted(candidates_df.select(label, row_hash, key).collect())
    conditions = []
    for nova, hash_range in ranges.items():
        _, cutoff_hash, cutoff_key = [
            row for row in sorted_candidates if row[0] == nova
        ][hash_range.wanted - 1]
        tie_break = (row_hash == cutoff_hash) & (col(key) <= cutoff_key)
        conditions.append((label == nova) & ((row_hash < cutoff_hash) | tie_break))
    return any_of(conditions)


def _to_exact_fraction(value: float) -> Fraction:
    if not 0 <= value <= 1:
        raise ValueError(f"a share lies between 0 and 1, not at {value}")
    return Fraction(str(value))


def assign_train_test_split(
    rows: DataFrame,
    key: str = "row_id",
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``side``: 'test' for ``test_fraction`` of each class, rounded, otherwise 'train'."""
    fraction = _to_exact_fraction(test_fraction)
    is_test = stratified_sample_condition(
        rows, key, lambda n: round(n * fraction), "split", seed
    )
    return rows.withColumn("side", when(is_test, "test").otherwise("train"))


def mask_as_stubs(rows: DataFrame, where: Column) -> DataFrame:
    """Mask ingredients, categories and counts in matching clean rows to mimic catalog stubs."""
    mask_values = {
        INGREDIENTS: "",
        CATEGORIES: "",
        **dict.fromkeys(COUNT_COLUMNS),
        "text_was_missing": 1,
    }
    return rows.withColumns(
        {
            name: when(where, value).otherwise(col(name))
            for name, value in mask_values.items()
        }
    )


def augmentation_condition(
    rows: DataFrame, key: str = "row_id", rate: float = DROPOUT_RATE, seed: int = SEED
) -> Column:
    """Return a condition that selects ``rate`` of each class for augmentation.

    The count is rounded down, with a minimum of one row per class. A rate of 0 selects no rows.
    """
    fraction = _to_exact_fraction(rate)
    if fraction == 0:
        return lit(False)
    return stratified_sample_condition(
        rows, key, lambda n: max(1, math.floor(n * fraction)), "twins", seed
    )


def augment_with_stubs(rows: DataFrame, condition: Column) -> DataFrame:
    """Append a masked copy of each row that matches ``condition``, flagged by ``is_twin``."""
    copy_flags = when(condition, lit([False, True])).otherwise(lit([False]))
    return mask_as_stubs(
        rows.withColumn("is_twin", explode(copy_flags)), col("is_twin")
    )
