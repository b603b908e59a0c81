"""Executor-side text utilities: size-bounded batching, word splitting, and word and n-gram hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from larder.sources import workspace

BLOCK_BYTES = 2 << 20

_ROW_OVERHEAD_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def with_text_columns(
    df: DataFrame,
    text_col: str,
    schema: str,
    compute_fn: Callable[[pa.Array], Iterable],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, replacing existing columns with the same names.

    ``compute_fn`` receives blocks of whole texts, with nulls replaced by empty strings, and returns
    one array per column. Only the text column is sent to Python, and no shuffle is needed.
    """
    workspace.init_workspace(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    @arrow_udf(result_schema)
    def compute_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in text_block_slices(texts, block_bytes):
                computed = zip(
                    compute_fn(texts[block].fill_null("")), fields, strict=True
                )
                columns = [pa.array(values, field.type) for values, field in computed]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it twice.
    result = compute_blocks.asNondeterministic()(make_valid_utf8(text_col))
    temp_col = unique_column_name(df, "computed")
    output_columns = {field: col(temp_col)[field] for field in result_schema.names}
    return df.withColumn(temp_col, result).withColumns(output_columns).drop(temp_col)


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name or prefix that does not collide with any column of ``df``."""
    while any(column.lower().startswith(prefix) for column in df.columns):
        prefix += "_"
    return prefix


def text_block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    return slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        block_bytes,
    )


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices whose total size exceeds ``limit`` by at most one item."""
    return equal_value_slices(sizes_to_offsets(sizes)[:-1] // limit)


def equal_value_slices(values: np.ndarray) -> list[slice]:
    return [slice(*bounds) for bounds in pairwise(run_offsets(values).tolist())]


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end of the last run."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], boundaries, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets. Empty segments sum to zero."""
    is_non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(is_non_empty), *values.shape[1:]), values.dtype)
    sums[is_non_empty] = np.add.reduceat(values, offsets[:-1][is_non_empty])
    return sums


def sort_and_deduplicate_segments(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each segment of ``values`` in place; return the deduplicated segments and their offsets."""
    for segment in np.split(values, offsets[1:-1]):
        segment.sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``values`` between consecutive offsets."""
    entry_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    offsets_buffer = pa.array(offsets * entry_bytes, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(values.tobytes())
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the byte offset of each entry."""
    if len(strings) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no key spans two batches."""
    buffered = []
    for batch in filter(len, batches):
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (buffered and buffered[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace; return the flattened words and each text's offset into them."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading eight bytes at a time."""
    data, offsets = get_bytes_and_offsets(words)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    position, remaining = offsets[:-1], np.diff(offsets)

    def read_chunk() -> np.ndarray:
        return uint64_view[position] << (8 * np.maximum(8 - remaining, 0)).astype(
            np.uint64
        )

    hashes = mix64(read_chunk() + remaining.astype(np.uint64) * _HASH_MULTIPLIER)
    active = np.arange(len(words))
    while len(unfinished := np.flatnonzero(remaining > 8)):
        active, position, remaining = (
            active[unfinished],
            position[unfinished] + 8,
            remaining[unfinished] - 8,
        )
        hashes[active] = mix64(hashes[active] + read_chunk())
    return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive entries."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + num_ngrams]
    return mix64(combined)
