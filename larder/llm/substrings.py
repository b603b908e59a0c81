"""Substring deduplication across documents, using a suffix tree partitioned by prefix.

1. Count suffixes by prefix. Prefixes too large for one task are extended and recounted; adjacent
   small ones are packed into one group.
2. Build a local tree for each block of texts and emit one leaf per distinct passage. This map-side
   deduplication limits skew: even a very common passage adds only one leaf per block to its group.
3. Build each group's subtree. Internal nodes at full depth are repeated passages, and their leaves
   outside the document with the smallest id are duplicates.
4. Join the duplicates back to their documents and merge overlapping ones into maximal spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from larder.llm import batches
from larder.llm.staging import materialize
from larder.llm.suffix_tree import PATH_BITS, Leaves, Subtree, Suffixes
from larder.sources import workspace

_MAX_BITS_PER_PASS = 12

# A packet holds the serialized leaves for one group or, if ``path`` is null, the duplicates for one
# bucket of documents. ``address`` is the group or bucket id; ``seal`` holds the fingerprints.
_PACKET_SCHEMA = "address long, path binary, seal binary, doc binary"
_RESULT_SCHEMA = """id long, n_words long, n_removed long,
    spans array<struct<start long, end long>>, kept_text string"""


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for substring deduplication.

    ``window`` is the minimum duplicate length in words. The other settings never affect the result.

    A task holds a subtree of ``group_leaves`` leaves, at about 120 bytes each. Groups are processed
    in ``waves``: each wave rescans the texts and shuffles its share of 17 bytes per word. If a wave
    has more than ``wave_tasks`` groups, a task processes several sequentially.
    """

    window: int = 13
    group_leaves: int = 1_000_000
    waves: int = 2
    wave_tasks: int = 32_768


class PartitionPlan(NamedTuple):
    """The groups' path range boundaries and the number of hash buckets for duplicates.

    ``bounds`` holds each group's lower bound, followed by the exclusive upper bound of all paths.
    """

    bounds: np.ndarray
    buckets: int


def remove_duplicate_substrings(
    docs: DataFrame,
    config: SubstringDedupConfig = SubstringDedupConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every window of words that also occurs in a document with a smaller id.

    Returns each row's id, ``n_words``, ``n_removed``, the maximal removed ``spans`` (zero-based word
    offsets, end exclusive) and ``kept_text``, the remaining words joined by single spaces. Words are
    split on ASCII whitespace; null text has none. Windows are matched against the original input.
    Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching. Other columns are ignored. Windows are equal if 116 hash bits match.
    """
    workspace.init_workspace(docs.sparkSession)
    df = docs.select(col(doc_id).cast("long").alias("id"), col(text).alias("text"))
    valid_df = df.filter("id IS NOT NULL")
    plan = plan_prefix_partitions(valid_df, config)
    num_groups = len(plan.bounds) - 1
    waves = np.array_split(np.arange(num_groups), min(config.waves, num_groups))
    duplicates_df = reduce(
        DataFrame.union,
        (_find_duplicate_windows(valid_df, config, plan, w) for w in waves),
    )

    bucketed_df = duplicates_df.repartition("address").sortWithinPartitions("address")
    fingerprints_df = bucketed_df.mapInArrow(
        _collect_fingerprints_per_document, "id long, seals binary"
    )
    joined_df = df.join(fingerprints_df.hint("shuffle_hash"), "id", "left")
    return joined_df.mapInArrow(
        partial(_remove_duplicate_spans, config.window), _RESULT_SCHEMA
    ).withColumnRenamed("id", doc_id)


def plan_prefix_partitions(
    rows: DataFrame, config: SubstringDedupConfig
) -> PartitionPlan:
    """Range-partition the tree into groups of adjacent prefixes that each fit in one task.

    Each pass extends the oversized prefixes by a number of bits that depends on their size, and
    recounts their suffixes. Only these counts, a few per group, are collected to the driver.
    """
    final_prefixes, total_suffixes = [], 0
    prefix_starts, free_bits, steps = np.array([[0], [PATH_BITS], [_MAX_BITS_PER_PASS]])
    while len(prefix_starts):
        count_prefixes = partial(
            _count_prefixes, config.window, prefix_starts, free_bits, steps
        )
        counts_df = rows.select("text").mapInArrow(
            count_prefixes, "least long, leaves long, suffixes long"
        )
        totals = (
            counts_df.groupBy("least")
            .sum("leaves", "suffixes")
            .toArrow()
            .sort_by("least")
        )
        child_starts, leaf_counts, suffix_counts = (
            column.to_numpy() for column in totals
        )
        total_suffixes = total_suffixes or int(suffix_counts.sum())
        free_bits = (free_bits - steps)[
            np.searchsorted(prefix_starts, child_starts, "right") - 1
        ]
        is_final = (leaf_counts <= config.group_leaves) | (free_bits == 0)
        final_prefixes.append(
            np.column_stack([child_starts[is_final], leaf_counts[is_final]])
        )
        prefix_starts = child_starts[~is_final]
        free_bits = free_bits[~is_final]
        bits_needed = np.frexp(leaf_counts[~is_final] / config.group_leaves)[1] + 1
        steps = np.minimum(bits_needed, free_bits).clip(max=_MAX_BITS_PER_PASS)

    prefix_table = np.concatenate(final_prefixes)
    prefix_starts, leaf_counts = prefix_table[np.argsort(prefix_table[:, 0])].T
    leaf_offsets = batches.sizes_to_offsets(leaf_counts)
    group_starts = [0]
    while group_starts[-1] < len(leaf_counts):
        group_end = (
            np.searchsorted(
                leaf_offsets,
                leaf_offsets[group_starts[-1]] + config.group_leaves,
                "right",
            )
            - 1
        )
        group_starts.append(max(group_end, group_starts[-1] + 1))
    bounds = np.array(
        [0, *prefix_starts[group_starts[1:-1]], 1 << PATH_BITS], np.uint64
    )
    return PartitionPlan(bounds, total_suffixes // config.group_leaves + 1)


def _iter_text_blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[block]
        for batch in rows
        for block in batches.text_block_slices(batch["text"])
    )


def _count_prefixes(
    window: int,
    least: np.ndarray,
    free_bits: np.ndarray,
    steps: np.ndarray,
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the lower bound, distinct path count and suffix count per block and extended prefix."""
    for block in _iter_text_blocks(rows):
        paths = np.sort(Suffixes(block["text"], window).paths().view(np.int64))
        start, end = np.searchsorted(paths, [least, least + (1 << free_bits)])
        paths = paths[batches.concat_ranges(start, end - start)]
        shift = np.repeat(free_bits - steps, end - start)
        prefixes = paths >> shift << shift
        offsets = batches.run_offsets(prefixes)
        distinct_offsets = np.searchsorted(batches.run_offsets(paths), offsets)
        counts = {"leaves": np.diff(distinct_offsets), "suffixes": np.diff(offsets)}
        yield pa.record_batch({"least": prefixes[offsets[:-1]], **counts})


def _find_duplicate_windows(
    rows: DataFrame, config: SubstringDedupConfig, plan: PartitionPlan, wave: np.ndarray
) -> DataFrame:
    """Return packets of the duplicate windows in the prefix groups listed in ``wave``."""
    lowest, end = plan.bounds[[wave[0], wave[-1] + 1]]
    packets_df = rows.mapInArrow(
        partial(_emit_leaf_packets, config.window, plan, lowest, end), _PACKET_SCHEMA
    )
    num_tasks = min(len(wave), config.wave_tasks)
    partitioned_df = packets_df.repartitionById(
        num_tasks, pmod("address", lit(num_tasks)).cast("int")
    )
    if num_tasks < len(wave):
        partitioned_df = partitioned_df.sortWithinPartitions("address")
    return materialize(
        partitioned_df.mapInArrow(
            partial(_find_duplicates_in_subtrees, config.window, plan.buckets),
            _PACKET_SCHEMA,
        )
    )


def _emit_leaf_packets(
    window: int,
    plan: PartitionPlan,
    lowest: int,
    end: int,
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in _iter_text_blocks(rows):
        suffixes = Suffixes(block["text"], window)
        paths = suffixes.paths()
        doc_ids = np.repeat(block["id"].to_numpy(), suffixes.counts)
        in_wave = np.flatnonzero((paths >= lowest) & (paths < end))
        leaves = Leaves(paths, suffixes.seals(), doc_ids).take(in_wave)
        originals, duplicates = map(leaves.take, Subtree(leaves, window).judge())
        yield _pack_leaves(
            np.searchsorted(plan.bounds, originals.path, "right") - 1, originals
        )
        yield _pack_duplicates(duplicates, plan.buckets)


def _find_duplicates_in_subtrees(
    window: int, buckets: int, packets: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the duplicates in each group, passing through those already found map-side.

    Each group's packets must be contiguous in the input.
    """

    def find_group_duplicates(columns: list[bytearray]) -> pa.RecordBatch:
        leaves = Leaves(*map(np.frombuffer, columns, (np.uint64, np.uint64, np.int64)))
        return _pack_duplicates(
            leaves.take(Subtree(leaves, window).judge()[1]), buckets
        )

    current_group, buffers = None, []
    for batch in packets:
        yield batch.filter(batch["path"].is_null())
        leaf_packets = batch.filter(batch["path"].is_valid())
        group_ids = leaf_packets["address"].to_numpy()
        for run in batches.equal_value_slices(group_ids):
            if group_ids[run.start] != current_group:
                if buffers:
                    yield find_group_duplicates(buffers)
                current_group = group_ids[run.start]
                buffers = [bytearray() for _ in Leaves._fields]
            for name, buffer in zip(Leaves._fields, buffers, strict=True):
                buffer += batches.get_bytes_and_offsets(leaf_packets[name][run])[0].data
    if buffers:
        yield find_group_duplicates(buffers)


def _pack_leaves(partition_keys: np.ndarray, leaves: Leaves) -> pa.RecordBatch:
    downcast_keys = partition_keys.astype(
        np.min_scalar_type(partition_keys.max(initial=0))
    )
    order = np.argsort(downcast_keys, kind="stable")
    offsets = batches.run_offsets(downcast_keys[order])
    packed_columns = [
        batches.to_binary_array(column, offsets) for column in leaves.take(order)
    ]
    return pa.record_batch(
        [partition_keys[order[offsets[:-1]]], *packed_columns],
        ["address", *Leaves._fields],
    )


def _pack_duplicates(duplicates: Leaves, buckets: int) -> pa.RecordBatch:
    bucket_ids = (batches.mix64(duplicates.doc.view(np.uint64)) % buckets).view(
        np.int64
    )
    packets = _pack_leaves(bucket_ids, duplicates)
    return packets.set_column(1, "path", pa.nulls(len(packets), pa.binary()))


def _collect_fingerprints_per_document(
    packets: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document id with the sorted, distinct fingerprints of its duplicate windows."""
    for batch in batches.rebatch_by_key(packets, "address"):
        for bucket in batches.equal_value_slices(batch["address"].to_numpy()):
            doc_ids = batches.get_bytes_and_offsets(batch["doc"][bucket])[0].view(
                np.int64
            )
            fingerprints = batches.get_bytes_and_offsets(batch["seal"][bucket])[0].view(
                np.uint64
            )
            order = np.argsort(doc_ids)
            offsets = batches.run_offsets(doc_ids[order])
            distinct = batches.to_binary_array(
                *batches.sort_and_deduplicate_segments(fingerprints[order], offsets)
            )
            yield pa.record_batch(
                {"id": doc_ids[order[offsets[:-1]]], "seals": distinct}
            )


def _remove_duplicate_spans(
    window: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_text_blocks(rows):
        words, offsets = batches.split_words(block["text"])
        row_indices, start, end = _merge_duplicate_spans(block, window)
        keep_mask = np.ones(len(words), bool)
        keep_mask[batches.concat_ranges(offsets[row_indices] + start, end - start)] = (
            False
        )

        span_offsets = np.searchsorted(row_indices, np.arange(len(block) + 1))
        removed_counts = batches.segment_sums(end - start, span_offsets)
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        kept_words = batches.to_list_array(
            words.filter(keep_mask), offsets - batches.sizes_to_offsets(removed_counts)
        )
        yield pa.record_batch(
            {
                "id": block["id"],
                "n_words": np.diff(offsets),
                "n_removed": removed_counts,
                "spans": batches.to_list_array(spans, span_offsets),
                "kept_text": pc.binary_join(kept_words, " "),
            }
        )


def _merge_duplicate_spans(
    block: pa.RecordBatch, window: int
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent duplicate windows; return each span's row, start and end."""
    matched_rows = np.flatnonzero(block["seals"].is_valid())
    suffixes = Suffixes(block["text"].take(matched_rows), window)
    fingerprints = suffixes.seals()
    offsets = batches.sizes_to_offsets(suffixes.counts)
    is_duplicate = np.zeros(len(fingerprints), bool)
    for index, packed in enumerate(block["seals"].take(matched_rows).to_pylist()):
        row_slice = slice(*offsets[index : index + 2])
        duplicates = np.frombuffer(packed, np.uint64)
        is_duplicate[row_slice] = (
            duplicates.take(
                np.searchsorted(duplicates, fingerprints[row_slice]), mode="clip"
            )
            == fingerprints[row_slice]
        )

    duplicate_indices = np.flatnonzero(is_duplicate)
    row_indices = np.searchsorted(offsets, duplicate_indices, "right") - 1
    start = duplicate_indices - offsets[row_indices]
    is_boundary = np.ones(len(duplicate_indices) + 1, bool)
    is_boundary[1:-1] = (np.diff(row_indices) > 0) | (np.diff(start) > window)
    return (
        matched_rows[row_indices[is_boundary[:-1]]],
        start[is_boundary[:-1]],
        start[is_boundary[1:]] + window,
    )
