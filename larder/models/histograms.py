"""Executor-side boosting steps: routing rows through trees and building gradient histograms."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from larder.columns import CLASSES, LABEL
from larder.functions.arrays import to_matrix
from larder.models.base import softmax
from larder.models.binning import to_bins
from larder.models.trees import LAST_BIN, TreeEnsemble
from larder.operators.sampling import ticket

# Hessians (weights) and gradients are integer multiples of 1 / FIXED_POINT_SCALE. Both sums for a
# block can be packed into one 64-bit integer.
FIXED_POINT_SCALE = 2**14
_BLOCK_ROWS = 2**16
# For this many rows, both sums fit exactly in one double, with the hessian in the low bits.
_CACHE_BLOCK_ROWS = 2**13 - 1
_WEIGHT_BITS = 25


class GradientHistogram(NamedTuple):
    """Sparse hessian and gradient sums by feature, node and bin, plus the holdout loss.

    Most bins of a deep node are empty, so ``filled`` is a bitmap with one bit per feature, node
    and bin, and ``amounts`` stores the sums for the non-empty bins only.
    """

    shape: tuple[int, int, int]
    filled: np.ndarray
    amounts: np.ndarray
    holdout_loss: int

    @classmethod
    def of(cls, bin_sums: np.ndarray, holdout_loss: int) -> GradientHistogram:
        """Build from dense hessian and gradient sums with shape (features, nodes, bins, 2)."""
        pairs = bin_sums.reshape(-1, 2)
        is_nonempty = pairs[:, 0] != 0
        values = pairs.take(np.flatnonzero(is_nonempty), axis=0)
        if values.itemsize > 4 and np.abs(values).max(initial=0) < 2**31:
            values = values.astype(np.int32)
        return cls(bin_sums.shape[:3], np.packbits(is_nonempty), values, holdout_loss)


def merged(parts: Iterable[GradientHistogram]) -> tuple[np.ndarray | None, int]:
    """Merge ``parts`` into dense bin sums and a total loss; return ``(None, 0)`` if empty."""
    bin_sums, loss = None, 0
    for part in parts:
        bin_sums = (
            np.zeros((*part.shape, 2), np.int64) if bin_sums is None else bin_sums
        )
        indices = np.flatnonzero(np.unpackbits(part.filled).view(bool))
        for stat in range(2):
            np.add.at(
                bin_sums.reshape(-1, 2)[:, stat],
                indices,
                part.amounts[:, stat].astype(np.int64),
            )
        loss += part.holdout_loss
    return bin_sums, loss


class Block(NamedTuple):
    """A batch of binned examples and their training state for the current round.

    ``bins`` has shape (features, rows). ``margins``, ``weights`` (hessians) and ``gradients`` have
    shape (classes, rows); the last two are zero for rows outside the tree's sample. The state is
    constant within a round, since each row's node assignment is cheap to recompute.
    """

    bins: np.ndarray
    labels: np.ndarray
    tickets: np.ndarray
    margins: np.ndarray
    weights: np.ndarray | None = None
    gradients: np.ndarray | None = None
    holdout_loss: int = 0

    def at_roots(
        self,
        finished: TreeEnsemble,
        round_no: int,
        row_share: float,
        holdout_share: float,
    ) -> Block:
        """Add the previous round's leaf values to the margins, and start a new round."""
        margins = self.margins.copy()
        for tree, leaf_values in enumerate(finished.value):
            leaves = np.zeros(len(self.labels), np.uint8)
            for node, row_mask in self._nodes(
                finished, tree, finished.depth, leaves == 0
            ):
                leaves += row_mask.view(np.uint8) * np.uint8(
                    node + 1 - len(leaf_values)
                )
            margins[tree] += leaf_values.take(leaves)
        probs = softmax(margins)
        one_hot = self.labels == np.array(CLASSES, np.int8)[:, None]
        is_holdout = self._drawn(0, holdout_share)
        loss = np.ceil(
            -np.log(probs[one_hot & is_holdout] + 1e-300) * FIXED_POINT_SCALE
        ).sum()

        hessians, gradients = np.zeros((2, *margins.shape), np.int16)
        for tree, prob in enumerate(probs):
            is_sampled = (
                self._drawn(round_no * len(CLASSES) + tree + 1, row_share) & ~is_holdout
            )
            gradients[tree] = (
                np.rint((prob - one_hot[tree]) * FIXED_POINT_SCALE) * is_sampled
            )
            hessians[tree] = (
                np.ceil(prob * (1 - prob) * FIXED_POINT_SCALE).clip(min=1) * is_sampled
            )
        return Block(
            self.bins,
            self.labels,
            self.tickets,
            margins,
            hessians,
            gradients,
            int(loss),
        )

    def root_sums(self, bins: int) -> np.ndarray:
        """Sum the root hessians and gradients by feature, tree and bin, in one pass over the bins.

        Trees are paired as the real and imaginary parts of a complex number, so that each addition
        updates two trees.
        """
        row_stats = self.gradients * 2.0**_WEIGHT_BITS + self.weights
        paired = np.empty((len(row_stats) // 2, len(self.labels)), np.complex128)
        paired.real, paired.imag = np.split(row_stats, 2)
        bin_sums = np.zeros((len(self.bins), len(row_stats), bins, 2), np.int32)
        for start in range(0, len(self.labels), _CACHE_BLOCK_ROWS):
            chunk = slice(start, start + _CACHE_BLOCK_ROWS)
            chunk_sums = np.zeros((len(self.bins), len(paired), bins), np.complex128)
            for histograms, values in zip(chunk_sums, self.bins[:, chunk], strict=True):
                bin_indices = values.astype(np.intp)
                for histogram, pair_stats in zip(
                    histograms, paired[:, chunk], strict=True
                ):
                    np.add.at(histogram, bin_indices, pair_stats)
            packed = np.hstack([chunk_sums.real, chunk_sums.imag]).astype(np.int64)
            bin_sums[..., 0] += packed & (2**_WEIGHT_BITS - 1)
            bin_sums[..., 1] += packed >> _WEIGHT_BITS
        return bin_sums

    def sums(
        self, growing: TreeEnsemble, wanted: list[tuple[int, int]], bins: int
    ) -> np.ndarray:
        """Sum the hessians and gradients by feature, (tree, node) pair in ``wanted``, and bin."""
        masks = [{0: hessian > 0} for hessian in self.weights]
        rows, row_stats, offsets = [], [], []
        for slot, (tree, node) in enumerate(wanted):
            hessian, gradient = self.weights[tree], self.gradients[tree]
            rows.append(
                indices := np.flatnonzero(self._mask(growing, tree, node, masks[tree]))
            )
            row_stats.append(
                (gradient.take(indices).astype(np.int64) << 32) + hessian.take(indices)
            )
            offsets.append(np.full(len(indices), slot * bins))
        rows, row_stats, offsets = map(np.concatenate, (rows, row_stats, offsets))

        packed = np.zeros((len(self.bins), len(wanted) * bins), np.int64)
        for start in range(0, len(rows), _CACHE_BLOCK_ROWS):
            chunk = slice(start, start + _CACHE_BLOCK_ROWS)
            indices = rows[chunk]
            chunk_offsets = offsets[chunk]
            chunk_stats = row_stats[chunk]
            for histogram, values in zip(packed, self.bins, strict=True):
                np.add.at(
                    histogram,
                    chunk_offsets + values.take(indices, mode="clip"),
                    chunk_stats,
                )
        unpacked = packed.astype("<i8", copy=False).view("<i4")
        return unpacked.reshape(len(self.bins), len(wanted), bins, 2)

    def _drawn(self, stream: int, fraction: float) -> np.ndarray:
        if not 0 < fraction < 1:
            return np.full(len(self.tickets), fraction >= 1)
        return _deterministic_uniform(self.tickets, np.uint64([stream]))[0] < fraction

    def _mask(
        self, trees: TreeEnsemble, tree: int, node: int, masks: dict[int, np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the root's rows that reach ``node``, caching its path in ``masks``."""
        if node not in masks:
            parent, is_right = divmod(node - 1, 2)
            values = self.bins[trees.feature[tree, parent]]
            threshold = trees.last_left[tree, parent]
            branch_mask = values > threshold if is_right else values <= threshold
            masks[node] = self._mask(trees, tree, parent, masks) & branch_mask
        return masks[node]

    def _nodes(
        self,
        trees: TreeEnsemble,
        tree: int,
        levels: int,
        row_mask: np.ndarray,
        node: int = 0,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each node ``levels`` below ``node``, with the subset of ``row_mask`` it gets."""
        if levels == 0:
            yield node, row_mask
            return
        if (last_left := trees.last_left[tree, node]) < LAST_BIN:
            right_mask = row_mask & (self.bins[trees.feature[tree, node]] > last_left)
            yield from self._nodes(trees, tree, levels - 1, right_mask, 2 * node + 2)
            row_mask = row_mask ^ right_mask
        yield from self._nodes(trees, tree, levels - 1, row_mask, 2 * node + 1)


def to_block_rdd(
    examples: DataFrame, edges: np.ndarray, priors: np.ndarray, seed: int
) -> RDD:
    """Convert the examples to an RDD of blocks, avoiding query planning on hundreds of passes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, labels, row_hashes = batch.columns
            arrays = (
                to_bins(to_matrix(features), edges).T,
                labels.to_numpy(),
                row_hashes.to_numpy(),
            )
            yield pa.record_batch(
                [[array.tobytes()] for array in arrays], Block._fields[:3]
            )

    def unpack(packed_rows: Iterable[Row]) -> Iterator[Block]:
        columns = [b"".join(parts) for parts in zip(*packed_rows, strict=True)] or [
            b""
        ] * 3
        bins, labels, row_hashes = map(
            np.frombuffer, columns, (np.uint8, np.int8, np.uint64)
        )
        bins = bins.reshape(len(labels), len(edges))
        for start in range(0, len(labels), _BLOCK_ROWS):
            chunk = slice(start, start + _BLOCK_ROWS)
            margins = np.repeat(priors[:, None], len(labels[chunk]), axis=1)
            yield Block(
                np.ascontiguousarray(bins[chunk].T),
                labels[chunk],
                row_hashes[chunk],
                margins,
            )

    label = col(LABEL).cast("byte")
    input_df = examples.select("features", label, ticket("example_id", "rows", seed))
    packed_df = input_df.mapInArrow(pack, "bins binary, labels binary, tickets binary")
    return packed_df.rdd.mapPartitions(unpack)


def _deterministic_uniform(row_hashes: np.ndarray, streams: np.ndarray) -> np.ndarray:
    """Return a value in [0, 1) per stream and row that depends only on that pair (SplitMix64)."""
    mixed = row_hashes + streams[:, None] * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed >> 11).view(np.int64) * 2.0**-53
