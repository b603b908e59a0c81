"""Subtrees of a corpus's word-level suffix tree, truncated at the minimum duplicate length.

Each word is hashed to a symbol from a small alphabet, so a root-to-leaf path fits in an integer and
leaves sort numerically. Different words can collide on a symbol, so each leaf also has a
fingerprint (``seal``): a 64-bit hash of the actual words on its path, which serves as the tree's
final branching level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from larder.llm import batches

PATH_BITS = 52


class Leaves(NamedTuple):
    path: np.ndarray
    seal: np.ndarray
    doc: np.ndarray

    def take(self, selection: np.ndarray) -> Leaves:
        return Leaves(*(column[selection] for column in self))


class Suffixes:
    """The suffixes with at least ``depth`` words in a block of texts, in input order."""

    def __init__(self, texts: pa.Array, depth: int):
        words, offsets = batches.split_words(texts)
        self.depth = depth
        self.counts = np.maximum(np.diff(offsets) - depth + 1, 0)
        self._starts = batches.concat_ranges(offsets[:-1], self.counts)
        self._hashes = batches.hash_words(words)

    def paths(self) -> np.ndarray:
        symbol_bits, path_length = _path_encoding_params(self.depth)
        symbols = self._hashes >> (64 - symbol_bits)
        num_windows = max(len(self._hashes) - self.depth + 1, 0)
        paths = np.zeros(num_windows, np.uint64)
        for offset in range(path_length):
            paths <<= symbol_bits
            paths |= symbols[offset : offset + num_windows]
        return paths[self._starts] << (PATH_BITS - symbol_bits * path_length)

    def seals(self) -> np.ndarray:
        return batches.hash_ngrams(self._hashes, self.depth)[self._starts]


class Subtree:
    """A subtree stored as sorted leaves and a longest common prefix (LCP) array, ``fork_depths``.

    An internal node at depth ``d`` is a maximal run of leaves with a common prefix of at least ``d``.
    """

    def __init__(self, leaves: Leaves, depth: int):
        self.leaves, self.depth = leaves, depth
        self.order = np.argsort(leaves.path)
        paths = leaves.path[self.order]
        fingerprints = leaves.seal[self.order]
        same_path = paths[1:] == paths[:-1]

        colliding_paths = np.unique(
            paths[1:][same_path & (fingerprints[1:] != fingerprints[:-1])]
        )
        start, end = (
            np.searchsorted(paths, colliding_paths, side) for side in ("left", "right")
        )
        collisions = batches.concat_ranges(start, end - start)
        by_fingerprint = collisions[
            np.lexsort((fingerprints[collisions], paths[collisions]))
        ]
        self.order[collisions], fingerprints[collisions] = (
            self.order[by_fingerprint],
            fingerprints[by_fingerprint],
        )

        _, xor_bit_lengths = np.frexp((paths[1:] ^ paths[:-1]).astype(np.float64))
        self.fork_depths = np.zeros(len(paths), np.int32)
        self.fork_depths[1:] = (PATH_BITS - xor_bit_lengths) // _path_encoding_params(
            depth
        )[0]
        np.minimum(self.fork_depths, depth - 1, out=self.fork_depths)
        self.fork_depths[1:][
            same_path & (fingerprints[1:] == fingerprints[:-1])
        ] = depth

    def deep_nodes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first leaf and leaf count of each full-depth internal node (a repeated window)."""
        boundaries = np.append(
            np.flatnonzero(self.fork_depths < self.depth), len(self.order)
        )
        sizes = np.diff(boundaries)
        return boundaries[:-1][sizes > 1], sizes[sizes > 1]

    def judge(self) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks of the original and the duplicate leaves, in input order.

        Under each full-depth node, one leaf from the document with the smallest id is the original,
        and leaves from other documents are duplicates. Leaves under no such node are originals.
        """
        first_leaves, sizes = self.deep_nodes()
        repeated_leaves = self.order[batches.concat_ranges(first_leaves, sizes)]
        doc_ids = self.leaves.doc[repeated_leaves]
        starts = batches.sizes_to_offsets(sizes)[:-1]
        is_later_doc = doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)
        min_doc_indices = np.flatnonzero(~is_later_doc)

        is_original = np.ones(len(self.order), bool)
        is_duplicate = np.zeros(len(self.order), bool)
        is_original[repeated_leaves] = False
        is_original[
            repeated_leaves[min_doc_indices[np.searchsorted(min_doc_indices, starts)]]
        ] = True
        is_duplicate[repeated_leaves[is_later_doc]] = True
        return is_original, is_duplicate


def _path_encoding_params(depth: int) -> tuple[int, int]:
    """Return the number of bits per symbol and of symbols per path."""
    return max(PATH_BITS // depth, 1), min(depth, PATH_BITS)
