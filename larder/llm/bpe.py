"""Byte-pair encoding and decoding with a tokenizer file in the JSON format of ``tokenizers``.

Merges are applied once per distinct word in a block of texts. Short words are vectorized as the
rows of two contiguous arrays: their token ids, and the merge rank of each adjacent token pair.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from larder.llm import batches
from larder.sources import workspace

SHORT_WORD_BYTES = 64

_NO_MERGE = np.iinfo(np.uint32).max
_IDS_PER_BATCH = 1 << 20

# Default byte-level pre-tokenization pattern, used unless the tokenizer file defines its own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}


class MergeTable:
    """BPE merge rules mapping token id pairs to merged ids, applied by lowest rank, then leftmost."""

    def __init__(self, merge_rules: np.ndarray):
        self._pairs = pd.Index(merge_rules[:, 0] << 32 | merge_rules[:, 1])
        self._merged = merge_rules[:, 2].astype(np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )

    def apply(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply merges in place to the words delimited by ``offsets``; return their token counts."""
        lengths = np.diff(offsets)
        counts = lengths.copy()
        initial_ranks = self.ranks(tokens, np.roll(tokens, -1))
        initial_ranks[offsets[1:] - 1] = _NO_MERGE

        # Each merge shortens a word by one token, so it is batched with the next shorter words.
        word_indices = np.zeros(0, np.int64)
        active_tokens = tokens[:0]
        ranks = initial_ranks[:0]
        for width in range(min(lengths.max(initial=0), SHORT_WORD_BYTES), 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            positions = offsets[new_indices, None] + np.arange(width)
            word_indices = np.concatenate([word_indices, new_indices])
            active_tokens = np.concatenate(
                [active_tokens.reshape(-1, width), tokens[positions]]
            )
            ranks = np.concatenate([ranks.reshape(-1, width), initial_ranks[positions]])

            best = ranks.argmin(axis=1)
            is_done = ranks[np.arange(len(word_indices)), best] == _NO_MERGE
            tokens[offsets[word_indices[is_done], None] + np.arange(width)] = (
                active_tokens[is_done]
            )
            counts[word_indices[is_done]] = width
            word_indices = word_indices[~is_done]
            active_tokens, ranks = self._delete_boundaries(
                active_tokens[~is_done], ranks[~is_done], best[~is_done]
            )

        for index in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            merged = self._merge_long(
                tokens[offsets[index] : offsets[index + 1]].tolist()
            )
            tokens[offsets[index] : offsets[index] + len(merged)], counts[index] = (
                merged,
                len(merged),
            )
        return counts

    def _delete_boundaries(
        self, tokens: np.ndarray, ranks: np.ndarray, column: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """In each row, merge the token at ``column`` with the next and recompute adjacent ranks."""
        rows = np.arange(len(tokens))
        width = tokens.shape[1]
        tokens = tokens.ravel()
        ranks = ranks.ravel()
        positions = rows * width + column
        tokens[positions + 1] = self._merged[ranks[positions]]
        tokens = np.delete(tokens, positions)
        ranks = np.delete(ranks, positions)
        positions = positions - rows
        stale = np.concatenate(
            [positions[column > 0] - 1, positions[column < width - 2]]
        )
        ranks[stale] = self.ranks(tokens[stale], tokens[stale + 1])
        return tokens, ranks

    def _merge_long(self, tokens: list[int | None]) -> list[int]:
        """Apply merges to a long word using a heap, since scanning is quadratic in word length."""
        prev_index = list(range(-1, len(tokens)))
        next_index = list(range(1, len(tokens) + 1))
        tokens.append(None)

        def get_rank(left: int) -> int:
            if tokens[left] is None or tokens[next_index[left]] is None:
                return _NO_MERGE
            pair = tokens[left] << 32 | tokens[next_index[left]]
            return self._pairs.get_loc(pair) if pair in self._pairs else _NO_MERGE

        heap = sorted((get_rank(left), left) for left in range(len(next_index)))
        while heap[0][0] != _NO_MERGE:
            rank, left = heapq.heappop(heap)
            if get_rank(left) == rank:
                right = next_index[left]
                tokens[left], tokens[right] = int(self._merged[rank]), None
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                for position in (prev_index[left], left):
                    heapq.heappush(heap, (get_rank(position), position))
        return [token for token in tokens if token is not None]


class Tokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix. Other types are rejected.

    No special tokens are added, but any that appear literally in a text are encoded as special
    tokens. Letters and combining marks follow Python's Unicode tables, which may differ from those
    of the ``tokenizers`` library for recently added characters.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        flags = ("single_word", "lstrip", "rstrip")
        if any(map(model.get, unsupported)) or any(
            t[flag] for t in added_tokens for flag in flags
        ):
            raise ValueError(f"{path} uses options that are not supported")
        self._read_splitting(config)

        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merge_rules = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs
        ]
        self._merges = MergeTable(np.array(merge_rules).reshape(-1, 3))
        alphabet = _bytes_to_unicode()
        self._byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocabulary[char + suffix] for char in alphabet], np.int32
        )

        self._special = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(map(regex.escape, self._special), key=len, reverse=True)
        self._special_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")

        self._decodes_bytes = config["decoder"] is not None
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = [b""] * (max([*vocabulary.values(), *self._special.values()]) + 1)
        for token, token_id in (vocabulary | self._special).items():
            is_byte_level = self._decodes_bytes and all(
                char in char_to_byte for char in token
            )
            id_to_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        self._spelled = pa.array(id_to_bytes, pa.binary())

    def encode(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the ``token_ids`` column. Null text is treated as empty.

        Each row is encoded independently, without truncation.
        """
        schema = "token_ids array<int>"
        return batches.with_text_columns(
            df, text, schema, lambda texts: [self.to_ids(texts)]
        )

    def decode(self, df: DataFrame, token_ids_col: str = "token_ids") -> DataFrame:
        """Add or replace the ``decoded`` column. Null and unknown ids are skipped."""
        workspace.init_workspace(df.sparkSession)

        @arrow_udf("string")
        def decode_ids(ids: pa.Array) -> pa.Array:
            sizes = pc.list_value_length(ids).fill_null(0).to_numpy() + 1
            batch_slices = batches.slices_by_size(sizes, _IDS_PER_BATCH)
            return pa.concat_arrays(
                [self.to_texts(ids[batch]) for batch in batch_slices]
            )

        return df.withColumn("decoded", decode_ids(token_ids_col))

    def round_trip(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Run ``encode`` and ``decode`` in a single Python UDF."""

        def encode_and_decode(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
            ids = self.to_ids(texts)
            return ids, self.to_texts(ids)

        schema = "token_ids array<int>, decoded string"
        return batches.with_text_columns(df, text, schema, encode_and_decode)

    def to_ids(self, texts: pa.Array) -> pa.Array:
        chunks, offsets = texts, np.arange(len(texts) + 1)
        if self._drops_spaces:
            chunks, offsets = batches.split_words(texts)
        chunks = chunks.dictionary_encode()
        word_lists = self._split(chunks.dictionary)
        words = word_lists.flatten().dictionary_encode()
        chunk_tokens = _concat_selected_lists(
            self._word_ids(words.dictionary), words.indices, word_lists.offsets
        )
        return _concat_selected_lists(chunk_tokens, chunks.indices, offsets)

    def to_texts(self, ids: pa.Array) -> pa.Array:
        """Decode token ids via their bytes, or join tokens with spaces if the file has no decoder."""
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self._spelled))
        offsets = batches.sizes_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        offsets -= np.searchsorted(np.flatnonzero(~is_known), offsets)
        tokens = batches.to_list_array(self._spelled.take(flat_ids[is_known]), offsets)
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _read_splitting(self, config: dict) -> None:
        match _get_stage_steps(config["pre_tokenizer"], "pretokenizers"):
            case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
                self._pattern = regex.compile(_BYTE_LEVEL_PATTERN)
            case [
                {
                    "type": "Split",
                    "pattern": {"Regex": word_pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]:
                self._pattern = regex.compile(word_pattern)
            case other:
                raise ValueError(f"unsupported pre-tokenizer: {other}")
        self._drops_spaces = not regex.search(
            r"\s", "".join(self._pattern.findall(" a 1 ! \n"))
        )

        supported = {
            "NFC": partial(unicodedata.normalize, "NFC"),
            "Lowercase": _lowercase_per_char,
        }
        self._normalizers = []
        for step in _get_stage_steps(config["normalizer"], "normalizers"):
            if step["type"] in supported:
                self._normalizers.append(supported[step["type"]])
            elif not (step == _COLLAPSE_WHITESPACE_NORMALIZER and self._drops_spaces):
                raise ValueError(f"unsupported normalizer: {step}")

    def _split(self, chunks: pa.Array) -> pa.Array:
        """Pre-tokenize each chunk into words. Special tokens are extracted before normalization."""
        texts = chunks.to_numpy(zero_copy_only=False)
        word_lists = self._plain_words(texts)
        special_token_rows = (
            np.flatnonzero(pc.match_substring(chunks, token)) for token in self._special
        )
        for row in set().union(*special_token_rows):
            word_lists[row] = []
            for index, part in enumerate(self._special_pattern.split(texts[row])):
                word_lists[row] += [part] if index % 2 else self._plain_words([part])[0]
        return pa.array(word_lists, pa.list_(pa.string()))

    def _plain_words(self, texts) -> list[list[str]]:
        for normalize in self._normalizers:
            texts = map(normalize, texts)
        return list(map(self._pattern.findall, texts))

    def _word_ids(self, words: pa.Array) -> pa.Array:
        data, offsets = batches.get_bytes_and_offsets(words)
        tokens = self._byte_ids[data]
        last_positions = offsets[1:] - 1
        tokens[last_positions] = self._last_byte_ids[data[last_positions]]
        counts = self._merges.apply(tokens, offsets)
        for token, token_id in self._special.items():
            if (word_index := pc.index(words, token).as_py()) >= 0:
                tokens[offsets[word_index]], counts[word_index] = token_id, 1
        merged_tokens = tokens[batches.concat_ranges(offsets[:-1], counts)]
        return batches.to_list_array(merged_tokens, batches.sizes_to_offsets(counts))


def _concat_selected_lists(
    lists: pa.Array, indices: pa.Array, offsets: np.ndarray | pa.Array
) -> pa.Array:
    """Select the lists at ``indices`` and concatenate those between consecutive offsets."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)


def _get_stage_steps(stage: dict | None, key: str) -> list[dict]:
    return stage.get(key, [stage]) if stage else []


def _lowercase_per_char(text: str) -> str:
    """Lowercase each character independently, without the final-sigma rule of ``str.lower``."""
    return text.replace("Σ", "σ").lower()


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its own character if visible, else to the next free code point from U+0100."""
    fallback_code_points = iter(range(256, 512))
    visible = {*range(33, 127), *range(161, 256)} - {173}
    return [
        chr(byte if byte in visible else next(fallback_code_points))
        for byte in range(256)
    ]
