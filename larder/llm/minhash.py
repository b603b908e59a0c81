"""Near-duplicate detection with MinHash LSH, verified by exact Jaccard similarity.

1. Compute a MinHash signature for every text in one pass, and deduplicate identical shingle sets.
2. Assign sets to the same bucket when their signatures match in a band.
3. Compare each set with a single partner, the most central set in its buckets. This connects a
   large cluster of near duplicates in linear time.
4. Within each bucket, compare the pairs that are still in different components, in tiles of
   bounded size. Bucket sizes are never capped, and only links that merge components are emitted.
   Buckets skewed by boilerplate are first pruned of sets that provably cannot link to any other.

Each comparison filters on signatures first and fetches texts only for the remaining candidates.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    make_valid_utf8,
    mode,
    row_number,
    struct,
    substring,
    xxhash64,
)

from larder.llm import batches
from larder.llm.components import connected_components
from larder.llm.staging import sort_merge_join, materialize
from larder.operators.ranking import first_per_group

_SHINGLES_PER_BLOCK = 1 << 15
_MIN_WEIGHT = 250
_SIGNATURE_MISS_RATE = 1e-7
# With at least this many chunks outside a bucket's largest component, counting its shingles is
# cheaper than comparing its tiles.
_LARGE_BUCKET_CHUNKS = 8

# A text is keyed by id and content hash, because one id can have several texts.
_TEXT_KEY_COLUMNS = ["id", "version"]


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their shingle sets is at least ``percent``. With
    32 bands of 5 rows, a pair at exactly 80% shares no bucket with probability 3e-6; at 85%, 7e-9.
    ``tile_shingles`` bounds the number of shingles a task holds for one side of a tile.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    seed: int = 0
    tile_shingles: int = 200_000

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching MinHash values; misses one in 10^7 pairs at the threshold."""
        n, p = self.hashes, self.percent / 100
        cdf = np.cumsum(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )
        return int(np.searchsorted(cdf, _SIGNATURE_MISS_RATE))

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return each shingle set's size, 128-bit digest and signature of 16-bit MinHash values."""
        shingles, offsets = self._distinct_shingles(texts)
        sums = [
            batches.segment_sums(x, offsets)
            for x in (shingles, batches.mix64(shingles))
        ]
        signatures = batches.mix64(self._minima(shingles >> 32, offsets)).astype(
            np.uint16
        )
        row_offsets = np.arange(len(texts) + 1)
        digests = batches.to_binary_array(np.column_stack(sums), row_offsets)
        return (
            np.diff(offsets),
            digests,
            batches.to_binary_array(signatures, row_offsets),
        )

    def shingle_hashes(self, texts: pa.Array) -> list[pa.Array]:
        shingles, offsets = self._distinct_shingles(texts)
        return [batches.to_list_array(shingles.view(np.int64), offsets)]

    def shingle_set(
        self, text: bytes, shingle_ids: dict[tuple[bytes, ...], int]
    ) -> int:
        """Return the exact shingles of a non-blank text as a bitset indexed by ``shingle_ids``."""
        words = text.lower().split()
        shifted = (
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        )
        ids = np.fromiter(
            map(shingle_ids.__getitem__, zip(*shifted, strict=False)), np.int64
        )
        return int.from_bytes(
            np.packbits(np.bincount(ids) > 0, bitorder="little"), "little"
        )

    def are_similar(self, a: int, b: int) -> bool:
        return 100 * (a & b).bit_count() >= self.percent * (a | b).bit_count()

    def _distinct_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = batches.split_words(pc.ascii_lower(texts))
        lengths = np.diff(offsets)
        padding = self.shingle_words - 1
        # Zero-pad each text so that a short one yields a single shingle of all its words.
        starts = offsets[:-1] + padding * np.arange(len(texts))
        padded = np.zeros(len(words) + padding * len(texts), np.uint64)
        padded[batches.concat_ranges(starts, lengths)] = batches.hash_words(words)
        counts = np.maximum(lengths - padding, lengths > 0)
        shingles = batches.hash_ngrams(padded, self.shingle_words)[
            batches.concat_ranges(starts, counts)
        ]
        return batches.sort_and_deduplicate_segments(
            shingles, batches.sizes_to_offsets(counts)
        )

    def _minima(self, keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return per-set minima of ``a * key + b`` mod 2^64; the upper half is a universal hash."""
        coefficients = np.random.default_rng(self.seed).integers(
            0, 2**64, (self.hashes, 2), np.uint64
        )
        sizes = np.diff(offsets)
        minima = np.zeros((len(sizes), self.hashes), np.uint64)
        non_empty = np.flatnonzero(sizes)
        for block in batches.slices_by_size(sizes[non_empty], _SHINGLES_PER_BLOCK):
            rows = non_empty[block]
            block_keys = keys[offsets[rows[0]] : offsets[rows[-1] + 1]]
            starts = offsets[rows] - offsets[rows[0]]
            hashed = np.empty_like(block_keys)
            block_minima = np.empty((self.hashes, len(rows)), np.uint64)
            for (a, b), out in zip(coefficients, block_minima, strict=True):
                np.multiply(block_keys, a, out=hashed)
                hashed += b
                np.minimum.reduceat(hashed, starts, out=out)
            minima[rows] = block_minima.T
        return minima


def find_near_duplicates(
    docs: DataFrame,
    method: MinHashConfig = MinHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (smallest connected id) and ``kept``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle forms
    a single shingle; a null or blank text has none and is never linked. Rows that share an id are
    treated as one document with several texts and share a component. A row with a null id is never
    linked, has no component and is kept. Other columns are ignored.
    """
    rows = docs.select(
        col(doc_id).cast("long").alias("id"),
        col(text).alias("text"),
        xxhash64(text).alias("version"),
    )
    schema = "n_shingles long, digest binary, signature binary"
    sketches = materialize(
        batches.with_text_columns(rows, "text", schema, method.sketch).drop("text")
    )

    linkable = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    distinct_sets = materialize(
        first_per_group(linkable, ["digest"], _TEXT_KEY_COLUMNS)
    )
    exact_matches = sort_merge_join(
        linkable, distinct_sets.selectExpr("digest", "id AS original"), "digest"
    )
    bucket_members = materialize(_find_bucket_collisions(distinct_sets, method))
    colliding_sets = sort_merge_join(
        distinct_sets.select(*_TEXT_KEY_COLUMNS, "signature"),
        bucket_members.select(_TEXT_KEY_COLUMNS),
        _TEXT_KEY_COLUMNS,
        "semi",
    )
    with_texts = rows.join(colliding_sets.hint("shuffle_hash"), _TEXT_KEY_COLUMNS)
    candidates = materialize(
        first_per_group(with_texts, _TEXT_KEY_COLUMNS, ["signature"])
    )

    initial_links = _find_verified_links(
        _central_pairs(bucket_members), candidates, method
    )
    components = connected_components(
        initial_links.union(exact_matches.select("id", "original"))
    )
    tiles = _tiles(
        _active_bucket_members(bucket_members, components, candidates, method)
    )
    remaining_links = materialize(_find_verified_links(tiles, candidates, method))
    if not remaining_links.isEmpty():
        components = connected_components(components.union(remaining_links))

    component = coalesce("component", "id")
    return sort_merge_join(sketches, components, "id", "left").select(
        col("id").alias(doc_id),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: MinHashConfig = MinHashConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one full row per ``find_near_duplicates`` component, plus all rows with a null id.

    The row with the smallest id is kept. Ties go to the text that sorts first.
    """
    duplicate_ids = (
        find_near_duplicates(docs, method, doc_id, text)
        .filter("NOT kept")
        .select(doc_id)
    )
    rank_col = batches.unique_column_name(docs, "rank")
    has_id = col(doc_id).isNotNull()
    id_window = Window.partitionBy(doc_id).orderBy(asc_nulls_last(text))
    ranked = docs.filter(has_id).withColumn(rank_col, row_number().over(id_window))
    deduplicated = ranked.filter(col(rank_col) == 1).join(
        duplicate_ids.hint("merge"), doc_id, "anti"
    )
    return docs.filter(~has_id).unionByName(deduplicated.drop(rank_col))


def _find_bucket_collisions(
    distinct_sets: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Return one membership row per set and bucket, for buckets with at least two sets.

    ``company`` is the total size of the set's buckets.
    """
    band_bytes = 2 * method.band_rows
    band_signature = substring("signature", col("band") * band_bytes + 1, band_bytes)
    bucket_members = distinct_sets.withColumn(
        "band", explode(lit(list(range(method.bands))))
    ).select(
        *_TEXT_KEY_COLUMNS,
        "band",
        xxhash64("band", band_signature).alias("bucket"),
        greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight"),
    )
    collisions = sort_merge_join(
        bucket_members,
        bucket_members.groupBy("bucket").count().filter("count > 1"),
        "bucket",
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy(_TEXT_KEY_COLUMNS))
    return collisions.withColumn("company", total_bucket_size).drop("count")


def _central_pairs(seats: DataFrame) -> DataFrame:
    """Build two-member tiles that pair each set with the most frequent leader of its buckets.

    ``seats`` holds bucket memberships. A bucket's leader is the member with the highest ``company``.
    """
    seats = seats.withColumn("member", struct(_TEXT_KEY_COLUMNS))
    leaders = seats.groupBy("bucket").agg(
        expr("min_by(member, (-company, member)) AS leader")
    )
    non_leaders = sort_merge_join(seats, leaders, "bucket").filter("member != leader")
    pairs = non_leaders.groupBy("member").agg(
        mode("leader", deterministic=True).alias("leader")
    )
    sides = pairs.selectExpr(
        "xxhash64(member) AS tile",
        "stack(2, leader, true, member, false) AS (side, is_left)",
    )
    return sides.selectExpr(
        "tile",
        "0 AS band",
        "side.*",
        "side.id AS component",
        "is_left",
        "NOT is_left AS is_right",
    )


def _active_bucket_members(
    seats: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    method: MinHashConfig,
) -> DataFrame:
    """Return bucket members that may still gain a link, with component and bucket chunk counts."""
    seats = sort_merge_join(seats, components, "id", "left")
    seats = seats.withColumn("component", coalesce("component", "id"))
    mixed_buckets = materialize(_multi_component_buckets(seats, method))
    large_buckets = mixed_buckets.filter(col("strays") >= _LARGE_BUCKET_CHUNKS)
    if not large_buckets.isEmpty():
        large_bucket_members = materialize(
            sort_merge_join(seats, large_buckets, "bucket", "semi")
        )
        unlinkable = sort_merge_join(
            large_bucket_members,
            _find_unlinkable_sets(large_bucket_members, candidates, method),
            _TEXT_KEY_COLUMNS,
            "semi",
        )
        seats = materialize(
            sort_merge_join(seats, unlinkable, [*_TEXT_KEY_COLUMNS, "bucket"], "anti")
        )
        mixed_buckets = _multi_component_buckets(seats, method)
    return sort_merge_join(seats, mixed_buckets, "bucket")


def _multi_component_buckets(seats: DataFrame, method: MinHashConfig) -> DataFrame:
    """Return the buckets that span several components, with their chunk counts.

    ``heaviest`` is the largest component by weight, ``settled`` is its number of chunks, and
    ``strays`` is the number of chunks for all other members.
    """
    weights = seats.groupBy("bucket", "component").agg(F.sum("weight").alias("weight"))
    buckets = weights.groupBy("bucket").agg(
        expr("max_by(component, (weight, component)) AS heaviest"),
        ceil(F.max("weight") / method.tile_shingles).alias("settled"),
        ceil((F.sum("weight") - F.max("weight")) / method.tile_shingles).alias(
            "strays"
        ),
    )
    return buckets.filter("strays > 0")


def _find_unlinkable_sets(
    bucket_members: DataFrame, candidates: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Return the sets that share too few shingles with all other components combined to link."""
    members = sort_merge_join(
        candidates,
        bucket_members.select(*_TEXT_KEY_COLUMNS, "component").distinct(),
        _TEXT_KEY_COLUMNS,
    )
    hashed = batches.with_text_columns(
        members, "text", "hashes array<long>", method.shingle_hashes
    )
    materialized = materialize(hashed.select(*_TEXT_KEY_COLUMNS, "component", "hashes"))
    shingles = materialized.select(
        *_TEXT_KEY_COLUMNS, "component", explode("hashes").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(component) < max(component) AS shared")
    )
    grouped_by_text = sort_merge_join(
        shingles, shingle_flags.filter("shared"), "shingle", "left"
    ).groupBy(_TEXT_KEY_COLUMNS)
    is_unlinkable = 100 * F.count("shared") < method.percent * F.count("*")
    return grouped_by_text.agg(is_unlinkable.alias("is_alone")).filter("is_alone")


def _tiles(seats: DataFrame) -> DataFrame:
    """Build tiles that cover every cross-component pair in each bucket.

    A bucket's largest component is chunked separately from its other members, and its chunks are
    never paired with each other. One large component plus a few other sets thus takes linear time.
    """
    chunk_expr = "if(component = heaviest, strays + pmod(version, settled), pmod(version, strays))"
    paired_chunk_expr = (
        "explode(sequence(0, strays - 1 + if(component = heaviest, 0, settled)))"
    )
    chunks = seats.selectExpr(
        "*", f"{chunk_expr} AS chunk", f"{paired_chunk_expr} AS met"
    )
    return chunks.selectExpr(
        "xxhash64(bucket, least(chunk, met), greatest(chunk, met)) AS tile",
        "band",
        *_TEXT_KEY_COLUMNS,
        "component",
        "chunk <= met AS is_left",
        "chunk >= met AS is_right",
    )


def _find_verified_links(
    tiles: DataFrame, candidates: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Return enough component links to connect all similar left and right members of each tile."""

    def partition_by_tile(members: DataFrame) -> DataFrame:
        return members.repartition("tile").sortWithinPartitions(
            "tile", *_TEXT_KEY_COLUMNS
        )

    with_signatures = sort_merge_join(tiles, candidates.drop("text"), _TEXT_KEY_COLUMNS)
    filtered = partition_by_tile(with_signatures).mapInArrow(
        partial(_filter_candidate_members, method), with_signatures.schema
    )
    texts = candidates.select(*_TEXT_KEY_COLUMNS, make_valid_utf8("text").alias("text"))
    with_texts = partition_by_tile(sort_merge_join(filtered, texts, _TEXT_KEY_COLUMNS))
    return with_texts.mapInArrow(
        partial(_verify_link_batches, method), "a long, b long"
    )


class _TileMembers:
    """Member columns of a record batch that contains only complete tiles."""

    def __init__(self, batch: pa.RecordBatch, method: MinHashConfig):
        self.method = method
        self.tiles = batches.equal_value_slices(batch["tile"].to_numpy())
        self.band, self.component, self.is_left, self.is_right = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("band", "component", "is_left", "is_right")
        )
        minhashes = batches.get_bytes_and_offsets(batch["signature"])[0].view(np.uint16)
        self.signatures = minhashes.reshape(len(batch), method.bands, method.band_rows)

    def likely_pairs(self, tile: slice) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each left member with the right members whose signatures match it closely enough.

        Pairs that collide in an earlier band are skipped, since that band's bucket handles them.
        """
        right = tile.start + np.flatnonzero(self.is_right[tile])
        minhashes = self.signatures[right].transpose(1, 2, 0).copy()
        components = self.component[right]
        for member in (tile.start + np.flatnonzero(self.is_left[tile])).tolist():
            matches = minhashes == self.signatures[member, :, :, None]
            band_matches = matches.view(np.uint8).sum(axis=1, dtype=np.uint8)
            is_candidate = (
                band_matches.sum(axis=0, dtype=np.uint16) >= self.method.least_agreement
            )
            is_candidate &= (
                band_matches[: self.band[member]].max(axis=0, initial=0)
                < self.method.band_rows
            )
            is_candidate &= components != self.component[member]
            if self.is_right[member]:
                is_candidate &= right > member
            if is_candidate.any():
                yield member, right[is_candidate]


def _filter_candidate_members(
    method: MinHashConfig, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches.rebatch_by_key(rows, "tile"):
        members = _TileMembers(batch, method)
        has_partner = np.zeros(len(batch), bool)
        for tile in members.tiles:
            for member, partners in members.likely_pairs(tile):
                has_partner[member] = has_partner[partners] = True
        yield batch.filter(has_partner)


def _verify_link_batches(
    method: MinHashConfig, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches.rebatch_by_key(rows, "tile"):
        members, texts = _TileMembers(batch, method), batch["text"].cast(pa.binary())
        links = [
            link
            for tile in members.tiles
            for link in _find_spanning_links(members, tile, texts)
        ]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"a": a, "b": b})


def _find_spanning_links(
    members: _TileMembers, tile: slice, texts: pa.Array
) -> Iterator[tuple[int, int]]:
    """Verify a tile's candidate pairs on their exact shingles, skipping pairs already connected."""
    method = members.method
    shingle_ids = defaultdict(count().__next__)
    components, texts = members.component[tile].copy(), texts[tile]

    @cache
    def get_shingles(member: int) -> int:
        return method.shingle_set(texts[member].as_py(), shingle_ids)

    for member, partners in members.likely_pairs(tile):
        member, partners = member - tile.start, partners - tile.start
        member_shingles = get_shingles(member)
        for partner in partners[components[partners] != components[member]].tolist():
            if method.are_similar(member_shingles, get_shingles(partner)):
                a, b = sorted((components.item(member), components.item(partner)))
                if a != b:
                    components[components == b] = a
                    yield a, b
