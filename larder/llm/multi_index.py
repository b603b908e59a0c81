"""Approximate nearest neighbours by multi-index hashing (Norouzi et al., CVPR 2012).

Vectors are encoded as binary codes using a rotation learned by iterative quantization (Gong and
Lazebnik, 2011). Each shard of the table indexes every 16-bit substring of its codes. A query
retrieves all codes within a Hamming radius, and their vectors are re-ranked by exact distance. The
radius is calibrated to a target recall against a brute-force search of the whole table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from larder.llm import batches, vectors
from larder.llm.staging import sort_merge_join, materialize
from larder.operators.ranking import first_per_group, top_per_group
from larder.session import report

_SUBSTRING_BITS = 16
_ROTATION_ITERATIONS = 30
# Probing has a fixed cost per shard, so smaller shards don't pay off even when cores are idle.
_MIN_SHARD_ROWS = 16_384
_NEIGHBOURS_SCHEMA = "query_id long, id long, score double, hamming long"


@dataclass(frozen=True)
class HashSearchConfig:
    """Settings for a ``k``-nearest-neighbour search with codes of ``substrings`` times 16 bits.

    The rotation is learned from at most ``fit_rows`` vectors. ``radius`` defaults to the smallest
    one that reaches the target ``recall`` on a sample of at most ``probe_rows`` queries. Each task
    searches a shard of up to ``shard_rows`` vectors with up to ``block_queries`` queries, or fewer
    if either side would exceed ``side_bytes``. These task size limits never affect the result.
    """

    k: int = 10
    substrings: int = 8
    recall: float = 0.98
    radius: int | None = None
    fit_rows: int = 4096
    probe_rows: int = 128
    shard_rows: int = 65_536
    block_queries: int = 65_536
    side_bytes: int = 32 << 20
    seed: int = 0

    @property
    def bits(self) -> int:
        return self.substrings * _SUBSTRING_BITS

    def tiling(self, count: int, asked: int, width: int, cores: int) -> tuple[int, int]:
        """Return the number of shards for ``count`` vectors and of blocks for ``asked`` queries.

        Each number is also the replication factor of the other side in the shuffle.
        """
        max_rows = max(self.side_bytes // (8 * width), 1)
        rows_per_core = max(math.ceil(count / cores), _MIN_SHARD_ROWS)
        num_shards = math.ceil(count / min(self.shard_rows, max_rows, rows_per_core))
        num_blocks = math.ceil(asked / min(self.block_queries, max_rows))
        return max(num_shards, 1), max(num_blocks, 1)


class BinaryEncoder:
    """Encodes centred vectors as sign bits, after a rotation fitted to minimize quantization error.

    The sample is centred on its median and normalized, so outliers skew neither centre nor rotation.
    """

    def __init__(self, sample: np.ndarray, bits: int, seed: int):
        self.middle = (
            np.median(sample, axis=0) if len(sample) else np.zeros(sample.shape[1])
        )
        centred = vectors.directions(sample - self.middle)
        principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -bits:]
        projected = centred @ principal_axes
        target = np.random.default_rng(seed).normal(
            size=(principal_axes.shape[1], bits)
        )
        for _ in range(_ROTATION_ITERATIONS):
            u, _, vt = np.linalg.svd(target, full_matrices=False)
            rotation = u @ vt
            target = projected.T @ np.sign(projected @ rotation)
        self.projection = principal_axes @ rotation

    def encode(self, points: np.ndarray) -> np.ndarray:
        """Return each point's binary code as a row of 16-bit substrings."""
        return np.packbits((points - self.middle) @ self.projection > 0, axis=1).view(
            np.uint16
        )


class MultiIndex:
    """Inverted index with one table per substring, mapping each value to the codes that have it."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.substrings = codes.shape[1]
        slots = (codes + (np.arange(self.substrings) << _SUBSTRING_BITS)).ravel()
        self.postings = np.argsort(slots) // self.substrings
        sizes = np.bincount(slots, minlength=self.substrings << _SUBSTRING_BITS)
        self.starts = batches.sizes_to_offsets(sizes)
        self.is_used = sizes > 0

    def within(self, code: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and Hamming distances of all codes within ``radius`` of ``code``."""
        is_candidate = np.full(
            len(self.codes), radius >= self.substrings * _SUBSTRING_BITS
        )
        if not is_candidate.all():
            masks, counts = _build_probe_masks(self.substrings, radius)
            slots = masks ^ np.repeat(code, counts)
            slots = slots[self.is_used[slots]]
            starts = self.starts[slots]
            is_candidate[
                self.postings[
                    batches.concat_ranges(starts, self.starts[slots + 1] - starts)
                ]
            ] = True
        candidates = np.flatnonzero(is_candidate)
        substring_distances = np.bitwise_count(
            self.codes.take(candidates, axis=0) ^ code
        )
        distances = np.einsum("ij->i", substring_distances, dtype=np.int64)
        return candidates[distances <= radius], distances[distances <= radius]


def find_nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    config: HashSearchConfig = HashSearchConfig(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, id and ``score`` (Euclidean distance) of each query's neighbours.

    Ties go to the smaller id, and a query never matches its own id. Each query gets ``k`` rows, or
    all available rows if there are fewer; the radius is expanded when it yields too few. Rows with
    a null id are ignored, as are vectors that are null, empty or zero or have a null or non-finite
    entry. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the vector that
    sorts first. Other columns are ignored.
    """
    corpus, queries = (
        _deduplicate_by_id(df, vec_id, vector) for df in (corpus, queries)
    )
    (num_rows, width), (num_queries, query_width) = map(
        vectors.count_and_width, (corpus, queries)
    )
    sample = vectors.sample_rows(corpus, num_rows, config.fit_rows).toArrow()["vector"]
    sample = vectors.to_padded_matrix(sample, max(width, query_width))
    table = _ShardedTable(
        corpus, num_rows, BinaryEncoder(sample, config.bits, config.seed), config
    )

    radius = (
        table.measured_radius(queries, num_queries)
        if config.radius is None
        else config.radius
    )
    neighbours = reduce(DataFrame.union, table.answers(queries, num_queries, radius))
    return neighbours.select("query_id", "rank", col("id").alias(vec_id), "score")


def _deduplicate_by_id(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    valid_df = vectors.select_id_and_vector(df, vec_id, vector).filter(
        vectors.has_valid_id_and_vector()
    )
    return materialize(first_per_group(valid_df, ["id"], ["vector"]))


@dataclass(frozen=True)
class _ShardedTable:
    """A materialized table of ``count`` vectors, searched shard by shard."""

    rows: DataFrame
    count: int
    coder: BinaryEncoder
    search: HashSearchConfig

    def measured_radius(self, queries: DataFrame, asked: int) -> int:
        """Return the smallest radius that reaches the target recall on a sample of the queries."""
        config, bits = self.search, self.search.bits
        sampled_queries = vectors.sample_rows(queries, asked, config.probe_rows)
        ground_truth = self.nearest_within(
            sampled_queries, min(asked, config.probe_rows), bits
        )
        distances = ground_truth.select("hamming").toArrow()["hamming"].to_numpy()
        radius = (
            int(np.quantile(distances, config.recall, method="higher"))
            if len(distances)
            else 0
        )
        num_recalled = int((distances <= radius).sum())
        report(
            "hamming_radius",
            radius=radius,
            bits=bits,
            true_neighbours=len(distances),
            held=num_recalled,
        )
        return radius

    def answers(
        self, queries: DataFrame, asked: int, radius: int
    ) -> Iterator[DataFrame]:
        """Yield neighbours, widening the radius for queries with fewer than ``k`` across all shards."""
        k = self.search.k
        bits = self.search.bits
        step = self.search.substrings
        while radius < bits and self.count > k:
            neighbours = materialize(self.nearest_within(queries, asked, radius))
            completed_ids = neighbours.filter(col("rank") == k).select("query_id")
            asked -= completed_ids.count()
            if not asked:
                yield neighbours
                return
            yield sort_merge_join(neighbours, completed_ids, "query_id", "semi")
            queries = materialize(
                sort_merge_join(queries, completed_ids.toDF("id"), "id", "anti")
            )
            radius, step = radius + step, 2 * step
        yield self.nearest_within(queries, asked, bits)

    def nearest_within(self, queries: DataFrame, asked: int, radius: int) -> DataFrame:
        """Search every shard with every query block and return the top ``k`` within ``radius``.

        Both sides are hash-partitioned by id, so duplicate vectors don't cause skew.
        """
        encoder, config = self.coder, self.search
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        num_shards, num_blocks = config.tiling(
            self.count, asked, len(encoder.middle), cores
        )

        def partition_and_replicate(
            df: DataFrame,
            partition_col: str,
            num_partitions: int,
            replica_col: str,
            num_replicas: int,
        ):
            df = df.withColumn(partition_col, pmod(F.hash("id"), lit(num_partitions)))
            replicated = df.withColumn(
                replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
            )
            return replicated.groupBy("shard", "block")

        def search_cogroup(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(shard, block, encoder, radius, config.k)

        corpus_groups = partition_and_replicate(
            self.rows, "shard", num_shards, "block", num_blocks
        )
        query_groups = partition_and_replicate(
            queries, "block", num_blocks, "shard", num_shards
        )
        neighbours = corpus_groups.cogroup(query_groups).applyInArrow(
            search_cogroup, _NEIGHBOURS_SCHEMA
        )
        return top_per_group(
            neighbours, ["query_id"], ["score", "id"], config.k, "rank"
        )


def _search_shard(
    shard: pa.Table, block: pa.Table, encoder: BinaryEncoder, radius: int, k: int
) -> pa.Table:
    width = len(encoder.middle)
    points, query_vectors = (
        vectors.to_padded_matrix(side["vector"], width) for side in (shard, block)
    )
    ids = shard["id"].to_numpy()
    index = MultiIndex(encoder.encode(points))
    results = [(ids[:0], ids[:0], np.zeros(0), ids[:0])]
    for query_id, query_vector, code in zip(
        block["id"].to_numpy(), query_vectors, encoder.encode(query_vectors)
    ):
        candidates, hamming = index.within(code, radius)
        diffs = points.take(candidates, axis=0)
        diffs -= query_vector
        scores = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
        max_score = np.partition(scores, k)[k] if len(scores) > k else np.inf
        shortlist = np.flatnonzero(
            (scores <= max_score) & (ids[candidates] != query_id)
        )
        top_k = shortlist[
            np.lexsort((ids[candidates[shortlist]], scores[shortlist]))[:k]
        ]
        results.append(
            (
                np.full(len(top_k), query_id),
                ids[candidates[top_k]],
                scores[top_k],
                hamming[top_k],
            )
        )
    columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "id", "score", "hamming"])


@lru_cache(maxsize=8)
def _build_probe_masks(substrings: int, radius: int) -> tuple[np.ndarray, list[int]]:
    """Return the XOR masks to probe, tagged with their table index, and the mask count per table.

    Let ``radius = substrings * q + r``. A code that differs in more than ``q`` bits in each of
    the first ``r + 1`` substrings, and in ``q`` or more in the others, is outside the radius.
    """
    q, r = divmod(radius, substrings)
    popcounts = np.bitwise_count(np.arange(1 << _SUBSTRING_BITS))
    masks = [
        np.flatnonzero(popcounts < q + (table <= r)) + (table << _SUBSTRING_BITS)
        for table in range(substrings)
    ]
    return np.concatenate(masks), [len(table_masks) for table_masks in masks]
