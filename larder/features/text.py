"""Text features: TF-IDF weights of unigrams and bigrams, reduced with truncated SVD."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import NGram
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    get,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    split,
)
from pyspark.sql.types import ArrayType, DoubleType

from larder.functions.arrays import to_list_array
from larder.operators.components import compute_eigenpairs, compute_second_moments
from larder.sources import workspace

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
MAX_TERMS = 500
MIN_DOCUMENT_FREQUENCY = 5
MAX_DOCUMENT_PERCENT = 95
TEXT_COMPONENTS = 25
MAX_STOP_WORDS = 100_000
# Singular values below this fraction of the largest are treated as numerical noise.
RANK_TOLERANCE = 1e-4


def normalize_stop_words(stop_words: DataFrame) -> list[str]:
    words = sorted(row.word for row in stop_words.take(MAX_STOP_WORDS + 1))
    if len(words) > MAX_STOP_WORDS:
        raise ValueError(f"a stop list holds at most {MAX_STOP_WORDS} words")
    return words


def with_terms(rows: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add ``terms``: the unigrams and bigrams of ``text_all`` after stop word removal."""
    tokens = _tokenize()
    unigrams_df = rows.withColumn(
        "_words", F.filter(tokens, lambda token: ~token.isin(list(stop_words)))
    )
    bigrams_df = NGram(n=2, inputCol="_words", outputCol="_pairs").transform(
        unigrams_df
    )
    return bigrams_df.select(*rows.columns, concat("_words", "_pairs").alias("terms"))


class Term(NamedTuple):
    term: str
    occurrences: int
    document_count: int
    idf: float


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent terms within the document frequency bounds, by descending count."""

    terms: tuple[Term, ...]
    stop_words: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        stop_words: Sequence[str],
        max_terms: int = MAX_TERMS,
        min_documents: int = MIN_DOCUMENT_FREQUENCY,
        max_document_percent: int = MAX_DOCUMENT_PERCENT,
    ) -> Vocabulary:
        num_docs = rows.count()
        # Prepend each document's distinct terms so term and document frequency are both plain sums.
        terms_df = with_terms(rows.select("text_all"), stop_words)
        exploded_df = terms_df.select(
            "terms", array_distinct("terms").alias("distinct")
        ).select(
            F.size("distinct").alias("distinct_terms"),
            posexplode(concat("distinct", "terms")).alias("position", "term"),
        )
        in_distinct_prefix = col("position") < col("distinct_terms")
        counts = exploded_df.groupBy("term").agg(
            count_if(~in_distinct_prefix).alias("occurrences"),
            count_if(in_distinct_prefix).alias("document_count"),
        )
        doc_freq = col("document_count")
        top_terms = (
            counts.filter(
                doc_freq.between(min_documents, num_docs * max_document_percent // 100)
            )
            .withColumn("idf", log((1 + num_docs) / (1 + doc_freq)) + 1)
            .orderBy(desc("occurrences"), "term")
            .take(max_terms)
        )
        return cls(tuple(Term(*row) for row in top_terms), tuple(stop_words))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the arrays ``term_ids``, ``term_counts`` and L2-normalized ``term_weights``."""
        workspace.init_workspace(rows.sparkSession)

        @arrow_udf(
            "term_ids array<int>, term_counts array<int>, term_weights array<double>"
        )
        def compute_tfidf(texts: pa.Array) -> pa.Array:
            row_ids, term_ids, counts, weights = self.entries(texts)
            offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1)).astype(
                np.int32
            )
            flat_arrays = term_ids.astype(np.int32), counts.astype(np.int32), weights
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values) for values in flat_arrays
            ]
            return pa.StructArray.from_arrays(
                list_arrays, ["term_ids", "term_counts", "term_weights"]
            )

        tfidf_df = rows.withColumn("_terms", compute_tfidf(_join_tokens()))
        return tfidf_df.select(*rows.columns, "_terms.*")

    def entries(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return sparse TF-IDF entries (row, term, count, weight) for space-separated tokens.

        Words are integer-encoded first, to avoid building bigram strings.
        """
        vocab_words, term_keys = self._numbered
        tokens = pc.split_pattern(texts, " ")
        words = tokens.flatten()
        keep_mask = pc.invert(pc.is_in(words, pa.array(self.stop_words, words.type)))
        row_ids = pc.list_parent_indices(tokens).filter(keep_mask).to_numpy()
        word_ids = pc.index_in(
            words.filter(keep_mask), pa.array(vocab_words, words.type)
        ).fill_null(len(vocab_words))
        word_ids = word_ids.to_numpy().astype(np.int64)

        bigram_starts = np.flatnonzero(row_ids[:-1] == row_ids[1:])
        bigram_keys = (word_ids[bigram_starts] + 1) * (len(vocab_words) + 1) + word_ids[
            bigram_starts + 1
        ]
        term_ids = (
            pc.index_in(np.concatenate([word_ids, bigram_keys]), term_keys)
            .fill_null(-1)
            .to_numpy()
        )
        flat_indices = (
            np.concatenate([row_ids, row_ids[bigram_starts]]) * len(self.terms)
            + term_ids
        )
        flat_indices, counts = np.unique(
            flat_indices[term_ids >= 0], return_counts=True
        )
        row_ids, term_ids = np.divmod(flat_indices, len(self.terms))
        tfidf = counts * np.array([entry.idf for entry in self.terms])[term_ids]
        return (
            row_ids,
            term_ids,
            counts,
            tfidf / np.sqrt(np.bincount(row_ids, tfidf * tfidf))[row_ids],
        )

    @cached_property
    def _numbered(self) -> tuple[list[str], pa.Array]:
        """The vocabulary's distinct words and each term's integer key, used by :meth:`entries`."""
        word_pairs = [entry.term.rpartition(" ")[::2] for entry in self.terms]
        vocab_words = sorted({word for pair in word_pairs for word in pair if word})
        word_to_id = {"": -1} | {word: i for i, word in enumerate(vocab_words)}
        term_keys = [
            (word_to_id[first] + 1) * (len(vocab_words) + 1) + word_to_id[last]
            for first, last in word_pairs
        ]
        return vocab_words, pa.array(term_keys, pa.int64())

    def term_of(self, term_id: Column) -> Column:
        """Look up the term for an element of ``term_ids``."""
        return get(
            split(lit(",".join(entry.term for entry in self.terms)), ","), term_id
        )

    def save(self, path: str) -> dict:
        return {
            "terms": [entry._asdict() for entry in self.terms],
            "stop_words": self.stop_words,
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> Vocabulary:
        return cls(
            tuple(Term(**entry) for entry in metadata["terms"]),
            tuple(metadata["stop_words"]),
        )


@dataclass(frozen=True)
class TextComponents:
    """Top right singular vectors of the uncentered TF-IDF matrix, shaped (terms, components)."""

    vocabulary: Vocabulary
    directions: np.ndarray
    singular_values: np.ndarray
    explained_shares: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        stop_words: Sequence[str],
        n_components: int = TEXT_COMPONENTS,
    ) -> TextComponents:
        """Fit the SVD from a single-pass Gram matrix, whose size depends only on the vocabulary."""
        vocabulary = Vocabulary.fit(rows, stop_words)
        tokens_df = rows.select(_join_tokens().alias("tokens"))
        moments = compute_second_moments(
            tokens_df, partial(_dense_tfidf_matrix, vocabulary), len(vocabulary.terms)
        )

        eigenvalues, directions = compute_eigenpairs(moments.gram)
        rank = np.count_nonzero(
            eigenvalues > eigenvalues.max(initial=0) * RANK_TOLERANCE**2
        )
        directions = directions[:, : min(rank, n_components)]
        variances = np.maximum(
            (directions * (moments.covariance @ directions)).sum(axis=0), 0
        )
        total_variance = max(np.trace(moments.covariance), variances.sum()) or 1
        return cls(
            vocabulary,
            directions,
            np.sqrt(eigenvalues[: len(variances)]),
            variances / total_variance,
        )

    @property
    def size(self) -> int:
        return len(self.singular_values)

    def top_terms(self, component: int, n: int = 5) -> list[str]:
        top_ids = np.argsort(-np.abs(self.directions[:, component]), kind="stable")[:n]
        return [self.vocabulary.terms[term_id].term for term_id in top_ids]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the array ``text_features``; all zeros for a row without vocabulary terms."""
        workspace.init_workspace(rows.sparkSession)

        @arrow_udf(ArrayType(DoubleType()))
        def project(texts: pa.Array) -> pa.Array:
            row_ids, term_ids, _, weights = self.vocabulary.entries(texts)
            projected = np.zeros((len(texts), self.size))
            for component, direction in enumerate(self.directions.T):
                projected[:, component] = np.bincount(
                    row_ids, weights * direction[term_ids], len(texts)
                )
            return to_list_array(projected)

        return rows.select(
            *rows.columns, project(_join_tokens()).alias("text_features")
        )

    def save(self, path: str) -> dict:
        return {
            **self.vocabulary.save(path),
            "directions": self.directions.tolist(),
            "singular_values": self.singular_values.tolist(),
            "explained_shares": self.explained_shares.tolist(),
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> TextComponents:
        shape = len(metadata["terms"]), len(metadata["singular_values"])
        return cls(
            Vocabulary.load(spark, path, metadata),
            np.array(metadata["directions"]).reshape(shape),
            np.array(metadata["singular_values"]),
            np.array(metadata["explained_shares"]),
        )


def _tokenize() -> Column:
    return regexp_extract_all(lower("text_all"), lit(TOKEN_PATTERN), 0)


def _join_tokens() -> Column:
    return concat_ws(" ", _tokenize())


def _dense_tfidf_matrix(vocabulary: Vocabulary, batch: pa.RecordBatch) -> np.ndarray:
    row_ids, term_ids, _, weights = vocabulary.entries(batch["tokens"])
    matrix = np.zeros((batch.num_rows, len(vocabulary.terms)))
    matrix[row_ids, term_ids] = weights
    return matrix
