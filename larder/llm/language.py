"""Language identification with a linear softmax classifier over averaged hashed subword embeddings.

The model follows Joulin et al. (2016) and is trained by stochastic gradient descent on a bounded
sample. Confidence scores, and therefore rejection decisions, are calibrated for text length.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    when,
)

from larder.llm import batches
from larder.llm.learning import sample_per_label
from larder.session import report

UNDETERMINED = "und"
SAMPLE_BYTES = 16 << 20
LANGUAGE_BYTES = 512 << 10
SUBWORD_BYTES = (2, 3, 4)
BUCKET_BITS = 17
EMBEDDING_DIM = 16

_EPOCHS, _LEAST_STEPS_PER_LANGUAGE = 2, 1500
_EMBEDDING_RATE, _HEAD_RATE = 2.0, 0.02
_SNIPPET_WORDS = (1, 2, 4, 8, 16, 32, 64, 128)
# Fraction of correctly classified held-out snippets that the threshold may reject.
_FALSE_REJECTION_RATE = 0.02
_THRESHOLD_RANGE = (0.6, 0.9)
_LONG_TEXT_BYTES = 16_000
_PASSAGE_PATTERN = r"(?s).{1,3900}+\S{0,100}+"
_BLOCK_BYTES = 1 << 20
_ROWS_PER_BATCH = 1 << 15

Snippet = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with length-calibrated confidence.

    Logits are scaled by ``sharpness * n / (n + damping)`` for a text of ``n`` subwords.
    """

    languages: list[str]
    embeddings: np.ndarray
    head: np.ndarray
    sharpness: float = 1.0
    damping: float = 1.0
    threshold: float = _THRESHOLD_RANGE[0]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        lang: str = "lang",
        sample_bytes: int = SAMPLE_BYTES,
        language_bytes: int = LANGUAGE_BYTES,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on at most ``language_bytes`` per language and ``sample_bytes`` in total.

        Texts with a null language or no letters are ignored. Long texts are split into passages
        before sampling, so that one text neither dominates nor exceeds its language's budget. One
        in five texts per language is held out for calibration.
        """
        df = docs.select(col(lang).alias("label"), make_valid_utf8(text).alias("text"))
        size = octet_length("text")
        passages = regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)
        chunks = when(size > _LONG_TEXT_BYTES, passages).otherwise(array("text"))
        df = df.withColumn("text", explode(chunks)).filter(col("text").rlike(r"\p{L}"))
        sample, _ = sample_per_label(df, size, sample_bytes, language_bytes)
        languages = sorted(set(sample["label"].to_pylist()))
        rng = np.random.default_rng(seed)

        training, holdout = [], []
        for index, language in enumerate(languages):
            texts = (
                sample["text"]
                .filter(pc.equal(sample["label"], language))
                .combine_chunks()
            )
            is_holdout = np.arange(len(texts)) % 5 == 4
            training += _build_snippets(texts.filter(~is_holdout), index, rng)
            holdout += _build_snippets(texts.filter(is_holdout), index, rng)
        model = cls(
            languages or [UNDETERMINED], *_train_sgd(training, len(languages) or 1, rng)
        )
        return model._calibrated(holdout) if holdout else model

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, its probability ``score``, and ``rejected`` (score below threshold).

        A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. Ties go
        to the language that sorts first. A model trained on no languages predicts ``und`` for every
        text and rejects only those without letters. Rows are scored independently, and existing
        columns with these names are overwritten.
        """
        schema = "lang_pred string, score double, rejected boolean"
        return batches.with_text_columns(
            docs, text, schema, self._classify, _BLOCK_BYTES
        )

    def _classify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        words, offsets = batches.split_words(texts)
        encoded = words.dictionary_encode()
        word_ids, (buckets, subword_offsets) = (
            encoded.indices.to_numpy(),
            _hash_subwords(encoded.dictionary),
        )
        sums = _sum_rows_by_segment(
            _sum_rows_by_segment(self.embeddings, buckets, subword_offsets),
            word_ids,
            offsets,
        )
        counts = batches.segment_sums(np.diff(subword_offsets)[word_ids], offsets)
        probabilities = self._probabilities(sums, counts)

        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predicted = np.where(
            has_letter, probabilities.argmax(axis=1), len(self.languages)
        )
        score = probabilities.max(axis=1) * has_letter
        return (
            pa.array([*self.languages, UNDETERMINED]).take(predicted),
            score,
            score < self.threshold,
        )

    def _probabilities(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(
            (sums * (self.sharpness / (counts + self.damping))[:, None]) @ self.head
        )

    def _calibrated(self, holdout: list[Snippet]) -> LanguageModel:
        """Grid-search logit scaling by log loss, then set the threshold by false rejection rate."""
        labels = np.array([label for label, _, _ in holdout])
        sums = np.array(
            [counts @ self.embeddings[buckets] for _, buckets, counts in holdout]
        )
        sizes = np.array([counts.sum() for _, _, counts in holdout], np.float64)

        def log_loss(model: LanguageModel) -> float:
            true_label_probs = model._probabilities(sums, sizes)[
                np.arange(len(holdout)), labels
            ]
            return -np.log(np.clip(true_label_probs, 1e-6, 1 - 1e-3)).mean()

        grid = product(2 ** np.arange(-1, 4.1, 0.5), 2.0 ** np.arange(9))
        model = min(
            (replace(self, sharpness=a, damping=b) for a, b in grid), key=log_loss
        )
        probabilities = model._probabilities(sums, sizes)
        correct_scores = probabilities.max(axis=1)[
            probabilities.argmax(axis=1) == labels
        ]
        cutoff = (
            np.quantile(correct_scores, _FALSE_REJECTION_RATE)
            if len(correct_scores)
            else 1
        )
        threshold = float(np.clip(cutoff, *_THRESHOLD_RANGE))
        report(
            "language_model",
            snippets=len(holdout),
            right=len(correct_scores),
            threshold=threshold,
        )
        return replace(model, threshold=threshold)


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word's byte n-grams, and per-word offsets into them.

    Words are lowercased, stripped of non-letters and wrapped in boundary markers first.
    """
    letters = pc.utf8_lower(words).cast(pa.string())
    has_non_alpha = pc.invert(pc.utf8_is_alpha(letters))
    cleaned = pc.replace_substring_regex(
        letters.filter(has_non_alpha), r"[^\pL\pM]+", ""
    )
    letters = pc.replace_with_mask(letters, has_non_alpha, cleaned)
    delimited = pc.binary_join_element_wise("<", letters, ">", "")
    content, offsets = batches.get_bytes_and_offsets(delimited)
    sizes = np.diff(offsets)

    padded = np.concatenate([content, np.zeros(4, np.uint8)])
    four_grams = np.ndarray(len(content), "<u4", padded, strides=(1,))
    remaining_bytes = np.repeat(np.where(sizes > 2, offsets[1:], 0), sizes) - np.arange(
        len(content)
    )
    ngrams = np.column_stack(
        [four_grams & np.uint32(256**n - 1) for n in SUBWORD_BYTES]
    )
    ngrams = ngrams[np.column_stack([remaining_bytes >= n for n in SUBWORD_BYTES])]
    counts = sum(np.maximum(sizes - n + 1, 0) for n in SUBWORD_BYTES) * (sizes > 2)
    return (ngrams * np.uint32(0x9E3779B1)) >> (
        32 - BUCKET_BITS
    ), batches.sizes_to_offsets(counts)


def _sum_rows_by_segment(
    table: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``table`` at ``indices`` within each segment delimited by ``offsets``."""
    sums = np.zeros((len(offsets) - 1, table.shape[1]), table.dtype)
    for chunk in batches.slices_by_size(np.diff(offsets), _ROWS_PER_BATCH):
        bounds = offsets[chunk.start : chunk.stop + 1]
        sums[chunk] = batches.segment_sums(
            table.take(indices[bounds[0] : bounds[-1]], axis=0), bounds - bounds[0]
        )
    return sums


def _build_snippets(
    texts: pa.Array, label: int, rng: np.random.Generator
) -> list[Snippet]:
    """Split the words of all texts into ``(label, buckets, counts)`` examples of random length."""
    buckets, offsets = _hash_subwords(batches.split_words(texts)[0])
    split_points = batches.sizes_to_offsets(rng.choice(_SNIPPET_WORDS, len(offsets)))
    bounds = np.unique(offsets.take(split_points, mode="clip"))
    bags = (
        np.unique(buckets[start:end], return_counts=True)
        for start, end in pairwise(bounds)
    )
    return [
        (label, unique_buckets, counts.astype(np.float32))
        for unique_buckets, counts in bags
    ]


def _train_sgd(
    snippets: list[Snippet], num_classes: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Train the embeddings and the classification head with SGD.

    Embeddings are zero-initialized so that unseen subwords do not favour any language.
    """
    embeddings = np.zeros((1 << BUCKET_BITS, EMBEDDING_DIM), np.float32)
    head = rng.normal(size=(EMBEDDING_DIM, num_classes)).astype(np.float32)
    num_steps = (
        max(_EPOCHS * len(snippets), _LEAST_STEPS_PER_LANGUAGE * num_classes)
        if snippets
        else 0
    )
    for step, index in enumerate(np.resize(rng.permutation(len(snippets)), num_steps)):
        label, buckets, counts = snippets[index]
        weights = counts / counts.sum()
        vectors = embeddings[buckets]
        mean = weights @ vectors
        error = _softmax(mean @ head)
        error[label] -= 1
        error *= 1 - step / num_steps
        embeddings[buckets] = vectors - np.outer(
            weights, _EMBEDDING_RATE * head @ error
        )
        head -= _HEAD_RATE * np.outer(mean, error)
    return embeddings, head


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
