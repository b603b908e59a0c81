"""A text quality classifier that compares compression with dictionaries of good and bad text."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length

from larder.llm import batches
from larder.llm.learning import (
    ROW_OVERHEAD_BYTES,
    fit_isotonic,
    sample_per_label,
    sigmoid,
)
from larder.llm.staging import materialize
from larder.sources.tables import create_small_table

SAMPLE_ROWS = 6000
SAMPLE_BYTES = 16 << 20
DICTIONARY_BYTES = 256 << 10
COMPRESSION_LEVEL = 3

# Added to the text length so that a one-byte difference cannot dominate a short text's margin.
_SMOOTHING_BYTES = 200
# Weight of the uncalibrated margin in the score. Breaks ties where the calibration curve is flat.
_MARGIN_FRACTION = 0.002


@dataclass(frozen=True)
class QualityModel:
    """Zstandard dictionaries of bad and good text, and a margin-to-probability calibration curve."""

    bad: bytes
    good: bytes
    curve: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        doc_id: str = "doc_id",
        text: str = "text",
        sample_rows: int = SAMPLE_ROWS,
        sample_bytes: int = SAMPLE_BYTES,
    ) -> QualityModel:
        """Fit on at most ``sample_rows`` labels and ``sample_bytes`` of their untruncated texts.

        Labels are 1 for good and 0 for bad. Other values are ignored, and a text with both labels
        counts in both classes. Two thirds of the texts train the dictionaries. The rest are held
        out for calibration, reweighted to the true class proportions. If either class has fewer
        than three texts, every score falls back to the prior probability of the good class.
        """
        valid_labels = labels.select(col(doc_id).cast("long"), col(label).cast("int"))
        valid_labels = valid_labels.toDF("id", "label").filter(
            "id IS NOT NULL AND label IN (0, 1)"
        )
        sampled_labels, label_counts = sample_per_label(
            valid_labels, lit(0), sample_rows * ROW_OVERHEAD_BYTES
        )
        sampled_labels = create_small_table(
            docs.sparkSession, sampled_labels.to_pylist(), "id long, label int"
        )
        doc_texts = docs.select(
            col(doc_id).alias("id"), coalesce(text, lit("")).alias("text")
        )
        labelled = materialize(
            doc_texts.join(broadcast(sampled_labels), "id").drop("id")
        )
        sample, _ = sample_per_label(labelled, octet_length("text"), sample_bytes)

        texts = sample["text"].cast(pa.binary())
        text_labels = sample["label"].to_numpy()
        bad, good = (texts.filter(text_labels == value).to_pylist() for value in (0, 1))
        smoothed_counts = np.array([label_counts.get(value, 0) + 1 for value in (0, 1)])
        prior_model = cls(
            b"", b"", (np.zeros(1), smoothed_counts[1:] / smoothed_counts.sum())
        )
        if min(len(bad), len(good)) < 3:
            return prior_model

        # Use equal dictionary sizes to avoid a bias toward the class with more text.
        train_splits = [
            class_texts[1::3] + class_texts[2::3] for class_texts in (bad, good)
        ]
        dict_size = min(
            DICTIONARY_BYTES, *(sum(map(len, split)) // 2 + 1 for split in train_splits)
        )
        model = cls(
            *(_train_dictionary(split, dict_size) for split in train_splits),
            prior_model.curve,
        )
        holdout_labels = np.repeat([0, 1], [len(bad[::3]), len(good[::3])])
        weights = (smoothed_counts / np.bincount(holdout_labels))[holdout_labels]
        curve = fit_isotonic(
            model.margins(bad[::3] + good[::3]), holdout_labels, weights
        )
        return replace(model, curve=curve)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the ``score`` column, the probability that the text is good.

        Each row is scored independently on its full text. A null or empty text has margin 0.
        """
        return batches.with_text_columns(docs, text, "score double", self._scores)

    def margins(self, texts: list[bytes]) -> np.ndarray:
        """Return the bytes the good dictionary saves over the bad one, per byte of text."""
        bad_sizes, good_sizes = (
            _compressed_sizes(dictionary, texts) for dictionary in (self.bad, self.good)
        )
        return (bad_sizes - good_sizes) / (
            np.array([len(text) for text in texts]) + _SMOOTHING_BYTES
        )

    def _scores(self, texts: pa.Array) -> list[np.ndarray]:
        margins = self.margins(texts.cast(pa.binary()).to_pylist())
        calibrated = np.interp(margins, *self.curve)
        return [calibrated + _MARGIN_FRACTION * (sigmoid(margins) - calibrated)]


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw texts if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            size, texts, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-size:]


def _compressed_sizes(dictionary: bytes, texts: list[bytes]) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )
    return np.array([len(compressor.compress(text)) for text in texts])
