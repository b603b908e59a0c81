"""End-to-end tests for the jobs and the corpus pipeline."""

import os
import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from tests.helpers import collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(text):
    return sha256(text.encode()).hexdigest()


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture
def per_document(spark, data_dir, corpus):
    def run_job(job):
        rows = collect_rows(job(spark, data_dir), "doc_id")
        assert [row["doc_id"] for row in rows] == sorted(corpus)
        return [corpus[row["doc_id"]] | row for row in rows]

    return run_job


def test_pipeline_runs_on_empty_corpus(spark, frame, tmp_path):
    frame([], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
