"""Tests for feature importance of tree models fitted on synthetic examples."""

import numpy as np
import pyarrow as pa
import pytest

from larder.functions.arrays import to_list_array
from larder.models import base
from larder.models.binned_forest import BinnedForest
from larder.models.boosting import BoostedClassifier, BoostingSettings

MODEL_TRAINERS = {
    "forest": lambda examples: BinnedForest.fit(examples, trees=3, depth=5),
    "boosted": lambda examples: BoostedClassifier.fit(
        examples, BoostingSettings(rounds=2)
    ),
}


def test_batches_are_coalesced_into_bounded_matrices_without_losing_rows(monkeypatch):
    monkeypatch.setattr(base, "_ROWS_EXPLAINED_AT_ONCE", 4)
    matrix = np.arange(22.0).reshape(11, 2)
    batches = np.split(matrix, [2, 2, 5, 9])
    coalesced = list(
        base._coalesce_feature_batches(
            pa.record_batch({"features": to_list_array(b)}) for b in batches
        )
    )
    assert list(map(len, coalesced)) == [5, 4, 2] and np.array_equal(
        np.vstack(coalesced), matrix
    )
