import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit, when

from larder.llm import batches, learning
from tests.llm.plain import split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\x0b\x1c\x85\xa0é\0", max_size=30), max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY)
def test_split_words_matches_reference_and_hashes_do_not_collide(texts):
    words, offsets = batches.split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert batches.to_list_array(words, offsets).to_pylist() == [
        split_words(text) for text in texts
    ]
    word_hashes = set(zip(words.to_pylist(), batches.hash_words(words), strict=True))
    assert (
        len(word_hashes)
        == len(dict(word_hashes))
        == len(set(dict(word_hashes).values()))
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 4)).map(sorted), st.integers(1, 5))
def test_rebatch_by_key_keeps_each_key_in_one_batch(keys, batch_size):
    table = pa.table({"key": pa.array(keys, pa.int64())})
    rebatched = [
        b["key"].to_pylist()
        for b in batches.rebatch_by_key(table.to_batches(batch_size), "key")
    ]
    assert sum(rebatched, []) == keys and sum(
        len(set(batch)) for batch in rebatched
    ) == len(set(keys))


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(30_000).select(
        when(col("id") % 100 == 0, "rare").when(col("id") > 5, "common").alias("label"),
        least("id", lit(20_000)).alias("value"),
    )
    sample, label_counts = learning.sample_per_label(df, lit(36), 20_000)
    assert label_counts == {"rare": 300, "common": 29_695}
    assert sample["label"].to_pylist().count("rare") == 100 and len(sample) == 200
    assert sample == learning.sample_per_label(df.repartition(5), lit(36), 20_000)[0]


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = (rng.random(20_000) < learning.sigmoid(2 * margins - 1)).astype(int)
    assert learning.fit_sigmoid(margins, labels) == pytest.approx((2, -1), abs=0.08)
    curve = learning.fit_isotonic(margins, labels, np.ones(20_000))
    test_margins = np.arange(-1, 2)
    assert np.interp(test_margins, *curve) == pytest.approx(
        learning.sigmoid(2 * test_margins - 1), abs=0.04
    )
