from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from larder.llm.mixing import (
    WILDCARD,
    MixtureConfig,
    allocate_leaf_budgets,
    sample_mixture,
)
from larder.operators import joins
from larder.sources.tables import create_small_table
from tests.helpers import physical_plan, collect_rows
from tests.llm.plain import as_counter

DOCUMENTS_SCHEMA = "doc_id long, text string, domain string, lang string, source string"
AVAILABLE_BY_GROUP = {
    "web/en/big": 1000,
    "web/en/small": 10,
    "web/de/small": 100,
    "books/en/big": 1000,
}
WEIGHTS = {("web",): 3, (WILDCARD, "en"): 2, ("spam",): 0}


@pytest.mark.parametrize(
    ("tokens", "expected"),
    [
        pytest.param(40, [10, 10, 10, 10], id="no shortage"),
        pytest.param(400, [180, 20, 100, 100], id="a source's sibling steps in"),
        pytest.param(1200, [680, 20, 200, 300], id="a language's sibling steps in"),
        pytest.param(4000, [2000, 20, 200, 1780], id="a domain's sibling steps in"),
        pytest.param(9000, [2000, 20, 200, 2000], id="all is spent"),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, tokens, expected):
    rows = [
        (path.split("/"), available)
        for path, available in (AVAILABLE_BY_GROUP | {"spam/en/big": 900}).items()
    ]
    leaves_df = create_small_table(spark, rows, "leaf array<string>, supply long")
    budgets = collect_rows(
        allocate_leaf_budgets(
            leaves_df, MixtureConfig(WEIGHTS, tokens=tokens, max_epochs=2)
        )
    )
    assert {"/".join(row["leaf"]): row["budget"] for row in budgets} == dict(
        zip(AVAILABLE_BY_GROUP, expected)
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_leaf_budget_is_filled_with_full_epochs_then_shortest_prefix(
    frame, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (n, "w " * (n % 9), "web", None, "hot" if n % 10 else None) for n in range(2000)
    ]
    docs_df = frame(rows, DOCUMENTS_SCHEMA)
    config = MixtureConfig(tokens=4000, max_epochs=3, seed=5)
    expected = Counter()
    for source in "hot", None:
        sampled_tokens = 0
        source_df = docs_df.filter(col("source").eqNullSafe(source))
        for epoch in range(3):
            sort_key = xxhash64(
                lit(5), lit(epoch).cast("long"), xxhash64("doc_id", "text")
            )
            for (doc_id,) in source_df.orderBy(sort_key).select("doc_id").collect():
                if sampled_tokens < 2000 and doc_id % 9:
                    sampled_tokens += doc_id % 9
                    expected[doc_id, epoch, doc_id % 9] += 1
    mixture_df = sample_mixture(docs_df, config)
    assert as_counter(mixture_df.select("doc_id", "epoch", "n_tokens")) == expected
    assert "Python" not in physical_plan(mixture_df) and set(mixture_df.columns) == set(
        docs_df.columns
    )
    reseeded_df = sample_mixture(docs_df, replace(config, seed=6))
    assert as_counter(reseeded_df.select("doc_id", "epoch", "n_tokens")) != expected


def test_duplicate_rows_are_sampled_together_and_empty_texts_are_excluded(frame):
    rows = [(None, "a b", None, None, None)] * 3
    rows += [(1, None, "x", "y", "z"), (2, " ", "x", "y", "z")]
    assert as_counter(
        sample_mixture(frame(rows, DOCUMENTS_SCHEMA), MixtureConfig(tokens=1)).select(
            "text"
        )
    ) == {("a b",): 3}
    assert sample_mixture(frame([], DOCUMENTS_SCHEMA), MixtureConfig()).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        MixtureConfig({("web",): -1})
