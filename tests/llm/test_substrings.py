import random

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import substrings
from larder.llm.substrings import (
    SubstringDedupConfig,
    plan_prefix_partitions,
    remove_duplicate_substrings,
)
from larder.llm.suffix_tree import PATH_BITS, Leaves, Subtree, Suffixes
from tests.llm.plain import as_counter, generate_words, remove_repeated_spans


def test_subtree_branches_where_suffixes_differ():
    # Each hexadecimal digit of a path encodes one word.
    paths = [0x1234000000000, 0x1239000000000, *[0x7777777777777] * 5]
    fingerprints = np.uint64([1, 2, 3, 4, 3, 3, 4])
    doc_ids = np.array([5, 5, 9, 9, 2, 2, 9])
    tree = Subtree(Leaves(np.uint64(paths), fingerprints, doc_ids), 13)
    assert list(tree.fork_depths) == [0, 3, 0, 13, 13, 12, 13]
    assert np.array(tree.deep_nodes()).tolist() == [[2, 5], [3, 2]]
    originals, duplicates = tree.judge()
    assert sorted(zip(fingerprints[originals], doc_ids[originals])) == [
        (1, 5),
        (2, 5),
        (3, 2),
        (4, 9),
    ]
    assert list(np.flatnonzero(duplicates)) == [2]


@pytest.mark.parametrize(
    "search",
    [
        SubstringDedupConfig(),
        SubstringDedupConfig(13, 3000, 3),
        SubstringDedupConfig(13, 3000, wave_tasks=3),
        SubstringDedupConfig(1, 9000),
        SubstringDedupConfig(60, 9000, 1),
    ],
)
def test_shared_passages_and_edge_cases_match_brute_force(frame, search):
    rng = random.Random(1)
    passage = generate_words(0, 70)
    texts = [
        generate_words(n, 30)
        + passage[: rng.randint(10, 70)]
        + generate_words(n + 99, 9)
        for n in range(1, 99)
    ]
    texts += [generate_words(n, 300, vocabulary=2) for n in range(20)] + [
        ["a"] * n for n in (900, 13, 12)
    ]
    texts += [
        generate_words(200, 20) * 3,
        generate_words(200, 20) * 2,
        generate_words(300, 30_000),
        generate_words(300, 29_000)[50:],
    ]
    ids = rng.sample(range(-50, 1000), len(texts))
    rows = [
        (doc_id, rng.choice([" ", "\n", " \t"]).join(words))
        for doc_id, words in zip(ids, texts)
    ]
    rows += [
        (2000, None),
        (2001, ""),
        (2002, " ".join(passage).upper()),
        (None, " ".join(passage)),
    ]
    rows += [rows[5], (rows[6][0], "é x " + rows[7][1]), (2**63 - 1, rows[0][1])]
    result_df = remove_duplicate_substrings(frame(rows), search).drop("spans")
    assert as_counter(result_df) == remove_repeated_spans(rows, search.window)


def test_spans_are_maximal(frame):
    rows = [(1, "a b c d"), (2, "e f g"), (3, "x a b c d e f g y b c d")]
    last_doc = (
        remove_duplicate_substrings(frame(rows), SubstringDedupConfig(window=3))
        .filter("doc_id = 3")
        .first()
    )
    assert (last_doc.spans, last_doc.kept_text) == ([(1, 8), (9, 12)], "x y")


def test_prefixes_are_extended_until_partitions_fit_size_limit(frame):
    texts = [
        " ".join(generate_words(n, 4000, vocab_size))
        for n, vocab_size in enumerate([3, 5000, 5000])
    ]
    bounds, _ = plan_prefix_partitions(
        frame(enumerate(texts)), SubstringDedupConfig(group_leaves=100)
    )
    partition_sizes, _ = np.histogram(
        np.unique(Suffixes(pa.array(texts), 13).paths()), bounds
    )
    assert (
        partition_sizes.max() <= 100
        and len(partition_sizes) < 2 * partition_sizes.sum() / 100
    )
    assert (bounds % 2 ** (PATH_BITS - 12) > 0).any()


def test_identical_documents_use_one_prefix_partition_but_many_buckets(frame):
    duplicates_df = frame(enumerate([" ".join(generate_words(1, 112))] * 500))
    bounds, num_buckets = plan_prefix_partitions(
        duplicates_df, SubstringDedupConfig(group_leaves=1000)
    )
    assert (len(bounds) - 1, num_buckets) == (1, 51)


def test_window_fingerprints_are_deduplicated_per_document():
    fingerprints = np.uint64([9, 3] * 500 + [9])
    doc_ids = np.array([7] * 1000 + [8])
    packed = substrings._pack_duplicates(
        Leaves(fingerprints, fingerprints, doc_ids), buckets=1
    )
    (batch,) = substrings._collect_fingerprints_per_document([packed])
    fingerprints_by_doc = {
        r["id"]: list(np.frombuffer(r["seals"], np.uint64)) for r in batch.to_pylist()
    }
    assert fingerprints_by_doc == {7: [3, 9], 8: [9]}


def test_empty_input_returns_no_rows(frame):
    assert remove_duplicate_substrings(frame([])).count() == 0
