import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import minhash
from larder.llm.components import connected_components
from larder.llm.minhash import MinHashConfig, drop_near_duplicates, find_near_duplicates
from larder.sources.tables import create_small_table
from tests.llm.plain import (
    as_counter,
    build_component_lookup,
    generate_words,
    shingle_components,
)


def mutate_words(words, num_edits, seed):
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(-50, 50), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(100, 400)),
        (7, 7),
        (None, 3),
    ]
    edges += [(rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(200)]
    components_df = connected_components(
        create_small_table(spark, edges * 2, "a long, b long")
    )
    find_root = build_component_lookup(edge for edge in edges if None not in edge)
    assert as_counter(components_df) == Counter(
        (n, find_root(n)) for n in range(-50, 1000) if find_root(n) != n
    )


def test_signature_agreement_estimates_jaccard_similarity():
    pairs = [(generate_words(n, 144), 84) for n in range(300)]
    texts = [
        " ".join(doc_words)
        for words, prefix_len in pairs
        for doc_words in (words, words[:prefix_len])
    ]
    shingle_counts, _, signatures = MinHashConfig().sketch(pa.array(texts))
    min_hashes = np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(
        300, 2, -1
    )
    agreement = (min_hashes[:, 0] == min_hashes[:, 1]).mean(axis=1)
    assert list(shingle_counts[:2]) == [140, 80]
    assert agreement.mean() == pytest.approx(4 / 7, abs=0.01)
    assert agreement.std() == pytest.approx((4 / 7 * 3 / 7 / 160) ** 0.5, rel=0.15)


def test_dense_clusters_chains_and_edge_cases_match_brute_force(frame):
    cluster_words = generate_words(1, 150)
    chain_words = generate_words(2, 400)
    boundary_words = generate_words(3, 104)
    texts = [mutate_words(cluster_words, n % 7, n) for n in range(150)] + [
        " ".join(cluster_words)
    ] * 100
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 200, 20)]
    texts += [
        " ".join(generate_words(4, 60) + generate_words(n + 10, 25)) for n in range(60)
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "a B",
        "A\tb ",
        "b a",
        "a b a",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
    ]
    texts += [mutate_words(generate_words(5, 30_000), 3, n) for n in range(2)]
    ids = random.Random(2).sample(range(-100, 10_000), len(texts))
    rows = [*zip(ids, texts), (None, texts[0]), (ids[0], texts[0]), (ids[-1], "b a")]
    result_df = find_near_duplicates(frame(rows), MinHashConfig(tile_shingles=5000))
    assert as_counter(result_df) == shingle_components(rows, 5)


def test_merged_component_is_compared_only_with_unmerged_bucket_members(spark):
    members_df = spark.range(3000).selectExpr(
        "id", "id version", "0 band", "1L bucket", "1L weight"
    )
    components_df = spark.range(1, 2990).selectExpr("id", "0L AS component")
    tiles_df = minhash._tiles(
        minhash._active_bucket_members(
            members_df, components_df, None, MinHashConfig(tile_shingles=100)
        )
    )
    tile_sizes = Counter(row.tile for row in tiles_df.collect())
    assert len(tile_sizes) == 31 and max(tile_sizes.values()) < 150


def test_boilerplate_is_pruned_before_tiling_without_losing_matches(frame, monkeypatch):
    def empty_central_pairs(members_df):
        return original_central_pairs(members_df).limit(0)

    def spy_tiles(members_df):
        tiled_ids.extend(row.id for row in members_df.select("id").collect())
        return original_tiles(members_df)

    tiled_ids = []
    original_tiles = minhash._tiles
    original_central_pairs = minhash._central_pairs
    monkeypatch.setattr(minhash, "_central_pairs", empty_central_pairs)
    monkeypatch.setattr(minhash, "_tiles", spy_tiles)
    texts = [generate_words(0, 150) + generate_words(n, 50) for n in range(1, 801)]
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    rows += [(900 + n, mutate_words(texts[n], n, n)) for n in range(8)]
    result_df = find_near_duplicates(frame(rows), MinHashConfig(tile_shingles=500))
    assert as_counter(result_df) == shingle_components(rows, 5)
    assert {901, 902, 903} <= set(tiled_ids) and len(set(tiled_ids)) < 80


def test_id_with_multiple_texts_merges_all_matches_into_one_component(frame):
    rows = [(7, " ".join(generate_words(n, 100))) for n in range(300)]
    rows += [(n, mutate_words(generate_words(n, 100), n % 4, n)) for n in range(300)]
    assert as_counter(find_near_duplicates(frame(rows))) == shingle_components(rows, 5)


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(frame):
    rows = [(2, "same"), (1, "Same"), (1, "Same"), (3, None), (4, None), (None, "same")]
    deduplicated_df = drop_near_duplicates(frame(rows))
    assert deduplicated_df.columns == frame(rows).columns
    assert as_counter(deduplicated_df.select("doc_id", "text")) == Counter(rows[2:])


def test_empty_input_has_no_duplicates(frame):
    assert find_near_duplicates(frame([])).count() == 0
