import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from hexdemand.llm.bk_trees import BKTrees, hamming_distance
from hexdemand.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    find_near_duplicate_edges,
    cluster_by_simhash,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_prose,
    simhash_of,
    reference_connected_components,
)
from tests.support import create_dataframe, collect_sorted_rows


def generate_similar_fingerprints(n_fingerprints: int) -> np.ndarray:
    """Generate distinct fingerprints, most within a small Hamming distance of an earlier one."""
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < n_fingerprints:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.array(list(dict.fromkeys(fingerprints)), np.uint64).view(np.int64)


@pytest.mark.parametrize(
    ("radius", "mask"), [(0, 0), (3, 0), (3, -(1 << 60)), (63, 0b11)]
)
def test_bk_tree_search_matches_brute_force(radius, mask):
    fingerprints = generate_similar_fingerprints(700)
    indexed = fingerprints[:400]
    probes = fingerprints[300:]
    trees = BKTrees.grow(indexed, mask)
    actual = [pair for hits in trees.search(probes, radius) for pair in zip(*hits)]
    is_match = (hamming_distance(probes[:, None], indexed) <= radius) & (
        (probes[:, None] ^ indexed) & mask == 0
    )
    assert sorted(actual) == list(zip(*np.nonzero(is_match)))


@pytest.mark.parametrize(
    ("n_prints", "n_masks"), [(10**6, 4), (10**9, 10), (10**11, 20)]
)
def test_any_three_bit_flips_preserve_at_least_one_bucket_key(n_prints, n_masks):
    masks = build_bucket_masks(3, n_prints)
    assert len(masks) == n_masks
    for flip_mask in map(sum, combinations([1 << bit for bit in range(64)], 3)):
        assert any(flip_mask & mask == 0 for mask in masks)


@pytest.mark.parametrize(
    ("shard_prints", "n_broadcast"), [(4096, 64), (16, 999), (16, 9), (16, 0)]
)
def test_near_duplicate_edges_yield_same_components_as_brute_force(
    spark, shard_prints, n_broadcast
):
    fingerprints = generate_similar_fingerprints(600)
    df = create_dataframe(
        spark, enumerate(fingerprints.tolist()), "id long, print long"
    )
    edges = find_near_duplicate_edges(df, 3, shard_prints, n_broadcast)
    near_pairs = np.argwhere(
        hamming_distance(fingerprints[:, None], fingerprints) <= 3
    ).tolist()
    nodes = range(len(fingerprints))
    assert reference_connected_components(
        nodes, collect_sorted_rows(edges)
    ) == reference_connected_components(nodes, near_pairs)


def test_clusters_match_brute_force(spark):
    base_text = generate_prose(1, 400)
    texts = [
        *[None, "", " \t\r\n\x0b\x0c", "a\xa0b c\x1cd"],
        *["One", "one", "one two", "ONE\ttwo ", "É", "é"],
        *["a b c d", "so " * 70_000 + "long", generate_prose(2, 70_000)],
        *[base_text] * 30,
        *[f"{base_text} {generate_prose(seed, seed % 20)}" for seed in range(40)],
        *[generate_prose(seed) for seed in range(100, 120)],
    ]
    fingerprints = list(map(simhash_of, texts))
    pairs = combinations(range(len(texts)), 2)
    near_pairs = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = reference_connected_components(range(len(texts)), near_pairs)
    assert len(set(component_ids.values())) < len(set(fingerprints))
    actual = cluster_by_simhash(
        create_dataframe(spark, enumerate(texts), DOCS_SCHEMA), shard_prints=8
    )
    assert collect_sorted_rows(actual) == [
        (n, f"{value:016x}", component_ids[n]) for n, value in enumerate(fingerprints)
    ]


def test_deduplication_keeps_one_row_per_cluster(spark):
    a = generate_prose(1)
    b = generate_prose(2)
    c = generate_prose(3)
    rows = [
        (1, a),
        (1, a),
        (2, a),
        (2, b),
        (3, b),
        (4, c),
        (5, None),
        (6, ""),
        *[(None, a)] * 2,
    ]
    colliding_columns = {
        name: lit(name) for name in ("id", "rank", "print", "component_id")
    }
    docs = create_dataframe(spark, rows, DOCS_SCHEMA).withColumns(colliding_columns)
    deduplicated_df = drop_near_duplicates(docs)
    expected = [(None, a), (None, a), (1, a), (4, c), (5, None)]
    assert collect_sorted_rows(deduplicated_df) == [
        (*row, *colliding_columns) for row in expected
    ]
    assert deduplicated_df.columns == docs.columns
