import random
from itertools import combinations

import numpy as np
import pytest

from lagline.llm.components import connected_components, link_within_groups
from lagline.llm.hamming import CHUNK_SYMBOLS, HammingIndex, cluster_by_hamming_distance
from lagline.llm.near_dedup import (
    _minhash_sketch,
    build_index_for_threshold,
    near_duplicates,
)
from lagline.session import create_small_df
from tests.llm.support import (
    documents,
    replace_random_words,
    ascii_lower,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows


def find_reachable(num_nodes, edges):
    """Return each node's connected component as a set of node indices."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        merged = components[a] | components[b]
        for node in merged:
            components[node] = merged
    return components


def compare_all_pairs(rows, threshold_percent):
    shingle_sets = []
    for _, text in rows:
        words = split_words(ascii_lower(text or ""))
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    pairs = combinations(
        [node for node, shingles in enumerate(shingle_sets) if shingles], 2
    )
    overlaps = ((a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in pairs)
    edges = [
        (a, b)
        for a, b, n in overlaps
        if 100 * n
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    for (doc_id, _), shingles, component in zip(
        rows, shingle_sets, find_reachable(len(rows), edges)
    ):
        min_doc_id = min(
            (rows[node][0] for node in component if rows[node][0] is not None),
            default=None,
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def test_handles_edge_case_rows_and_pairs_at_threshold(spark):
    rows = [
        *make_edge_case_rows(),
        (200, "two\twords"),
        (201, "two words more"),
        (202, "a b a b a b a"),
        (203, "b a b a b a"),
    ]
    for pair in range(60):
        # Sharing 17 of 20 shingles gives a Jaccard similarity of exactly 0.85; 28 of 33 is just below it.
        words = [f"w{pair}-{position}" for position in range(24 if pair % 2 else 37)]
        rows += [
            (300 + pair, " ".join(words)),
            (400 + pair, " ".join(words[3 if pair % 2 else 5 :])),
        ]
    expected = list(compare_all_pairs(rows, 85))
    assert_same_rows(
        near_duplicates(documents(spark, rows), 0.85).drop("text"), expected
    )
    assert sum(not kept for doc_id, *_, kept in expected if (doc_id or 0) >= 400) == 30


def test_clusters_transitive_chains_and_groups_exceeding_block_size(spark):
    texts = [generate_text("chain", 150)]
    for step in range(40):
        texts.append(replace_random_words(texts[-1], step, 2))
    texts += [
        replace_random_words(generate_text("group", 120), seed, 1 + seed % 4)
        for seed in range(90)
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    expected = list(compare_all_pairs(rows, 80))
    assert_same_rows(
        near_duplicates(documents(spark, rows), block_items=16).drop("text"), expected
    )
    assert 10 < sum(kept for *_, kept in expected) < 80


@pytest.mark.parametrize(
    "index", [HammingIndex(3, errors=0), HammingIndex(4), HammingIndex(3, errors=2)]
)
def test_hamming_join_finds_exactly_the_pairs_within_radius(spark, index):
    rng, signatures = np.random.default_rng(0), []
    for pair in range(60):
        base_signature = rng.integers(0, 256, (index.chunks, CHUNK_SYMBOLS))
        # Worst case: errors are spread evenly, so only one chunk is within the per-chunk error limit.
        error_mask = np.stack(
            [rng.permutation(CHUNK_SYMBOLS) <= index.errors for _ in base_signature]
        )
        matching_chunk, other_chunk = rng.permutation(index.chunks)[:2]
        error_mask[matching_chunk, error_mask[matching_chunk].argmax()] = False
        error_mask[other_chunk, error_mask[other_chunk].argmin()] = pair % 2
        signatures += [
            base_signature,
            base_signature ^ (error_mask * rng.integers(1, 256, base_signature.shape)),
        ]
    rows = [
        (item, (symbols @ 256 ** np.arange(CHUNK_SYMBOLS)).tolist())
        for item, symbols in enumerate(signatures)
    ]
    clusters_df = cluster_by_hamming_distance(
        create_small_df(spark, rows, "item bigint, signature array<bigint>"), index
    )
    assert (signatures[0] != signatures[1]).sum() == index.radius
    assert_same_rows(
        clusters_df, [(item, item - item % 2) for item in range(120) if item % 4 < 2]
    )


def test_signature_distances_are_binomial(spark):
    index = build_index_for_threshold(0.8, 1e-5)
    word_lists = [
        [f"w{pair}-{position}" for position in range(104)] for pair in range(1000)
    ]
    rows = list(
        enumerate(" ".join(words[start:]) for words in word_lists for start in (0, 20))
    )
    sketches = (
        documents(spark, rows)
        .select("doc_id", _minhash_sketch(index, 5))
        .orderBy("doc_id")
        .collect()
    )
    symbols = np.array([row.sketch.signature for row in sketches]).view(np.uint8)
    distances = (symbols[::2] != symbols[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * index.symbols, rel=0.03)
    assert distances.var() == pytest.approx(0.16 * index.symbols, rel=0.2)


def test_comparison_count_is_linear_for_duplicate_group(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def make_match_all(payloads):
        return lambda item, candidates: comparison_count.add(
            len(candidates)
        ) or np.ones(len(candidates), bool)

    columns = (
        "7L AS group",
        "id AS item",
        "1 AS weight",
        "id AS payload",
        "id = 0 AS is_anchor",
    )
    items_df = spark.range(5000).selectExpr(*columns)
    edges_df = link_within_groups(items_df, make_match_all, 100)
    assert_same_rows(edges_df, [(item, 0) for item in range(1, 5000)])
    assert comparison_count.value < 5100


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_connected_components_on_path_star_and_random_graphs(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("lagline.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(99, n) for n in range(50, 99)]
        + [(100, 100), (1, 0), (1, 0)]
    )
    edges += [tuple(rng.sample(range(101, 300), 2)) for _ in range(120)]
    expected = [
        (node, min(component))
        for node, component in enumerate(find_reachable(300, edges))
        if len(component) > 1
    ]
    assert_same_rows(
        connected_components(create_small_df(spark, edges, "a bigint, b bigint")),
        expected,
    )


def test_rejects_thresholds_too_low_for_signatures():
    assert (
        build_index_for_threshold(0.5, 1e-5).errors
        > build_index_for_threshold(0.85, 1e-5).errors
        > build_index_for_threshold(1, 1e-5).errors
    )
    with pytest.raises(ValueError):
        build_index_for_threshold(0.2, 1e-5)
