"""SimHash near-duplicate groups match those from a brute-force pairwise comparison."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rowsmith.llm.arrays import RaggedArray
from rowsmith.llm.components import connected_components
from rowsmith.llm.queries import near_duplicate_groups
from rowsmith.llm.simhash import find_near_duplicate_edges, find_candidate_ranges
from tests.helpers import make_df, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_text,
    read_documents,
    split_words,
    write_documents,
)


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a].update(components[b])
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_groups_match_brute_force_on_corpus_with_edge_cases_and_near_duplicates(
    spark, small_dir, tmp_path
):
    original = generate_text(2_000, 1)
    texts = [original, original.upper(), f"new {original} words", *EDGE_CASE_TEXTS]
    texts += [doc["text"] for doc in read_documents(small_dir).values()]
    fingerprints = list(map(fingerprint, texts))
    doc_ids = range(len(texts))
    expected_edges = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    groups = find_connected_components(doc_ids, expected_edges)
    result = near_duplicate_groups(spark, write_documents(tmp_path, enumerate(texts)))
    assert sorted(collect_tuples(result)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id]) for doc_id in doc_ids
    ]
    assert [groups[doc_id] for doc_id in range(6)] == [0, 0, 0, 3, 3, 3]


@pytest.mark.parametrize(
    "max_distance, block_size", [(0, 9), (1, 9), (3, 9), (4, 3), (4, 999), (5, 9)]
)
def test_edges_produce_same_components_as_brute_force(spark, max_distance, block_size):
    def flip_random_bits(value, bits, count):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    rng, fingerprints = Random(max_distance), {0, 2**64 - 1, 2**63}
    for _ in range(300):
        base_hash = rng.getrandbits(64)
        fingerprints |= {
            base_hash,
            flip_random_bits(base_hash, range(64), max_distance + rng.randint(0, 1)),
        }
    # Add a cluster of fingerprints that differ by at most one bit within one segment.
    fingerprints |= {
        flip_random_bits(base_hash, [0, *range(44, 64)], rng.randint(3, 9))
        for _ in range(100)
    }
    fingerprints = [value - 2**64 * (value >> 63) for value in fingerprints]
    edges = find_near_duplicate_edges(
        make_df(spark, "fingerprint bigint", zip(fingerprints)),
        max_distance,
        block_size,
    )
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert find_connected_components(
        fingerprints, collect_tuples(edges)
    ) == find_connected_components(fingerprints, expected_edges)


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    cluster = [1 << a | 1 << b for a, b in combinations(range(60), 2)]
    edges = collect_tuples(
        find_near_duplicate_edges(
            make_df(spark, "fingerprint bigint", zip(cluster)), 4, block_size=200
        )
    )
    assert set(find_connected_components(cluster, edges).values()) == {3}
    assert len(edges) < 10 * len(cluster)


def generate_hashes_with_shared_segment(count, seed):
    rng = Random(seed)
    return [rng.getrandbits(43) - 2**42 << 21 for _ in range(count)]


def test_finds_all_near_duplicates_in_full_blocks_of_dissimilar_hashes(spark):
    rng = Random(0)
    fingerprints = generate_hashes_with_shared_segment(1_000, 1)
    for value in fingerprints[:500]:
        # The other segments each differ by at least two bits, so these pairs match only on the shared segment.
        bits = rng.sample(range(21, 42), 2) + rng.sample(
            range(42, 63), rng.randint(2, 3)
        )
        fingerprints.append(value ^ sum(1 << bit for bit in bits))
    edges = find_near_duplicate_edges(
        make_df(spark, "fingerprint bigint", zip(fingerprints)), 4, block_size=500
    )
    expected_edges = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 4
    ]
    assert len(expected_edges) > 200
    assert find_connected_components(
        fingerprints, collect_tuples(edges)
    ) == find_connected_components(fingerprints, expected_edges)


def test_full_blocks_of_dissimilar_hashes_require_few_comparisons():
    left, right = (
        RaggedArray(
            np.array(generate_hashes_with_shared_segment(8_000, seed)),
            np.array([0, 4_000, 8_000]),
        )
        for seed in (1, 2)
    )
    comparison_count = sum(
        ranges.widths.sum() for ranges in find_candidate_ranges(left, right, 4)
    )
    assert comparison_count < 2 * 4_000**2 / 60


def test_connected_components_of_long_chain_star_and_cycle(spark):
    edges = [
        *pairwise(range(120)),
        *((-1, -leaf) for leaf in range(2, 50)),
        (500, 501),
        (501, 500),
    ]
    rows = collect_tuples(
        connected_components(make_df(spark, "a bigint, b bigint", edges), nodes=200)
    )
    min_node_by_label = {
        label: min(node for node, node_label in rows if node_label == label)
        for _, label in rows
    }
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted((node, min_node_by_label[label]) for node, label in rows) == sorted(
        expected.items()
    )
