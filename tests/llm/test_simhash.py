import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from modelyard.llm import jobs, simhash
from modelyard.llm.components import component_roots
from tests.compare import read_pandas
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_groups(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (doc_id, fingerprints[doc_id], component_id)
        for doc_id, component_id in reference_components(fingerprints, edges).items()
    ]


def test_groups_match_all_pairs_comparison(documents):
    base_text = generate_prose(0, 1500)
    near_duplicates = [f"{base_text} {generate_prose(seed, 12)}" for seed in range(30)]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *near_duplicates,
                base_text.upper(),
                "a b c d",
                generate_prose(1, 100_000),
                "w " * 70_000,
            ],
            start=-3,
        )
    )
    actual = simhash.near_duplicate_groups(documents(texts.items())).collect()
    assert sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == reference_groups(texts)
    assert len({row.component_id for row in actual}) < len(
        {row.fingerprint for row in actual}
    )


@pytest.mark.parametrize("radius", range(5))
def test_edges_give_same_components_as_all_pairs_within_radius(table, radius):
    rng = random.Random(radius)
    fingerprints = [-(2**63), 0, -1]
    for _ in range(80):
        flipped = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(63), rng.randint(1, radius + 1))
        )
        fingerprints += [flipped] if flipped not in fingerprints else []
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    edges = simhash.link_fingerprints(
        table("fingerprint bigint", *zip(fingerprints)), radius
    ).collect()
    assert set(map(frozenset, edges)) <= set(map(frozenset, close_pairs))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, close_pairs
    )


def test_connected_components_of_chain_and_star_graphs(table):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (chain[1], chain[0]),
    ]
    roots = dict(component_roots(table("a int, b int", *edges)).collect())
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [500, *range(101, 200)], 100
    )


def test_deduplication_keeps_one_row_per_group(documents, nothing_broadcast):
    a, b, c, d = (generate_prose(seed, 200) for seed in range(4))
    docs = documents(
        [
            (2, a),
            (2, a),
            (9, a),
            (None, a),
            (None, b),
            (None, b),
            (2, c),
            (4, None),
            (3, ""),
            (5, d),
        ]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.select("text", "doc_id").collect()) == sorted(
        [(a, 2), (b, None), (c, 2), ("", 3), (d, 5)]
    )


def test_deduplication_handles_empty_input(documents):
    assert simhash.drop_near_duplicates(documents([])).count() == 0


def test_near_duplicates_job_matches_reference(spark, small_data):
    texts = read_pandas(small_data, "documents").set_index("doc_id").text.to_dict()
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_groups(texts)
    )
    assert (
        sorted(row[:3] for row in jobs.near_duplicates(spark, small_data).collect())
        == expected
    )
