"""Tests for SimHash near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from riskloom.llm.components import find_connected_components
from riskloom.llm.jobs import simhash_dedup
from riskloom.llm.simhash import link_similar_fingerprints, find_near_duplicates
from riskloom.operators import lookup
from riskloom.session import create_local_df
from tests.helpers import read_rows
from tests.llm.texts import ODD_TEXTS, documents, prose, words_of, write_corpus


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def component_roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_and_components_match_brute_force(spark, small_data, tmp_path):
    mutated_words = prose(1, 600).split()
    texts = [*ODD_TEXTS, "A b", "a\tB", "É b", prose(2, 30_000)]
    for step in range(60):
        mutated_words[step * 7] = "changed"
        texts.append(" ".join(mutated_words))
    texts += [row["text"] for row in read_rows(small_data, "documents")]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    expected = component_roots(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
        ],
    )
    assert len(set(expected.values())) < len(set(fingerprints.values())) - 20
    actual = simhash_dedup(spark, write_corpus(tmp_path, rows)).collect()
    assert sorted(actual) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", expected[doc_id])
        for doc_id in fingerprints
    )


@pytest.mark.parametrize("max_distance", range(6))
def test_edges_connect_fingerprints_within_max_hamming_distance(spark, max_distance):
    rng, fingerprints = random.Random(max_distance), {0, -1, 7, -8}
    for centre in (rng.getrandbits(64) for _ in range(60)):
        bits = rng.sample(range(64), 9)
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 5))))
            - 2**63
            for _ in range(6)
        }
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = link_similar_fingerprints(fingerprints_df, max_distance).collect()
    assert all(0 < hamming_distance(*edge) <= max_distance for edge in edges)
    assert component_roots(fingerprints, edges) == component_roots(
        fingerprints,
        [
            p
            for p in combinations(fingerprints, 2)
            if hamming_distance(*p) <= max_distance
        ],
    )


def test_connected_components_on_long_chain_skewed_star_and_random_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "ROWS_PER_PIECE", 50)
    rng = random.Random(3)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 800)), (7, 7)]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    expected = component_roots({node for edge in edges for node in edge}, edges)
    actual = find_connected_components(
        create_local_df(spark, edges, "one bigint, other bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "A B C"),
        (5, "d"),
        (5, "e"),
        (None, "a b c"),
        (8, None),
        (7, " "),
    ]
    actual = (
        find_near_duplicates(documents(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert sorted(actual) == [(1, 1), (2, 1), (5, 5), (5, 5), (7, 7), (8, 7)]


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
