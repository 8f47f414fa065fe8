"""Test SimHash fingerprints, the trie join and connected components against brute-force implementations."""

import random

import pytest

from pricepanel.llm.components import connected_components
from pricepanel.llm.scratch import ScratchStore
from pricepanel.llm.simhash import (
    drop_near_duplicates,
    simhash,
    simhash_groups,
    find_spanning_edges,
)
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm import brute_force
from tests.llm.corpus import generate_text, table


@pytest.mark.parametrize(
    "text",
    ["", " \t", "one", "Two É", "a b c", "a b c d", "x\x0by\N{NO-BREAK SPACE}z w"],
)
def test_simhash_matches_brute_force_on_edge_cases(text):
    assert simhash(text.encode()) % 2**64 == brute_force.fingerprint(text)


def test_simhash_does_not_truncate_long_text():
    assert simhash(
        b"a " * 70_000 + b"b " * 70_010
    ) % 2**64 == brute_force.fingerprint("b b b")


@pytest.mark.parametrize(
    ("distance", "task_fingerprints"), [(3, 1_000_000), (3, 60), (6, 1_000_000)]
)
def test_trie_join_components_match_all_pairs_comparison(
    spark, distance, task_fingerprints
):
    rng, fingerprints = random.Random(distance), [0, 2**64 - 1]
    while len(fingerprints) < 500:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.randint(distance - 1, distance + 2))
        )
        skewed_fingerprint = (
            0xFACE << 48 | rng.getrandbits(12) << 36 | rng.getrandbits(10)
        )
        candidate = rng.choice(
            [
                rng.choice(fingerprints) ^ flip_mask,
                rng.getrandbits(64),
                skewed_fingerprint,
            ]
        )
        fingerprints += [candidate] * (candidate not in fingerprints)
    nodes = [
        (node, fingerprint - (fingerprint >> 63 << 64))
        for node, fingerprint in enumerate(fingerprints)
    ]
    nodes_df = spark.createDataFrame(nodes, "node long, fingerprint long").checkpoint()
    edges = to_tuples(
        find_spanning_edges(nodes_df, distance, task_fingerprints, ScratchStore(spark))
    )
    expected = brute_force.hamming_components(nodes, distance)
    assert 100 < len(set(expected.values())) < 450
    assert brute_force.components(range(len(nodes)), edges) == expected


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = random.Random(0).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((50, spoke) for spoke in range(20, 90)),
        (1, 1),
        (2, 3),
        (3, 2),
    ]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), ScratchStore(spark)
    )
    assert_rows_equal(
        actual,
        [
            (node, component_id)
            for node, component_id in expected.items()
            if node != component_id
        ],
    )


def test_groups_near_duplicates_and_keeps_one_document_per_group(spark):
    long_text = generate_text(2_000, 1)
    other_text = generate_text(300, 2)
    docs = [
        (9, long_text),
        (4, long_text.replace("b", "B")),
        (7, long_text + " more"),
        (3, other_text),
        (5, None),
        (6, ""),
        (8, "unlike"),
    ]
    docs += [(doc_id, other_text) for doc_id in range(100, 130)]
    fingerprints = [(doc_id, brute_force.fingerprint(text)) for doc_id, text in docs]
    expected = brute_force.hamming_components(fingerprints, 3)
    assert set(expected.values()) == {3, 4, 5, 8}
    docs_df = table(spark, [*docs, (None, long_text), (9, long_text)])
    groups_df = simhash_groups(docs_df).select("doc_id", "component_id")
    assert_rows_equal(groups_df, [*expected.items(), (None, None), (9, 4)])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(3,), (4,), (5,), (8,), (None,)]
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(table(spark, [])).collect() == []
