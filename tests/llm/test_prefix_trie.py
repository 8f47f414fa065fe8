"""Test the conversation prefix trie against a brute-force implementation. All chat turns are synthetic."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricepanel.llm.parentheses import RangeMinTree, BalancedParentheses
from pricepanel.llm.prefix_trie import (
    NODE_COLUMNS,
    build_prefix_trie,
    compute_ending_digests,
)
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
COALESCE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.enabled"


def make_turns_df(spark, rows):
    df = with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA).coalesce(3))
    return df.selectExpr(
        "*",
        *(f"'kept' AS {name}" for name in ("path", "step", "shard", "depth", "ending")),
    )


def generate_branching_chats(seed):
    """Generate chats that extend, truncate or duplicate earlier ones. A third are identical; most share a first turn."""
    rng = random.Random(seed)
    turns = [
        (role, text)
        for role in ("user", "assistant", "")
        for text in ("hi", "ça va?", "", "ok " * 50)
    ]
    chats = [(turns[0], turns[5]), (turns[0],) * 40]
    while len(chats) < 150:
        base_chat = rng.choice(chats)
        new_chat = base_chat[: rng.randint(0, len(base_chat))] + tuple(
            rng.choices(turns, k=rng.randrange(4))
        )
        chats.append(rng.choice([chats[0], new_chat, new_chat]))
    return dict(zip(rng.sample(range(-99, 2_000), len(chats)), chats))


@given(st.lists(st.integers(0, 3), max_size=700))
@settings(deadline=None)
def test_balanced_parentheses_navigation_matches_stack_traversal(close_counts):
    bits, depth = [True], 1
    for close_count in close_counts:
        close_count = min(close_count, depth - 1)
        bits, depth = [*bits, *[False] * close_count, True], depth - close_count + 1
    bits += [False] * depth
    stack, closes, parents, heights = [], {}, {}, {}
    for pos, is_open in enumerate(bits):
        if is_open:
            parents[pos] = stack[-1] if stack else None
            stack.append(pos)
            heights |= {
                ancestor: max(heights.get(ancestor, 0), len(stack) - 1 - i)
                for i, ancestor in enumerate(stack)
            }
        else:
            closes[stack.pop()] = pos
    tree = BalancedParentheses(np.array(bits))
    text = "".join(")("[bit] for bit in bits)
    actual_closes = tree.findclose(tree.opens)
    assert actual_closes.tolist() == [closes[pos] for pos in parents]
    assert [None, *tree.enclose(tree.opens[1:])] == list(parents.values())
    assert tree.height(tree.opens, actual_closes).tolist() == [
        heights[pos] for pos in parents
    ]
    assert (tree.leaf_rank(actual_closes) - tree.leaf_rank(tree.opens)).tolist() == [
        text[pos : closes[pos] + 1].count("()") for pos in parents
    ]


@pytest.mark.parametrize("size", [1, 15, 16, 17, 255, 256, 5_000])
def test_range_minimum_queries_match_brute_force(size):
    rng = np.random.default_rng(size)
    values = rng.integers(-(2**62), 2**62, size)
    starts, ends = np.sort(rng.integers(0, size, (2, 500)), axis=0)
    expected = [values[start : end + 1].min() for start, end in zip(starts, ends)]
    assert RangeMinTree(values).minimum(starts, ends + 1).tolist() == expected


@pytest.mark.parametrize(
    ("shard_turns", "band_turns"), [(3, 2_048), (40, 2), (500, 1), (100_000, 2_048)]
)
def test_nodes_match_brute_force_across_shard_and_band_sizes(
    spark, shard_turns, band_turns
):
    chats = generate_branching_chats(shard_turns)
    rows = [
        (conv_id, 3 * i - 5, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    conversations_df = spark.createDataFrame(
        [(conv_id,) for conv_id in chats], "conv_id long"
    )
    trie = build_prefix_trie(
        make_turns_df(spark, rows), conversations_df, shard_turns, band_turns
    )

    expected = brute_force.trie_nodes(chats)
    assert_rows_equal(trie.nodes.select(*NODE_COLUMNS), [node for node, _ in expected])
    endings_df = trie.nodes.join(
        trie.endings.toDF("member", "ending"), "ending"
    ).select("conv_id", "depth", "member")
    assert_rows_equal(
        endings_df,
        [(*node[:2], member) for node, members in expected for member in members],
    )
    digests_df = trie.nodes.join(
        compute_ending_digests(trie.endings, ids_per_task=7), "ending"
    )
    assert_rows_equal(
        digests_df.select("conv_id", "depth", "ends_sha256"),
        [
            (*node[:2], hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
            for node, ids in expected
            if ids
        ],
    )


def test_skewed_conversation_is_split_across_tasks(spark):
    """The second conversation shares its first 5,000 turns with the first, then diverges."""
    turns_df = spark.range(45_001).selectExpr(
        "if(id < 40000, 1, 2) AS conv_id",
        "id % 40000 AS turn",
        "'user' AS role",
        "if(id = 45000, 'bye', 'hi') AS text",
    )
    spark.conf.set(COALESCE_PARTITIONS_CONF, False)
    try:
        nodes = (
            build_prefix_trie(turns_df, shard_turns=8_000)
            .nodes.select(*NODE_COLUMNS)
            .toArrow()
        )
    finally:
        spark.conf.unset(COALESCE_PARTITIONS_CONF)
    shared_nodes = [
        (
            1,
            depth,
            1 if depth else None,
            2,
            1 + (depth == 5_000),
            2,
            2 * min(5_001 - depth, 5_000),
            0,
            40_000 - depth,
        )
        for depth in range(5_001)
    ]
    unshared_nodes = [
        (1, 40_000 - height, 1, 1, int(height > 0), 1, 0, int(height == 0), height)
        for height in range(35_000)
    ]
    assert_rows_equal(
        nodes, [*shared_nodes, *unshared_nodes, (2, 5_001, 1, 1, 0, 1, 0, 1, 0)]
    )


def test_handles_null_duplicate_oversized_and_ambiguous_turns(spark):
    long_text = "é" * 1_000_000
    rows = [
        *[
            (1, 0, "user", long_text),
            (1, None, None, None),
            (2, 5, "", ""),
            (2, 9, "user", long_text),
        ],
        *[
            (3, 0, "us", "er"),
            (4, 0, "use", "r"),
            (5, 0, "us", "er"),
            (5, 0, "us", "er"),
            (None, 0, "user", "lost"),
        ],
    ]
    shared_turns = (("", ""), ("user", long_text))
    chats = {
        1: shared_turns,
        2: shared_turns,
        3: (("us", "er"),),
        4: (("use", "r"),),
        5: (("us", "er"),) * 2,
    }
    nodes = build_prefix_trie(make_turns_df(spark, rows)).nodes
    assert_rows_equal(
        nodes.select(*NODE_COLUMNS), [node for node, _ in brute_force.trie_nodes(chats)]
    )
    assert nodes.filter("depth = 0").first().saved_bytes == 2_000_002


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    assert_rows_equal(
        build_prefix_trie(make_turns_df(spark, rows)).nodes.select("depth", "n_convs"),
        [(0, 2), (1, 2), (2, 2)],
    )


def test_empty_input_returns_at_most_a_root_node(spark):
    empty_df = make_turns_df(spark, [])
    assert [to_tuples(df) for df in build_prefix_trie(empty_df)] == [[], []]
    nodes = build_prefix_trie(empty_df, spark.range(4, 7).toDF("conv_id")).nodes
    assert to_tuples(nodes.select(*NODE_COLUMNS)) == [(4, 0, None, 3, 0, 1, 0, 3, 0)]
