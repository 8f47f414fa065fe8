"""Build a prefix trie over conversations and compute the savings from caching shared prefixes.

1. Encode each conversation as a *path* of 20 bytes per turn (see ``conversation_paths``) and deduplicate the paths.
2. Range-partition the distinct paths into shards, so that each shard holds a contiguous range of the trie's
   depth-first order and a hot prefix is spread over as many shards as it needs.
3. Encode each shard as balanced parentheses. Findclose delimits each subtree, the rank of "()" counts
   its leaves, and prefix sums give its conversation count and saved bytes.
4. Merge the partial aggregates of nodes that span shards. Only nodes on a shard's first and last path, its
   *boundary paths*, can do so; all other nodes are already final.

A very long conversation is split into bands of turns, with one path per band. Paths with the same first symbol
form a subtrie, and all subtries sit under one virtual root, so they are sharded the same way. When there are multiple
bands, the deeper subtries are built first, and each propagates its totals up the paths of its minimum ``conv_id``.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.llm.arrays import members
from pricepanel.llm.columns import set_default_arrow_batch_size
from pricepanel.llm.conversation_paths import SYMBOL_BYTES, build_banded_paths
from pricepanel.llm.parentheses import RangeMinTree, BalancedParentheses
from pricepanel.llm.scratch import ScratchStore

DIGESTS_PER_BATCH = 10_000
SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_bytes", "n_ends")
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *SUM_COLUMNS, "height")
SUBTRIE_COLUMNS = ("deeper_children", "deeper_leaves", "deeper_bytes")
PARTIAL_NODE_SCHEMA = " long, ".join(
    [*NODE_COLUMNS, "band", "shard", "ending binary, spine binary, parent_spine binary"]
)


class PrefixTrie(NamedTuple):
    """A conversation prefix trie. ``nodes`` has one row per distinct prefix of turns.

    A node is keyed by ``conv_id``, the minimum id of the conversations with that prefix, and ``depth``, its number
    of turns. It has ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children`` and ``n_ends``, the number of
    conversations that end there. ``n_leaves``, ``height`` and ``saved_bytes`` describe its subtree, including the
    node itself; each node saves the UTF-8 bytes of its last turn's text for all but one of its conversations.

    ``endings`` maps each ``conv_id`` to the ``ending`` hash of its terminal node. In ``nodes``, that column
    is null for non-terminal nodes.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = 100_000,
    band_turns: int = 2_048,
) -> PrefixTrie:
    """Build the prefix trie of ``turns`` (conv_id, turn, role, text) in shards of about ``shard_turns`` turns.

    ``conversations`` may list additional ``conv_id``s; those without turns count only toward the root.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest. A null role or text is treated as empty,
    a duplicate row counts as another turn, and rows with a null ``conv_id`` are ignored. Texts are never truncated.
    A conversation may make up any fraction of the table, because no row holds more than ``band_turns`` of its turns.
    Other columns are ignored. If there are no conversations, the trie has no nodes, not even a root.
    """
    if shard_turns < 1 or band_turns < 1:
        raise ValueError("shard_turns and band_turns must be positive")
    scratch = ScratchStore(turns.sparkSession)
    paths = build_banded_paths(turns, conversations, band_turns, scratch)
    endings = paths.filter("is_last").select("conv_id", _ending_hash())
    paths = paths.withColumns(dict.fromkeys(SUBTRIE_COLUMNS, F.lit(0)))
    if not (deep_paths := paths.filter("band > 0")).isEmpty():
        paths = scratch.store(
            _with_subtrie_totals(
                paths,
                _build_trie_nodes(deep_paths, shard_turns, scratch).filter("depth = 1"),
            )
        )

    # Drop the virtual root, and the subtrie roots after band 0, which duplicate the last node of the previous band.
    nodes = (
        _build_trie_nodes(paths, shard_turns, scratch)
        .filter("depth > 1 OR (depth = 1 AND band = 0)")
        .withColumns(
            {
                "depth": F.col("band") * band_turns + F.col("depth") - 1,
                "parent_conv_id": F.when(F.col("depth") > 1, F.col("parent_conv_id")),
            }
        )
    )
    return PrefixTrie(nodes.drop("band"), endings)


def compute_ending_digests(
    endings: DataFrame, ids_per_task: int = 500_000
) -> DataFrame:
    """Compute ``ends_sha256`` per ``ending``: the SHA-256 of its conversation ids, ascending and comma-separated.

    The ids of a skewed ending are sorted and serialized across many tasks. Hashing cannot be parallelized, so the
    serialized chunks then stream through a single task, which holds one chunk at a time.
    """
    set_default_arrow_batch_size()
    partitioned = endings.repartitionByRange(
        endings.count() // ids_per_task + 1, "ending", "conv_id"
    )
    serialized_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    chunks = partitioned.groupBy("ending", F.spark_partition_id()).agg(
        F.min("conv_id").alias("first"), serialized_ids.alias("ids")
    )
    sorted_chunks = (
        chunks.repartition("ending")
        .sortWithinPartitions("ending", "first")
        .select("ending", "ids")
    )
    return sorted_chunks.mapInArrow(_hash_runs, "ending binary, ends_sha256 string")


def _ending_hash() -> Column:
    return F.unhex(F.sha2("path", 256)).alias("ending")


def _build_trie_nodes(
    paths: DataFrame, shard_turns: int, scratch: ScratchStore
) -> DataFrame:
    """Build the trie nodes for ``paths``, with the virtual root at ``depth`` 0 and the subtrie roots at 1."""
    total_symbols = paths.agg(F.sum(F.length("path") / SYMBOL_BYTES)).first()[0] or 1
    distinct_paths = paths.groupBy("path", "band").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if("is_last").alias("n_ends"),
        F.max("turns_left").alias("turns_left"),
        *(F.sum(name).alias(name) for name in SUBTRIE_COLUMNS),
    )
    # Range bounds are existing paths, so only the last shard can be empty and adjacent shards have consecutive ids.
    partitioned = distinct_paths.repartitionByRange(
        math.ceil(total_symbols / shard_turns), "path"
    )
    shards = scratch.store(partitioned.withColumn("shard", F.spark_partition_id()))
    with_boundaries = shards.select("*", _ending_hash()).unionByName(
        _get_shard_boundary_paths(shards), allowMissingColumns=True
    )
    partial_nodes = scratch.store(
        with_boundaries.groupBy("shard").applyInArrow(
            _build_shard_nodes, PARTIAL_NODE_SCHEMA
        )
    )
    scratch.release(shards)
    return _merge_shared_nodes(partial_nodes)


def _with_subtrie_totals(paths: DataFrame, subtrie_roots: DataFrame) -> DataFrame:
    """Add to each path the totals of the deeper subtries in which its ``conv_id`` is the minimum."""
    band_window = Window.partitionBy("conv_id").orderBy(F.desc("band"))
    deeper_bands_window = band_window.rowsBetween(Window.unboundedPreceding, -1)
    # Subtract one leaf: the node that a subtrie attaches to has already been counted as one.
    running_sums = (
        F.sum(metric).over(deeper_bands_window)
        for metric in (F.col("n_leaves") - 1, "saved_bytes")
    )
    totals = map(F.zeroifnull, (F.lag("n_children").over(band_window), *running_sums))
    bands = paths.select("conv_id", "band").join(
        subtrie_roots, ["conv_id", "band"], "left"
    )
    subtrie_totals = bands.select("conv_id", "band", *totals).toDF(
        "conv_id", "band", *SUBTRIE_COLUMNS
    )
    return paths.drop(*SUBTRIE_COLUMNS).join(subtrie_totals, ["conv_id", "band"])


def _get_shard_boundary_paths(shards: DataFrame) -> DataFrame:
    """Return, for each shard, the last path of the previous shard and the first path of the next shard."""
    bounds = shards.groupBy("shard").agg(
        F.min("path").alias("first"), F.max("path").alias("last")
    )
    neighbour_paths = bounds.selectExpr(
        "stack(2, shard - 1, first, shard + 1, last) AS (shard, path)"
    )
    return neighbour_paths.join(bounds, "shard", "left_semi")


def _build_shard_nodes(shard: pa.Table) -> pa.Table:
    """Build one shard's nodes. Those shared with an adjacent shard have a ``spine`` key and partial aggregates."""
    shard = shard.sort_by("path")
    paths = shard["path"].to_pylist()
    symbols = np.frombuffer(b"".join(paths), ">u4").reshape(-1, SYMBOL_BYTES // 4)
    lengths = np.array([len(path) // SYMBOL_BYTES for path in paths])
    offsets = np.cumsum(lengths) - lengths
    lcp = np.append(_common_prefix_lengths(symbols, offsets, lengths), -1)
    local_rows = np.flatnonzero(shard["conv_id"].is_valid())
    prev_shard_lcp = lcp[local_rows[0]]
    next_shard_lcp = lcp[local_rows[-1] + 1]
    shard, lengths, offsets, lcp = (
        shard.take(local_rows),
        lengths[local_rows],
        offsets[local_rows],
        np.append(-1, lcp[local_rows[1:]]),
    )

    # Each path opens the nodes not shared with the previous path, and closes those not shared with the next path.
    n_opened = lengths - lcp
    n_closed = lengths - np.append(lcp[1:], -1)
    tree = BalancedParentheses(
        np.repeat(
            np.tile([True, False], len(local_rows)),
            np.column_stack([n_opened, n_closed]).ravel(),
        )
    )
    opens = tree.opens
    closes = tree.findclose(tree.opens)
    nodes = np.arange(len(opens))
    subtree_end = tree.node_rank(closes)
    depth = tree.excess[opens]
    parent = np.append(0, tree.node_rank(tree.enclose(opens[1:])))
    path_idx = np.repeat(np.arange(len(local_rows)), n_opened)
    is_path_end = depth == lengths[path_idx]
    on_last_path = subtree_end == len(nodes)
    in_prev_shard = (path_idx == 0) & (depth <= prev_shard_lcp)

    def sum_subtrees(values):
        prefix_sums = np.cumulative_sum(values, include_initial=True)
        return prefix_sums[subtree_end] - prefix_sums[nodes]

    def get_path_end_values(name):
        return np.where(is_path_end, shard[name].to_numpy()[path_idx], 0)

    n_convs = sum_subtrees(get_path_end_values("n_convs"))
    n_ends = get_path_end_values("n_ends")
    conv_id = RangeMinTree(shard["conv_id"].to_numpy()[path_idx]).minimum(
        nodes, subtree_end
    )
    text_bytes = np.append(
        0, symbols[(offsets[path_idx] + depth - 1)[1:], -1].astype(np.int64)
    )
    last_leaf_continues = on_last_path & (next_shard_lcp == lengths[-1])
    boundary_keys = np.full(len(nodes), None)
    boundary_keys[in_prev_shard] = _prefix_keys(paths[local_rows[0]], prev_shard_lcp)
    boundary_keys[on_last_path & (depth <= next_shard_lcp)] = _prefix_keys(
        paths[local_rows[-1]], next_shard_lcp
    )
    # Only the first shard containing a node counts it as a child and deducts the one cached copy of its text.
    n_children = np.bincount(parent[(depth > 0) & ~in_prev_shard], minlength=len(nodes))
    numeric_columns = {
        "conv_id": conv_id,
        "depth": depth,
        "parent_conv_id": np.ma.masked_where(depth == 0, conv_id[parent]),
        "n_convs": n_convs,
        "n_children": n_children + get_path_end_values("deeper_children"),
        "n_leaves": tree.leaf_rank(closes)
        - tree.leaf_rank(opens)
        - last_leaf_continues
        + sum_subtrees(get_path_end_values("deeper_leaves")),
        "saved_bytes": sum_subtrees(
            (n_convs - 1 + in_prev_shard) * text_bytes
            + get_path_end_values("deeper_bytes")
        ),
        "n_ends": n_ends,
        "height": tree.height(opens, closes)
        - RangeMinTree(-get_path_end_values("turns_left")).minimum(nodes, subtree_end),
        **{name: shard[name].to_numpy()[path_idx] for name in ("band", "shard")},
    }
    key_columns = {
        "ending": shard["ending"].take(pa.array(path_idx, mask=n_ends == 0)),
        "spine": pa.array(boundary_keys, pa.binary()),
        "parent_spine": pa.array(boundary_keys[parent], pa.binary(), mask=depth == 0),
    }
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in numeric_columns.items()}
        | key_columns
    )


def _common_prefix_lengths(
    symbols: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each path's longest common prefix (LCP) length with the previous path; -1 (no shared root) for the first."""
    lcp = np.minimum(lengths[1:], lengths[:-1])
    prev_idx, curr_idx = (
        members(starts, starts + lcp) for starts in (offsets[:-1], offsets[1:])
    )
    is_mismatch = (symbols[prev_idx] != symbols[curr_idx]).any(axis=1)
    pair_idx = np.repeat(np.arange(len(lcp)), lcp)[is_mismatch]
    np.minimum.at(lcp, pair_idx, prev_idx[is_mismatch] - offsets[pair_idx])
    return np.append(-1, lcp)


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """Return a hash key for each node on a path from the root to ``depth``. Keys are consistent across shards."""
    keys, digest = [], hashlib.sha256()
    for start in range(0, (depth + 1) * SYMBOL_BYTES, SYMBOL_BYTES):
        keys.append(digest.digest())
        digest.update(path[start : start + SYMBOL_BYTES])
    return keys


def _merge_shared_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge the partial rows of shared nodes (at most one per shard) and update their children's ``parent_conv_id``."""
    shared_nodes = partial_nodes.filter(F.col("spine").isNotNull())
    merged_nodes = shared_nodes.groupBy("spine", "parent_spine", "depth").agg(
        *(F.min(name).alias(name) for name in ("conv_id", "band", "shard")),
        *(F.sum(name).alias(name) for name in SUM_COLUMNS),
        *(F.max(name).alias(name) for name in ("height", "ending")),
    )
    nodes = partial_nodes.filter(F.col("spine").isNull()).unionByName(
        merged_nodes, allowMissingColumns=True
    )
    min_conv_id = F.min("conv_id").over(Window.partitionBy("spine"))
    parents = shared_nodes.select(
        "shard",
        F.col("spine").alias("parent_spine"),
        min_conv_id.alias("parent_conv_id"),
    )
    updated_children = nodes.drop("parent_conv_id").join(
        parents.hint("shuffle_hash"), ["shard", "parent_spine"]
    )
    return (
        nodes.filter(F.col("parent_spine").isNull())
        .unionByName(updated_children)
        .select(*NODE_COLUMNS, "band", "ending")
    )


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_group(group):
        digest = hashlib.sha256(next(group)[1])
        for _, ids in group:
            digest.update(b"," + ids)
        return digest.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["ending"].to_pylist(), batch["ids"].to_pylist())
    )
    digests = (
        (ending, hash_group(group))
        for ending, group in itertools.groupby(rows, lambda row: row[0])
    )
    for batch in itertools.batched(digests, DIGESTS_PER_BATCH):
        yield pa.record_batch(
            dict(zip(("ending", "ends_sha256"), map(list, zip(*batch))))
        )
