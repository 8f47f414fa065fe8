"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and a self-join of binary tries.

The join traverses pairs of trie nodes top-down and prunes a pair once the Hamming distance between their
prefixes exceeds the distance budget. Two fingerprints within the budget match exactly on at least one of
budget + 1 bit blocks, so each block gets its own trie, with keys rotated to start with that block and no
mismatches allowed in its levels. Node pairs with too many fingerprints for one task are split in Spark;
the rest are traversed to their leaves within a task.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from pricepanel.llm.arrays import runs
from pricepanel.llm.columns import make_batched_udf, utf8
from pricepanel.llm.components import connected_components
from pricepanel.llm.scratch import ScratchStore

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 50_000
NODE_PAIRS_PER_BATCH = 100_000
LEVELS_PER_SPLIT = 4
NODE_PAIR_COLUMNS = ["trie", "left", "right"]


def simhash(data: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash: each bit is set if more than half of the shingles' XXH64 hashes set it."""
    words = data.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(shingle_size))))
    hashes = map(xxh64_digest, shingles, itertools.repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    while digests := b"".join(itertools.islice(hashes, SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes(),
        signed=True,
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_fingerprints_per_task: int = 200_000,
) -> DataFrame:
    """Cluster near-duplicate documents and return (doc_id, fingerprint, component_id) for each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is
    the smallest id in the connected component.

    Texts are ASCII-lowercased and split on ASCII whitespace. Shingles are weighted by frequency, and a text
    shorter than ``shingle_words`` forms a single shingle. Fingerprints are deduplicated before the join.
    ``max_fingerprints_per_task`` limits how much one task holds and does not affect the result.

    Null and blank texts have fingerprint zero and are matched like any other. Rows with a null id are excluded
    from matching and have a null component. Rows that share an id are all returned, in the same component.
    Texts are not truncated, other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"shingle_words must be positive and max_distance from 0 to {FINGERPRINT_BITS - 1}"
        )
    scratch = ScratchStore(docs.sparkSession)
    simhash_udf = make_batched_udf(
        functools.partial(simhash, shingle_words=shingle_words), "long"
    )
    fingerprints = scratch.store(
        docs.select(
            F.col("doc_id").cast("long"), simhash_udf(utf8("text")).alias("fingerprint")
        )
    )
    representatives = scratch.store(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        like=fingerprints,
    )
    exact_match_edges = (
        fingerprints.dropna()
        .join(representatives.hint("merge"), "fingerprint")
        .select("doc_id", "node")
    )
    edges = find_spanning_edges(
        representatives, max_distance, max_fingerprints_per_task, scratch
    ).union(exact_match_edges)
    components = connected_components(
        edges, scratch, like=fingerprints
    ).withColumnRenamed("node", "doc_id")
    return fingerprints.join(components.hint("merge"), "doc_id", "left").select(
        "doc_id", "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Filter ``docs`` to rows whose id is null or the smallest in their ``simhash_groups`` component."""
    groups = simhash_groups(docs, shingle_words, max_distance)
    duplicates = (
        groups.filter(F.col("doc_id") != F.col("component_id"))
        .select("doc_id")
        .hint("shuffle_hash")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_fingerprints_per_task: int,
    scratch: ScratchStore,
) -> DataFrame:
    """Return edges that yield the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` has columns (fingerprint, node). Each traversal row assigns one fingerprint to a pair of
    trie nodes, identified by their bit prefixes.
    """
    depth = FINGERPRINT_BITS // (max_distance + 1)
    keys = F.array(
        *(
            _rotate_left(F.col("fingerprint"), trie * depth)
            for trie in range(max_distance + 1)
        )
    )
    rows = fingerprints.select("node", F.posexplode(keys).alias("trie", "key"))
    rows = rows.withColumns({"left": _path(depth), "right": _path(depth)})
    edge_dfs = []
    while True:
        has_left, has_right = (
            F.bool_or(_path(depth) == F.col(side)) for side in ("left", "right")
        )
        pair_sizes = rows.groupBy(NODE_PAIR_COLUMNS).agg(
            F.count("*").alias("size"), (has_left & has_right).alias("occupied")
        )
        oversized_pairs = scratch.store(
            pair_sizes.filter(F.col("size") > max(max_fingerprints_per_task, 2))
        )
        small_pair_rows = rows.join(oversized_pairs, NODE_PAIR_COLUMNS, "left_anti")
        # Partition by a hash: Spark would elide a repartition on the join keys, then might split a pair when splitting the join.
        sorted_rows = small_pair_rows.repartition(
            F.xxhash64(*NODE_PAIR_COLUMNS)
        ).sortWithinPartitions(*NODE_PAIR_COLUMNS, "key")
        walk_partition = functools.partial(
            _walk_partition, depth=depth, budget=max_distance
        )
        edge_dfs.append(sorted_rows.mapInArrow(walk_partition, "node long, other long"))
        if oversized_pairs.filter("occupied").isEmpty():
            return functools.reduce(DataFrame.union, edge_dfs)
        levels = min(LEVELS_PER_SPLIT, FINGERPRINT_BITS - depth)
        rows = rows.join(
            oversized_pairs.filter("occupied"), NODE_PAIR_COLUMNS, "left_semi"
        )
        rows = scratch.store(_descend_trie(rows, depth, levels, max_distance))
        depth += levels


def _rotate_left(bits: Column, shift: int) -> Column:
    return (
        F.shiftleft(bits, shift).bitwiseOR(
            F.shiftrightunsigned(bits, FINGERPRINT_BITS - shift)
        )
        if shift
        else bits
    )


def _path(depth: int) -> Column:
    return F.shiftrightunsigned("key", FINGERPRINT_BITS - depth)


def _descend_trie(rows: DataFrame, depth: int, levels: int, budget: int) -> DataFrame:
    """Descend by ``levels``, pairing each fingerprint's node with the opposite node's descendants within ``budget``."""
    opposite_path = F.when(_path(depth) == F.col("left"), F.col("right")).otherwise(
        F.col("left")
    )
    own_path = _path(depth + levels)
    other_path = F.shiftleft(opposite_path, levels).bitwiseOR(F.col("branch"))
    return (
        rows.withColumn("branch", F.explode(F.sequence(F.lit(0), F.lit(2**levels - 1))))
        .filter(F.bit_count(own_path.bitwiseXOR(other_path)) <= budget)
        .select(
            "node",
            "trie",
            "key",
            F.least(own_path, other_path).alias("left"),
            F.greatest(own_path, other_path).alias("right"),
        )
    )


def _walk_partition(
    batches: Iterator[pa.RecordBatch], depth: int, budget: int
) -> Iterator[pa.RecordBatch]:
    """Join the node pairs of a sorted partition, carrying over each batch's last pair as it may be incomplete."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_pair_start = int(
            runs(*(rows[name].to_numpy() for name in NODE_PAIR_COLUMNS))[0][-1]
        )
        pending = [rows[last_pair_start:]]
        yield _build_spanning_forest(rows[:last_pair_start], depth, budget)
    yield from (_build_spanning_forest(rows, depth, budget) for rows in pending)


def _build_spanning_forest(
    rows: pa.RecordBatch, depth: int, budget: int
) -> pa.RecordBatch:
    """Merge matches with union-find, returning at most one edge per row regardless of how many pairs match."""
    nodes, keys, left, right = (
        rows[name].to_numpy() for name in ("node", "key", "left", "right")
    )
    keys, left, right = (column.view(np.uint64) for column in (keys, left, right))
    starts, ends = runs(rows["trie"].to_numpy(), left, right)
    left_counts = np.cumulative_sum(
        keys >> (FINGERPRINT_BITS - depth) == left, include_initial=True
    )
    splits = starts + left_counts[ends] - left_counts[starts]
    distances = np.bitwise_count(left[starts] ^ right[starts])
    pairs = np.stack(
        [starts, splits, np.where(distances, splits, starts), ends, distances]
    )
    pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3])]
    roots = np.arange(len(keys))
    for src, dst in _find_matching_pairs(keys, pairs, depth, budget):
        while (is_unmerged := roots[src] != roots[dst]).any():
            src = roots[src[is_unmerged]]
            dst = roots[dst[is_unmerged]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(next_roots := roots[roots], roots):
                roots = next_roots
    has_parent = roots != np.arange(len(keys))
    return pa.record_batch(
        {"node": nodes[has_parent], "other": nodes[roots[has_parent]]}
    )


def _find_matching_pairs(
    keys: np.ndarray, pairs: np.ndarray, depth: int, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of key pairs within Hamming distance ``budget``.

    Each trie node is a range of the sorted keys. ``pairs`` has one column per node pair, holding the start
    and end of both nodes and the distance between their prefixes.
    """

    @functools.cache
    def cumulative_zero_counts(level):
        return np.cumulative_sum(
            keys >> (FINGERPRINT_BITS - 1 - level) & 1 == 0,
            dtype=np.int32,
            include_initial=True,
        )

    stack = [(depth, pairs)]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > NODE_PAIRS_PER_BATCH:
            stack += [(depth, half) for half in np.array_split(pairs, 2, axis=1)]
            continue
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        src = pairs[0, is_leaf_pair]
        dst = pairs[2, is_leaf_pair]
        is_match = np.bitwise_count(keys[src] ^ keys[dst]) <= budget
        yield src[is_match], dst[is_match]
        if not is_leaf_pair.all():
            stack.append(
                (
                    depth + 1,
                    _expand_child_pairs(
                        cumulative_zero_counts(depth), pairs[:, ~is_leaf_pair], budget
                    ),
                )
            )


def _expand_child_pairs(
    zero_counts: np.ndarray, pairs: np.ndarray, budget: int
) -> np.ndarray:
    """Return the distinct unordered pairs of non-empty child nodes within the distance budget.

    ``zero_counts[i]`` is the number of keys before index ``i`` that have a 0 bit at this level.
    """
    start, end, other_start, other_end, distances = pairs
    split = start + zero_counts[end] - zero_counts[start]
    other_split = other_start + zero_counts[other_end] - zero_counts[other_start]
    children = np.hstack(
        [
            (start, split, other_start, other_split, distances),
            (split, end, other_split, other_end, distances),
            (start, split, other_split, other_end, distances + 1),
            (split, end, other_start, other_split, distances + 1),
        ]
    )
    start, end, other_start, other_end, distances = children
    return children[
        :,
        (start < end)
        & (other_start < other_end)
        & (start <= other_start)
        & (distances <= budget),
    ]
