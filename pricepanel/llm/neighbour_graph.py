"""Build a global inner-product k-nearest-neighbour graph with NN-descent.

NN-descent (Dong, Charikar and Li, 2011) refines an approximate graph by repeatedly comparing neighbours of neighbours.
Each iteration joins the edges with the vectors so that a node's neighbours form a *candidate group*. Pairs within a
group become candidate edges, and every node keeps its top-scoring ones. Nodes are numbered from 0 and partitioned into
blocks. Blocks only limit the data held by a task: edges can connect any two blocks.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pricepanel.llm.arrays import GOLDEN_RATIO_64, index_within_run, runs
from pricepanel.llm.columns import join_aggregate
from pricepanel.llm.scratch import ScratchStore

NODES_PER_BLOCK = 4_096
MAX_GROUP_SIZE = 256
CANDIDATES_PER_GROUP = 8
NUM_RANDOM_PARTITIONINGS = 4
NODES_PER_CELL = 128
CONVERGENCE_THRESHOLD = 0.05
NEIGHBOUR_LIST_SCHEMA = "node long, code binary, other array<long>, score array<double>, fresh array<boolean>"
GROUP_BLOCK_SCHEMA = "block int, node array<long>, to_beat array<double>, codes binary, seats array<array<long>>"
CANDIDATE_EDGE_SCHEMA = (
    "block int, node array<long>, other array<long>, score array<double>"
)
PACKED_BLOCK_SCHEMA = "block int, vectors binary, degrees binary, neighbours binary"


class GraphIndex(NamedTuple):
    """A nearest-neighbour graph and the lookup tables needed to search it.

    ``graph`` has one row per distinct vector with its neighbours, and ``members`` maps vector digests to ids.
    ``entries`` has one entry node for each key that ``entry_keys`` produces for the indexed vectors. ``packed`` is
    the graph serialised as one row per block, which the search reads at every step.
    """

    graph: DataFrame
    members: DataFrame
    entries: DataFrame
    packed: DataFrame
    nodes: int
    blocks: int
    dimensions: int


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return (vec_id, vector, digest) for rows with a non-null id and a finite, non-zero ``embedding``."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    vectors = df.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )
    return vectors.withColumn(
        "digest", F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    )


def build_index(df: DataFrame, degree: int = 32) -> GraphIndex:
    """Index every valid (vec_id, embedding) row, deduplicating identical vectors into a single node.

    The initial candidate groups are random sets of nodes and random-projection cells. NN-descent runs until an
    iteration improves fewer than 5% of the edges.
    """
    scratch = ScratchStore(df.sparkSession)
    vectors = select_valid_vectors(df)
    nodes = _assign_node_ids(
        vectors.select("digest", "vector").dropDuplicates(["digest"]), scratch
    )
    num_nodes, dimensions = nodes.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_blocks = (
        min(
            num_cores * math.ceil(num_nodes / NODES_PER_BLOCK / num_cores),
            num_nodes // NODES_PER_CELL,
        )
        or 1
    )
    code = F.arrow_udf(
        lambda batch: _quantize_vectors(to_padded_matrix(batch, dimensions)), "binary"
    )("vector")
    quantized = scratch.store(
        nodes.select(
            "node", code.alias("code"), entry_keys(num_nodes, dimensions).alias("keys")
        )
    )

    empty_edge_columns = {
        name: F.array().cast(f"array<{dtype}>")
        for name, dtype in (("other", "long"), ("score", "double"))
    }
    neighbour_lists = quantized.select("node", "code").withColumns(empty_edge_columns)
    group_keys = F.array_append(
        F.slice("keys", 1, NUM_RANDOM_PARTITIONINGS),
        F.floor(F.col("node") / NODES_PER_CELL),
    )
    memberships = quantized.select(
        F.explode(group_keys).alias("host"), "node", F.lit(True).alias("fresh")
    )
    previous_lists = []
    while (
        not previous_lists
        or _new_edge_fraction(neighbour_lists) >= CONVERGENCE_THRESHOLD
    ):
        neighbour_lists = scratch.store(
            _refine_neighbours(
                neighbour_lists,
                _assign_candidate_groups(memberships),
                degree,
                num_blocks,
            )
        )
        scratch.release(*previous_lists)
        memberships = _build_neighbourhoods(neighbour_lists)
        previous_lists = [neighbour_lists]

    graph = scratch.store(
        nodes.join(
            _build_adjacency(neighbour_lists, degree, num_nodes).hint("shuffle_hash"),
            "node",
        ),
        like=nodes,
    )
    node_keys = quantized.select(F.explode("keys").alias("key"), "node")
    entries = scratch.store(
        node_keys.groupBy("key").agg(F.min("node").alias("node")), like=nodes
    )
    scratch.release(nodes, quantized, neighbour_lists)
    by_block = group_by_block(
        graph.select(
            block_id_column("node", num_blocks), "node", "vector", "neighbours"
        ),
        num_blocks,
    )
    packed = scratch.store(
        by_block.applyInArrow(
            lambda block: _pack_block(block, num_nodes, dimensions), PACKED_BLOCK_SCHEMA
        )
    )
    return GraphIndex(
        graph,
        vectors.select("digest", "vec_id"),
        entries,
        packed,
        num_nodes,
        num_blocks,
        dimensions,
    )


def entry_keys(num_nodes: int, dimensions: int) -> Column:
    """Return the cell id of ``vector`` in each random partitioning, followed by an exact-match hash key."""

    def compute_cell_ids(vectors: pa.Array) -> pa.Array:
        num_bits = (num_nodes // NODES_PER_CELL).bit_length()
        hyperplanes = np.random.default_rng(0).normal(
            size=(dimensions, NUM_RANDOM_PARTITIONINGS * num_bits)
        )
        sign_bits = (to_padded_matrix(vectors, dimensions) @ hyperplanes > 0).reshape(
            len(vectors), NUM_RANDOM_PARTITIONINGS, num_bits
        )
        cell_ids = -1 - (
            sign_bits @ (NUM_RANDOM_PARTITIONINGS << np.arange(num_bits))
            + np.arange(NUM_RANDOM_PARTITIONINGS)
        )
        return to_list_array(
            np.full(len(vectors), NUM_RANDOM_PARTITIONINGS), cell_ids.ravel()
        )

    return F.array_append(
        F.arrow_udf(compute_cell_ids, "array<long>")("vector"), F.xxhash64("digest")
    )


def top_n_per_key(df: DataFrame, n: int, key: str, *order_by: Column) -> DataFrame:
    """Return the top ``n`` rows per key with their ``rank``. Spark also applies the limit before the shuffle."""
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= n)


def block_id_column(id_column: Column | str, num_blocks: int) -> Column:
    return F.pmod(id_column, F.lit(num_blocks)).cast("int").alias("block")


def group_by_block(df: DataFrame, num_blocks: int) -> GroupedData:
    """Group by ``block``, one per partition. Blocks cost about the same, so hash collisions would cause skew."""
    return df.repartitionById(num_blocks, "block").groupBy("block")


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every element in a list array."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy()
    return np.arange(len(lists)).repeat(sizes), lists.flatten().to_numpy(
        zero_copy_only=False
    )


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.cumulative_sum(sizes, dtype=np.int32, include_initial=True), values
    )


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric lists to matrix rows, truncated or zero-padded to ``width``."""
    rows, values = flatten_list_array(lists)
    padded = np.zeros((len(lists), width), values.dtype)
    columns = index_within_run(rows)
    padded[rows[columns < width], columns[columns < width]] = values[columns < width]
    return padded


def node_id_dtype(num_nodes: int) -> np.dtype:
    """Return the smallest signed integer dtype that can hold the ids of ``num_nodes`` nodes."""
    return np.min_scalar_type(-num_nodes - 1)


def _pack_block(block: pa.Table, num_nodes: int, dimensions: int) -> pa.Table:
    block = block.sort_by("node")
    rows, neighbours = flatten_list_array(block["neighbours"])
    arrays = {
        "vectors": to_padded_matrix(block["vector"], dimensions),
        "degrees": np.bincount(rows, minlength=len(block)).astype(np.int32),
        "neighbours": neighbours.astype(node_id_dtype(num_nodes)),
    }
    return pa.table(
        {"block": block["block"][:1]}
        | {name: [values.tobytes()] for name, values in arrays.items()}
    )


def _assign_node_ids(df: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Store the rows with consecutive ``node`` ids from 0. Only one count per partition is collected to the driver."""
    with_sparse_ids = scratch.store(
        df.withColumn("node", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("node", 33).cast("int")
    sizes = dict(with_sparse_ids.groupBy(partition_id).count().collect())
    offsets = np.cumulative_sum(
        [sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)],
        include_initial=True,
    )
    with_dense_ids = scratch.store(
        with_sparse_ids.withColumn(
            "node", F.col("node") % 2**33 + F.get(F.lit(offsets), partition_id)
        )
    )
    scratch.release(with_sparse_ids)
    return with_dense_ids


def _new_edge_fraction(neighbour_lists: DataFrame) -> float:
    return (
        neighbour_lists.select(F.explode("fresh").alias("fresh"))
        .agg(F.avg(F.col("fresh").cast("int")))
        .first()[0]
        or 0.0
    )


def _build_neighbourhoods(neighbour_lists: DataFrame) -> DataFrame:
    """Return one row per forward and reverse neighbour of each node, keyed by that node as ``host``."""
    edges = neighbour_lists.select("node", F.inline(F.arrays_zip("other", "fresh")))
    return edges.selectExpr(
        "stack(2, node, other, other, node) AS (host, node)", "fresh"
    )


def _assign_candidate_groups(memberships: DataFrame) -> DataFrame:
    """Add the candidate group id, ``meeting``. Hub neighbourhoods can be arbitrarily large, so their keys are salted."""
    with_counts = join_aggregate(
        memberships, memberships.groupBy("host").count(), "host"
    )
    salt = F.pmod(
        F.xxhash64("node", "host", "count"), F.ceil(F.col("count") / MAX_GROUP_SIZE)
    )
    return with_counts.withColumn("meeting", F.col("host") + F.shiftleft(salt, 36))


def _refine_neighbours(
    neighbour_lists: DataFrame, memberships: DataFrame, degree: int, num_blocks: int
) -> DataFrame:
    """Run one NN-descent iteration: generate candidate edges per group and keep each node's top ``degree`` edges."""
    # ``seat`` encodes the group id plus a low bit that is set if the node is a member through a new edge.
    encoded_memberships = memberships.selectExpr(
        "node", "2 * meeting + bigint(fresh) AS seat"
    )
    threshold = F.coalesce(F.get("score", degree - 1), F.lit(-math.inf)).alias(
        "to_beat"
    )
    with_vectors = encoded_memberships.join(
        neighbour_lists.select("node", "code", threshold).hint("merge"), "node"
    )
    packed_groups = with_vectors.mapInArrow(
        lambda batches: (_pack_groups_by_block(batch, num_blocks) for batch in batches),
        GROUP_BLOCK_SCHEMA,
    )
    candidate_edges = group_by_block(packed_groups, num_blocks).applyInArrow(
        lambda block: _generate_candidate_edges(block, num_blocks),
        CANDIDATE_EDGE_SCHEMA,
    )
    existing_edges = neighbour_lists.select(
        "node", "code", "other", "score", block_id_column("node", num_blocks)
    )
    cogrouped = group_by_block(existing_edges, num_blocks).cogroup(
        group_by_block(candidate_edges, num_blocks)
    )
    return cogrouped.applyInArrow(
        lambda existing, candidates: _select_top_edges(existing, candidates, degree),
        NEIGHBOUR_LIST_SCHEMA,
    )


def _build_adjacency(
    neighbour_lists: DataFrame, degree: int, num_nodes: int
) -> DataFrame:
    """Combine forward edges, the top reverse edges and an edge to the next node id, which keeps the graph connected."""
    edges = neighbour_lists.select(
        F.col("node").alias("source"), F.inline(F.arrays_zip("other", "score"))
    )
    reverse_edges = top_n_per_key(
        edges.withColumnRenamed("other", "node"),
        2 * degree,
        "node",
        F.desc("score"),
        F.asc("source"),
    )
    sources = reverse_edges.groupBy("node").agg(
        F.collect_list("source").alias("sources")
    )
    neighbours = F.concat(
        "other",
        F.coalesce("sources", F.array()),
        F.array((F.col("node") + 1) % max(num_nodes, 1)),
    )
    return join_aggregate(neighbour_lists, sources, "node", "left").select(
        "node", F.array_distinct(neighbours).alias("neighbours")
    )


def _quantized_dtype(dimensions: int) -> np.dtype:
    return np.dtype([("scale", "<f8"), ("unit", "<f2", (dimensions,))])


def _quantize_vectors(vectors: np.ndarray) -> pa.Array:
    """Quantize vectors to half precision, which is enough to build the graph and cuts shuffle size to a quarter."""
    codes = np.empty(len(vectors), _quantized_dtype(vectors.shape[1]))
    codes["scale"] = np.abs(vectors).max(axis=1)
    codes["unit"] = vectors / codes["scale"][:, None]
    return pa.array([code.tobytes() for code in codes], pa.binary())


def _pack_groups_by_block(batch: pa.RecordBatch, num_blocks: int) -> pa.RecordBatch:
    """Pack memberships by their group's block, sending a node's vector once for all its groups in that block."""
    nodes = batch["node"].to_numpy()
    memberships = batch["seat"].to_numpy()
    block_ids = (
        ((memberships >> 1).view(np.uint64) * GOLDEN_RATIO_64 >> 32) % num_blocks
    ).astype(np.int32)
    order = np.argsort(block_ids, kind="stable")
    starts, ends = runs(block_ids[order], nodes[order])
    block_nodes = batch.take(order[starts])
    block_ids, sizes = np.unique_counts(block_ids[order[starts]])
    list_columns = {
        name: to_list_array(sizes, block_nodes[name]) for name in ("node", "to_beat")
    }
    codes = pc.binary_join(
        to_list_array(sizes, block_nodes["code"]),
        pa.scalar(b"", block_nodes["code"].type),
    )
    memberships = to_list_array(sizes, to_list_array(ends - starts, memberships[order]))
    return pa.record_batch(
        {"block": block_ids} | list_columns | {"codes": codes, "seats": memberships}
    )


def _generate_candidate_edges(packed_groups: pa.Table, num_blocks: int) -> pa.Table:
    """Return each node's top candidates per group that outscore its worst edge, packed by the node's block.

    Pairs in which both nodes are members through old edges have already been compared and are excluded.
    """
    nodes, first_indices, inverse = np.unique(
        flatten_list_array(packed_groups["node"])[1],
        return_index=True,
        return_inverse=True,
    )
    codes = b"".join(packed_groups["codes"].to_pylist())
    codes = np.frombuffer(
        codes, _quantized_dtype((len(codes) // len(inverse) - 8) // 2)
    )[first_indices]
    normalized = codes["unit"].astype(np.float32)
    scales = codes["scale"]
    thresholds = flatten_list_array(packed_groups["to_beat"])[1][first_indices]
    rows, memberships = flatten_list_array(
        packed_groups["seats"].combine_chunks().flatten()
    )
    members = inverse[rows]
    order = np.argsort(
        np.unique_inverse(memberships >> 1)[1] << 33 | members << 1 | ~memberships & 1
    )
    order = order[runs(memberships[order] >> 1, members[order])[0]]
    members = members[order]
    is_new = memberships[order] & 1 == 1

    candidates = np.zeros((len(members), CANDIDATES_PER_GROUP), np.int32)
    scores = np.full(candidates.shape, -np.inf)
    for start, end in zip(*runs(memberships[order] >> 1)):
        group = slice(start, end)
        k = min(CANDIDATES_PER_GROUP, end - start)
        vectors = normalized[members[group]] * scales[members[group], None]
        products = np.where(
            is_new[group, None] | is_new[group], vectors @ vectors.T, -np.inf
        )
        np.fill_diagonal(products, -np.inf)
        top_k = np.argpartition(products, -k, axis=1)[:, -k:]
        candidates[group, :k], scores[group, :k] = members[group][
            top_k
        ], np.take_along_axis(products, top_k, axis=1)

    rows, columns = np.nonzero(scores > thresholds[members, None])
    edge_keys = (
        np.argsort(nodes % num_blocks).argsort()[members[rows]] << 32
        | candidates[rows, columns]
    )
    unique_indices = edge_keys.argsort()
    unique_indices = unique_indices[runs(edge_keys[unique_indices])[0]]
    rows = rows[unique_indices]
    columns = columns[unique_indices]
    edges = {
        "node": nodes[members[rows]],
        "other": nodes[candidates[rows, columns]],
        "score": scores[rows, columns],
    }
    block_ids, sizes = np.unique_counts(edges["node"] % num_blocks)
    list_columns = {
        name: to_list_array(sizes, values) for name, values in edges.items()
    }
    return pa.table({"block": block_ids.astype(np.int32)} | list_columns)


def _select_top_edges(
    existing: pa.Table, candidates: pa.Table, degree: int
) -> pa.Table:
    """Return each node's top ``degree`` distinct edges by descending score, flagging new edges as ``fresh``."""
    existing = existing.sort_by("node")
    node_ids, (rows, _) = existing["node"].to_numpy(), flatten_list_array(
        existing["other"]
    )
    source_rows = np.append(
        rows, node_ids.searchsorted(flatten_list_array(candidates["node"])[1])
    )
    neighbours, scores = (
        np.append(
            flatten_list_array(existing[name])[1],
            flatten_list_array(candidates[name])[1],
        )
        for name in ("other", "score")
    )
    is_new = np.arange(len(source_rows)) >= len(rows)
    order = np.argsort(neighbours * (2 * NODES_PER_BLOCK) + 2 * source_rows + is_new)
    order = order[runs(neighbours[order], source_rows[order])[0]]
    order = order[np.argsort(-scores[order])]
    order = order[np.argsort(source_rows[order].astype(np.uint16), kind="stable")]
    top_indices = order[index_within_run(source_rows[order]) < degree]
    edges = {
        "other": neighbours[top_indices],
        "score": scores[top_indices],
        "fresh": is_new[top_indices],
    }
    sizes = np.bincount(source_rows[top_indices], minlength=len(node_ids))
    list_columns = {
        name: to_list_array(sizes, values) for name, values in edges.items()
    }
    return pa.table({"node": node_ids, "code": existing["code"]} | list_columns)
