"""Approximate nearest-neighbour search by inner product, using batched beam search over the NN-descent graph.

Each query keeps a *beam* of the top-scoring nodes seen so far. Each step looks up the neighbours of its best unexpanded
nodes, scores them in the blocks that hold their vectors, and merges the improvements into the beam. A query's cost
therefore depends on the nodes it visits, wherever they are stored, and no task needs more than one block of the graph.

A query visits thousands of nodes, too many to use one row each. Queries are therefore grouped into batches, identified
by ``party``, and each message between a query batch and a block is a single row of packed arrays.
"""

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricepanel.llm.arrays import members, runs
from pricepanel.llm.columns import join_aggregate, set_default_arrow_batch_size
from pricepanel.llm.neighbour_graph import (
    GraphIndex,
    entry_keys,
    top_n_per_key,
    to_padded_matrix,
    node_id_dtype,
    select_valid_vectors,
)
from pricepanel.llm.scratch import ScratchStore

STEPS_PER_BEAM = 2
REQUESTS_PER_TASK = 20_000
EXPANSIONS_PER_PARTY = 100_000
PROBE_QUERIES = 200
BEAM_ENTRY = np.dtype([("score", "<f8"), ("node", "<i8"), ("waiting", "?")])
BEAMS = "party int, query long, query_id long, vector array<double>, beam binary, next binary"
# ``queries`` lists the sending or receiving queries, and ``sizes`` gives the number of ``nodes`` for each.
MESSAGES = "party int, block int, queries binary, sizes binary, nodes binary"
REQUESTS = f"{MESSAGES}, targets binary, to_beat binary"
REPLIES = f"{MESSAGES}, scores binary"
LEADERS = "query long, query_id long, node long, score double"


def search(
    index: GraphIndex,
    queries: DataFrame,
    k: int,
    beam: int = 256,
    least_recall: float = 0.93,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the top ``k`` inner products found per (vec_id, embedding) query.

    Recall is measured against brute force on a sample of up to 200 queries. While it is below ``least_recall``,
    all searches resume with double the ``beam`` width. Scores are exact, computed in double precision on the original
    vectors. Ties are broken by the smaller id, and a query never matches its own id.

    Rows rejected by ``select_valid_vectors`` are excluded from both queries and results. Vectors of different lengths
    are compared as if zero-padded. Duplicate ids count once, with their best score. Other columns
    are ignored, and the result is empty if there are no queries or no indexed rows.
    """
    if k < 1 or not 0 <= least_recall <= 1:
        raise ValueError("k must be positive, and least_recall between 0 and 1")
    scratch = ScratchStore(queries.sparkSession)
    beam = max(beam, k + 1)
    valid_queries = scratch.store(
        select_valid_vectors(queries).withColumn(
            "query", F.monotonically_increasing_id()
        )
    )
    beams = walk(index, _get_entry_points(index, valid_queries), beam, scratch)
    if least_recall and beam < index.nodes:
        ground_truth = scratch.store(_exact_score_bounds(index, valid_queries, k + 1))
        while (
            beam < index.nodes
            and _recall(_top_beam_nodes(beams, k + 1), ground_truth) < least_recall
        ):
            beam *= 2
            previous_beams = beams
            beams = walk(index, _get_restart_points(beams), beam, scratch)
            scratch.release(previous_beams)

    top_nodes = _top_beam_nodes(beams, k + 1).join(
        index.graph.select("node", "digest").hint("shuffle_hash"), "node"
    )
    # Duplicate vectors tie, so only their smallest ids can rank in the top k. Keep one extra in case it is the query's.
    vector_ids = top_n_per_key(
        index.members.distinct(), k + 1, "digest", F.asc("vec_id")
    ).drop("rank")
    pairs = join_aggregate(top_nodes, vector_ids, "digest").where(
        F.col("vec_id") != F.col("query_id")
    )
    scores = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    nearest = top_n_per_key(scores, k, "query_id", F.desc("score"), F.asc("vec_id"))
    return nearest.select("query_id", "rank", "vec_id", "score")


def walk(
    index: GraphIndex, starts: DataFrame, beam: int, scratch: ScratchStore
) -> DataFrame:
    """Search from each query's ``reached`` nodes and return its ``beam``, best first, once the top half is expanded."""
    set_default_arrow_batch_size()
    num_blocks = index.blocks
    dimensions = index.dimensions
    node_dtype = node_id_dtype(index.nodes)
    max_expansions, num_queries = math.ceil(beam / STEPS_PER_BEAM), starts.count()
    num_cores = starts.sparkSession.sparkContext.defaultParallelism
    num_batches = num_cores * math.ceil(
        max(num_queries, 1) * max_expansions / EXPANSIONS_PER_PARTY / num_cores
    )
    queries_per_replica = min(
        REQUESTS_PER_TASK,
        math.ceil(2 * EXPANSIONS_PER_PARTY * num_blocks / max_expansions),
    )

    def apply_per_batch(df, messages, func, schema):
        return _apply_cogrouped(
            df,
            messages,
            "party",
            min(num_batches, max(num_blocks, num_cores)),
            func,
            schema,
        )

    def apply_per_block(columns, messages, func, schema):
        """Apply ``func`` per block, replicating the blocks when there are too many active queries for one task."""
        num_replicas = math.ceil(num_queries / queries_per_replica) or 1
        first_replica = F.col("block") * num_replicas
        replicas = index.packed.select(
            F.explode(
                F.sequence(first_replica, first_replica + num_replicas - 1)
            ).alias("copy"),
            *columns,
        )
        routed_messages = messages.withColumn(
            "copy", first_replica + F.col("party") % num_replicas
        )
        return _apply_cogrouped(
            replicas,
            routed_messages,
            "copy",
            min(num_blocks * num_replicas, max(num_queries, num_cores)),
            func,
            schema,
        )

    def request_entry_scores(party):
        entry_nodes = [nodes.values.to_numpy() for nodes in party["reached"]]
        return _build_score_requests(
            party, entry_nodes, num_blocks, dimensions, node_dtype, beam
        )

    def request_neighbour_scores(party, neighbour_lists):
        return _build_score_requests(
            party,
            _gather_message_values(party, neighbour_lists, "nodes", node_dtype),
            num_blocks,
            dimensions,
            node_dtype,
            beam,
        )

    def request_neighbours(party):
        frontier = [
            np.frombuffer(nodes, np.int64) for nodes in party["next"].to_pylist()
        ]
        return (
            message
            for _, message in _build_block_messages(
                party, frontier, num_blocks, node_dtype
            )
        )

    def score_candidates(block, requests):
        return _answer_score_requests(
            block, requests, num_blocks, dimensions, node_dtype, beam
        )

    def merge_replies(party, replies):
        return _update_beams(party, replies, beam, max_expansions, node_dtype)

    batch_id = F.pmod(F.xxhash64("query"), F.lit(num_batches)).cast("int")
    beams = scratch.store(starts.withColumns({"party": batch_id, "beam": F.lit(b"")}))
    requests = apply_per_batch(beams, None, request_entry_scores, REQUESTS)
    while True:
        replies = apply_per_block(["vectors"], requests, score_candidates, REPLIES)
        previous_beams = beams
        beams = scratch.store(
            apply_per_batch(
                beams.drop("reached", "next"), replies, merge_replies, BEAMS
            )
        )
        scratch.release(previous_beams)
        active_beams = beams.where(F.col("next").isNotNull())
        if not (num_queries := active_beams.count()):
            return beams
        neighbour_requests = apply_per_batch(
            active_beams.select("party", "query", "next"),
            None,
            request_neighbours,
            MESSAGES,
        )
        neighbour_lists = apply_per_block(
            ["degrees", "neighbours"],
            neighbour_requests,
            lambda *tables: _lookup_neighbours(*tables, node_dtype),
            MESSAGES,
        )
        requests = apply_per_batch(
            active_beams.drop("next"),
            neighbour_lists,
            request_neighbour_scores,
            REQUESTS,
        )


def _get_entry_points(index: GraphIndex, queries: DataFrame) -> DataFrame:
    """Return each query's entry nodes: its exact match if indexed, one node per cell and one arbitrary node."""
    keys = queries.select(
        "query", F.explode(entry_keys(index.nodes, index.dimensions)).alias("key")
    )
    matched_entries = (
        keys.join(index.entries.hint("shuffle_hash"), "key")
        .groupBy("query")
        .agg(F.collect_set("node").alias("at"))
    )
    fallback = (
        F.array(F.pmod(F.xxhash64("digest"), F.lit(index.nodes)))
        if index.nodes
        else F.array()
    )
    entry_nodes = F.array_union(F.coalesce("at", F.array()), fallback).alias("reached")
    return queries.join(matched_entries, "query", "left").select(
        "query", F.col("vec_id").alias("query_id"), "vector", entry_nodes
    )


def _get_restart_points(beams: DataFrame) -> DataFrame:
    """Return entry points for resuming the search from the nodes in ``beams``."""

    def extract_nodes(packed: pa.Array) -> pa.Array:
        return pa.array(
            [beam["node"].copy() for beam in _unpack_beams(packed)],
            pa.list_(pa.int64()),
        )

    return beams.select(
        "query",
        "query_id",
        "vector",
        F.arrow_udf(extract_nodes, "array<long>")("beam").alias("reached"),
    )


def _top_beam_nodes(beams: DataFrame, n: int) -> DataFrame:
    """Return one row for each of the top ``n`` nodes in each beam, including ties."""

    def unpack(batches):
        for batch in filter(len, batches):
            top_entries = [
                beam[beam["score"] >= beam["score"][:n].min(initial=np.inf)]
                for beam in _unpack_beams(batch["beam"])
            ]
            rows, entries = np.arange(len(top_entries)).repeat(
                [len(beam) for beam in top_entries]
            ), np.concatenate(top_entries)
            query_columns = {
                name: batch[name].take(rows) for name in ("query", "query_id")
            }
            yield pa.record_batch(
                query_columns
                | {name: entries[name].copy() for name in ("node", "score")}
            )

    return beams.select("query", "query_id", "beam").mapInArrow(unpack, LEADERS)


def _apply_cogrouped(
    df: DataFrame,
    messages: DataFrame | None,
    key: str,
    num_partitions: int,
    func: Callable[..., Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each ``key`` group of ``df``, cogrouped with ``messages`` if provided."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_group(rows, *group_messages):
        return pa.Table.from_pylist(
            list(func(rows, *group_messages)) if len(rows) else [], arrow_schema
        )

    def group_by_key(input_df):
        # Both sides may derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
        return (
            input_df.select(*(F.col(name).alias(name) for name in input_df.columns))
            .repartitionById(num_partitions, key)
            .groupBy(key)
        )

    if messages is None:
        return group_by_key(df).applyInArrow(lambda rows: apply_to_group(rows), schema)
    return (
        group_by_key(df)
        .cogroup(group_by_key(messages))
        .applyInArrow(
            lambda rows, group_messages: apply_to_group(rows, group_messages), schema
        )
    )


def _unpack_beams(packed: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(beam_bytes, BEAM_ENTRY) for beam_bytes in packed.to_pylist()]


def _build_block_messages(
    party: pa.Table, nodes: list[np.ndarray], num_blocks: int, kind: np.dtype
) -> Iterable[tuple]:
    """Group a query batch's ``nodes`` by block, yielding the query row indices and a message of block-local indices."""
    rows = np.arange(len(party), dtype=np.int32).repeat(
        [len(query_nodes) for query_nodes in nodes]
    )
    local_indices, block_ids = np.divmod(np.concatenate(nodes, dtype=kind), num_blocks)
    order = block_ids.astype(np.min_scalar_type(num_blocks)).argsort(kind="stable")
    batch_id = party["party"][0].as_py()
    queries = party["query"].to_numpy()
    counts = np.bincount(block_ids)
    for block_id, positions in zip(
        counts.nonzero()[0].tolist(), np.split(order, counts[counts > 0].cumsum())
    ):
        starts, ends = runs(query_rows := rows.take(positions))
        arrays = {
            "queries": queries[query_rows[starts]],
            "sizes": ends - starts,
            "nodes": local_indices.take(positions),
        }
        yield query_rows[starts], {"party": batch_id, "block": block_id} | _as_bytes(
            arrays
        )


def _as_bytes(arrays: dict[str, np.ndarray]) -> dict[str, bytes]:
    return {name: values.tobytes() for name, values in arrays.items()}


def _gather_message_values(
    party: pa.Table, messages: pa.Table, column: str, kind: np.dtype
) -> list[np.ndarray]:
    """Unpack ``column`` from the messages and return one array of values per query in the batch."""
    queries, sizes, values = (
        np.frombuffer(b"".join(messages[name].to_pylist()), dtype)
        for name, dtype in (("queries", np.int64), ("sizes", np.int64), (column, kind))
    )
    values_by_query = {query: [values[:0]] for query in party["query"].to_pylist()}
    for query, size, end in zip(
        queries.tolist(), sizes.tolist(), sizes.cumsum().tolist()
    ):
        values_by_query[query].append(values[end - size : end])
    return [np.concatenate(parts) for parts in values_by_query.values()]


def _lookup_neighbours(
    block: pa.Table, requests: pa.Table, kind: np.dtype
) -> Iterable[dict]:
    """Yield one reply per request with the neighbours of the requested nodes."""
    degrees = np.frombuffer(block["degrees"][0].as_py(), np.int32)
    neighbours = np.frombuffer(block["neighbours"][0].as_py(), kind)
    ends = degrees.cumsum()
    for request in requests.to_pylist():
        local_indices = np.frombuffer(request["nodes"], kind)
        sizes = np.frombuffer(request["sizes"], np.int64)
        adjacent_nodes = neighbours.take(
            members(ends[local_indices] - degrees[local_indices], ends[local_indices])
        )
        sizes = np.add.reduceat(
            degrees[local_indices], sizes.cumsum() - sizes, dtype=np.int64
        )
        yield request | _as_bytes({"sizes": sizes, "nodes": adjacent_nodes})


def _build_score_requests(
    party: pa.Table,
    candidates: list[np.ndarray],
    num_blocks: int,
    dimensions: int,
    kind: np.dtype,
    beam: int,
) -> Iterable[dict]:
    """Yield per-block score requests for the distinct ``candidates`` that are not already in each query's beam."""
    beams = _unpack_beams(party["beam"])
    new_candidates = []
    for entries, nodes in zip(beams, map(np.sort, candidates)):
        is_new = np.diff(nodes, prepend=-1, append=-1) > 0
        beam_nodes = np.sort(entries["node"].astype(nodes.dtype))
        positions = nodes.searchsorted(beam_nodes)
        is_new[positions[positions < nodes.searchsorted(beam_nodes, "right")]] = False
        new_candidates.append(nodes.compress(is_new[:-1]))
    query_vectors = to_padded_matrix(party["vector"], dimensions)
    thresholds = np.array(
        [entries["score"][-1] if len(entries) == beam else -np.inf for entries in beams]
    )
    for query_rows, message in _build_block_messages(
        party, new_candidates, num_blocks, kind
    ):
        yield message | _as_bytes(
            {"targets": query_vectors[query_rows], "to_beat": thresholds[query_rows]}
        )


def _answer_score_requests(
    block: pa.Table,
    requests: pa.Table,
    num_blocks: int,
    dimensions: int,
    kind: np.dtype,
    beam: int,
) -> Iterable[dict]:
    """Score the requested nodes and reply with those that can enter the beam: if it is full, above its lowest score."""
    vectors = np.frombuffer(block["vectors"][0].as_py()).reshape(-1, dimensions)
    for request in requests.to_pylist():
        local_indices = np.frombuffer(request["nodes"], kind)
        sizes = np.frombuffer(request["sizes"], np.int64)
        query_vectors = np.frombuffer(request["targets"]).reshape(-1, dimensions)
        scores = np.empty(len(local_indices))
        starts = sizes.cumsum() - sizes
        for query_vector, start, end in zip(
            query_vectors, starts.tolist(), (starts + sizes).tolist()
        ):
            query_scores = np.einsum(
                "ij,j->i",
                vectors.take(local_indices[start:end], axis=0),
                query_vector,
                out=scores[start:end],
            )
            if len(query_scores) > beam:
                query_scores[query_scores.argpartition(-beam)[:-beam]] = -np.inf
        above_threshold = scores > np.frombuffer(request["to_beat"]).repeat(sizes)
        if above_threshold.any():
            matches = {
                "nodes": local_indices[above_threshold] * num_blocks + request["block"],
                "scores": scores[above_threshold],
            }
            yield request | _as_bytes(
                matches
                | {"sizes": np.add.reduceat(above_threshold, starts, dtype=np.int64)}
            )


def _update_beams(
    party: pa.Table, replies: pa.Table, beam: int, max_expansions: int, kind: np.dtype
) -> Iterable[dict]:
    """Merge replies into the beams. If a beam's top half has unexpanded nodes, set ``next`` to the nodes to expand."""
    nodes = _gather_message_values(party, replies, "nodes", kind)
    scores = _gather_message_values(party, replies, "scores", np.float64)
    for row, new_nodes, new_scores in zip(party.to_pylist(), nodes, scores):
        new_entries = np.ones(len(new_nodes), BEAM_ENTRY)
        new_entries["node"], new_entries["score"] = new_nodes, new_scores
        entries = np.frombuffer(
            bytearray(row["beam"]) + new_entries.tobytes(), BEAM_ENTRY
        )
        if len(entries) > beam:
            entries = entries.compress(
                entries["score"] >= np.partition(entries["score"], -beam)[-beam]
            )
        if len(new_entries):
            entries = entries.take(
                np.lexsort((-entries["node"], -entries["score"]))[:beam]
            )
        if entries["waiting"][: math.ceil(beam / 2)].any():
            frontier_indices = np.flatnonzero(entries["waiting"])[:max_expansions]
            entries["waiting"][frontier_indices] = False
            row["next"] = entries["node"][frontier_indices].tobytes()
        yield row | {"beam": entries.tobytes()}


def _exact_score_bounds(index: GraphIndex, queries: DataFrame, n: int) -> DataFrame:
    """Scan all nodes once for the minimum (``bound``) and count (``wanted``) of each sampled query's top ``n`` scores."""
    sample = (
        queries.orderBy(F.xxhash64("vec_id"), "query").limit(PROBE_QUERIES).toArrow()
    )
    dimensions = index.dimensions
    query_keys = sample["query"].to_numpy()
    query_vectors = to_padded_matrix(sample["vector"], dimensions)

    def compute_top_scores(batches):
        for batch in batches:
            top_scores = np.sort(
                query_vectors @ to_padded_matrix(batch["vector"], dimensions).T, axis=1
            )[:, -n:]
            yield pa.record_batch(
                {
                    "query": query_keys.repeat(top_scores.shape[1]),
                    "score": top_scores.ravel(),
                }
            )

    scores = index.graph.select("vector").mapInArrow(
        compute_top_scores, "query long, score double"
    )
    top_scores = top_n_per_key(scores, n, "query", F.desc("score"))
    return top_scores.groupBy("query").agg(
        F.min("score").alias("bound"), F.count("*").alias("wanted")
    )


def _recall(top_nodes: DataFrame, ground_truth: DataFrame) -> float:
    # Allow for floating-point error: the brute-force scan and the beam search sum products in different orders.
    is_hit = F.col("score") >= F.col("bound") - 1e-12 * F.abs("bound")
    query_recall = F.least(F.count_if(is_hit), "wanted") / F.col("wanted")
    recall_by_query = (
        top_nodes.join(F.broadcast(ground_truth), "query")
        .groupBy("query", "wanted")
        .agg(query_recall.alias("share"))
    )
    [recall] = recall_by_query.agg(F.avg("share")).first()
    return 1.0 if recall is None else recall
