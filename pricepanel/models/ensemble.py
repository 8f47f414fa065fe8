"""Executor-side tree ensembles: conversion to and from Arrow, and tree traversal.

A model's ``nodes`` are either an array of structs, as in the saved-models input, or those same rows
packed into one compressed Arrow IPC stream. Training writes the packed form, because its models have
thousands of nodes each, which Spark would otherwise convert one by one on every read and write.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import accumulate, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricepanel.models.trees import LEAF, NODE, gather, stable_order

TRAVERSALS_PER_BATCH = 16_000
# For a single day, evaluating up to this many nodes at once is cheaper than per-level calls along the decision path.
NODES_AT_ONCE = 12_000


class Ensemble:
    """A tree ensemble laid out for vectorized traversal across trees and days."""

    def __init__(self, base_score: float, tree_weight: float, nodes: np.ndarray):
        self.base_score = base_score
        self.tree_weight = tree_weight
        tree_diff = np.diff(nodes["tree_no"])
        node_diff = np.diff(nodes["node_no"])
        is_sorted = ((tree_diff > 0) | (tree_diff == 0) & (node_diff > 0)).all()
        self.nodes = (
            nodes
            if is_sorted
            else nodes.take(stable_order(nodes["node_no"], nodes["tree_no"]))
        )

    @cached_property
    def _paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
        """Return the root indexes, each node's feature, threshold and first child, and the maximum depth.

        Computed lazily because saving a model does not need them.
        """
        is_root = self.nodes["node_no"] == 0
        is_leaf = self.nodes["feature"] == LEAF
        max_node_no = int(self.nodes["node_no"].max())
        depth = (
            (max_node_no >> 32) + 1
            if max_node_no >> 32
            else (max_node_no + 1).bit_length() - 1
        )
        # Nodes are in level order, so a split's children come after the roots and the children of earlier splits.
        children = (is_root + 2 * ~is_leaf).cumsum() - 2
        # A leaf points to itself and has a NaN threshold, so traversals that reach a leaf early stay on it.
        first_child = np.where(is_leaf, np.arange(len(is_leaf)), children)
        threshold = np.where(is_leaf, np.nan, self.nodes["value"])
        return (
            np.flatnonzero(is_root),
            self.nodes["feature"].clip(0).astype(np.int64),
            threshold,
            first_child,
            depth,
        )

    def _leaf_values(
        self, x: np.ndarray, num_trees: int | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the leaf values per tree (rows) and day (columns), in batches of trees to limit memory use."""
        roots, feature, threshold, first_child, depth = self._paths
        num_days, roots = x.shape[1], roots[:num_trees]
        if num_days == 1 and len(feature) <= NODES_AT_ONCE:
            node_idx = roots[:, None]
            next_node = first_child + (gather(x, feature) >= threshold)
            for _ in range(depth):
                node_idx = next_node[node_idx]
            yield self.nodes["value"][node_idx]
            return
        day_idx = np.arange(num_days)
        feature_offsets = feature * num_days
        trees_per_batch = max(1, TRAVERSALS_PER_BATCH // max(num_days, 1))
        for start in range(0, len(roots), trees_per_batch):
            node_idx = roots[start : start + trees_per_batch, None].repeat(
                num_days, axis=1
            )
            for _ in range(depth):
                value = gather(x, gather(feature_offsets, node_idx) + day_idx)
                node_idx = gather(first_child, node_idx) + (
                    value >= gather(threshold, node_idx)
                )
            yield self.nodes["value"][node_idx]

    def predict(self, x: np.ndarray, num_trees: int | None = None) -> np.ndarray:
        return self.base_score + self.tree_weight * sum(
            leaves.sum(axis=0) for leaves in self._leaf_values(x, num_trees)
        )

    def error_curve(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return the RMSE after each boosting round."""
        residuals, errors = self.base_score - y, []
        for leaves in self._leaf_values(x):
            staged_residuals = residuals + self.tree_weight * leaves.cumsum(axis=0)
            errors.append(np.sqrt(np.square(staged_residuals).mean(axis=1)))
            residuals = staged_residuals[-1]
        return np.concatenate(errors)


def _list_slices(lists: pa.ListArray) -> Iterator[slice]:
    """Return the slice of the flattened values that each list occupies."""
    return starmap(
        slice, pairwise(accumulate(lists.value_lengths().to_pylist(), initial=0))
    )


def to_feature_matrices(
    days: pa.ListArray, field_names: Sequence[str]
) -> Iterator[np.ndarray]:
    """Convert each list of day structs to a matrix with one row per named field and one column per day."""
    flat = days.flatten()
    fields = [flat.field(name).to_numpy(zero_copy_only=False) for name in field_names]
    return (
        np.array([field[span] for field in fields], float)
        for span in _list_slices(days)
    )


def _nodes_to_records(
    nodes: pa.StructArray, feature_names: Sequence[str]
) -> np.ndarray:
    feature_idx = pc.index_in(nodes.field("feature"), pa.array(feature_names))
    if feature_idx.null_count != nodes.field("feature").null_count:
        unknown = set(nodes.field("feature").drop_null().to_pylist()) - set(
            feature_names
        )
        raise ValueError(
            f"A model splits on features that were not supplied: {sorted(unknown)}"
        )
    records = np.zeros(len(nodes), NODE)
    records["tree_no"] = nodes.field("tree_no")
    records["node_no"] = nodes.field("node_no")
    records["feature"] = feature_idx.fill_null(LEAF)
    records["value"] = pc.if_else(
        feature_idx.is_null(), nodes.field("leaf_value"), nodes.field("threshold")
    )
    return records


def pack_nodes(records: np.ndarray, feature_names: Sequence[str]) -> bytes:
    is_leaf = records["feature"] == LEAF
    batch = pa.record_batch(
        {
            "tree_no": records["tree_no"],
            "node_no": records["node_no"],
            "feature": pa.DictionaryArray.from_arrays(
                records["feature"].astype(np.int16), feature_names, mask=is_leaf
            ),
            "threshold": pa.array(records["value"] * ~is_leaf, mask=is_leaf),
            "gain": pa.array(
                records["gain"].astype(np.float32) * ~is_leaf, mask=is_leaf
            ),
            "leaf_value": pa.array(records["value"] * is_leaf, mask=~is_leaf),
        }
    )
    return pack_rows(batch)


def pack_rows(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_nodes(packed: pa.BinaryScalar) -> pa.StructArray:
    stream = pa.ipc.open_stream(
        packed.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    return stream.read_next_batch().to_struct_array()


def read_ensembles(
    models: pa.RecordBatch, feature_names: Sequence[str]
) -> Iterator[Ensemble]:
    """Lazily deserialize the models in a batch with the columns ``base_score``, ``tree_weight`` and ``nodes``."""
    nodes = models["nodes"]
    if pa.types.is_list(nodes.type):
        flat = _nodes_to_records(nodes.flatten(), feature_names)
        records = (flat[span] for span in _list_slices(nodes))
    else:
        records = (
            _nodes_to_records(unpack_nodes(packed), feature_names) for packed in nodes
        )
    return map(
        Ensemble,
        models["base_score"].to_pylist(),
        models["tree_weight"].to_pylist(),
        records,
    )
