"""Pack tokenised documents into training sequences that each follow the target mixture of sources.

Each source is a token queue, scheduled by deficit round-robin (Shreedhar and Varghese, 1995): in each cycle a queue
receives its share of one window as credit, emits as many whole tokens as the credit allows, and carries over the
remainder. A queue's credit depends only on the cycle, so every task can compute the cycle of each of its tokens,
regardless of the number of sources. Partitions therefore follow one global schedule without coordination. Spark sorts
the resulting *chunks* by cycle and source, and the token stream is split into windows.
"""

import functools
import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.llm.arrays import members
from pricepanel.llm.columns import cells, set_default_arrow_batch_size, utf8
from pricepanel.llm.scratch import ScratchStore
from pricepanel.llm.tokens import load_encoder
from pricepanel.session import get_compute_partition_count

DOCUMENTS_PER_BATCH = 1_000
MAX_BROADCAST_ROWS = 500_000
SPANS_PER_TASK = 8
QUEUE_SCHEMA = "doc_id long, source string, doc_tokens long, ahead long, ids binary"
CHUNK_SCHEMA = f"{QUEUE_SCHEMA}, start long, length long, cycle long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = 4096,
    weights: Mapping[str | None, float] | None = None,
) -> DataFrame:
    """Tokenise documents, append ``eos_id`` to each and split them into segments that fill ``window``-token sequences.

    Returns one row per segment: ``doc_id``, ``source``, ``doc_tokens``, ``start`` within the document, ``length``,
    ``sequence_id``, ``offset`` within the sequence and ``token_ids`` (little-endian 32-bit). Every token is in exactly
    one segment, and every sequence but the last is full. ``assemble_sequences`` concatenates the segments.

    ``weights`` are the sources' target proportions. Unlisted sources share a weight of 1 in proportion to their sizes,
    so by default all sources finish together. An exhausted source's share is redistributed to the others. Each source
    tracks its own deficit and is within one token of its target after every cycle. Its documents keep the input
    partition order. Texts are tokenised once and never shuffled; their token ids are shuffled once.

    Null text is treated as empty and produces only ``eos_id``, and null is a valid source. Every row is packed in
    full, even if its id is null or duplicated. Other columns are ignored; empty input produces no segments.
    """
    if window < 1 or any(
        not 0 < weight < np.inf for weight in (weights or {}).values()
    ):
        raise ValueError("window and weights must be positive")
    set_default_arrow_batch_size()
    docs = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        utf8("text").alias("data"),
    )
    with open(tokenizer_path, encoding="utf-8") as file:
        settings = (file.read(), eos_id)
    id_type = np.dtype(load_encoder(*settings).id_type)
    scratch = ScratchStore(docs.sparkSession)
    tokenize = functools.partial(
        _tokenize_partition,
        shared=docs.sparkSession.sparkContext.broadcast({"settings": settings}),
    )
    tokenized = scratch.store(
        docs.mapInArrow(tokenize, QUEUE_SCHEMA).withColumn(
            "part", F.spark_partition_id()
        )
    )

    queued_docs, schedule = _build_source_queues(
        tokenized, weights or {}, window, scratch
    )
    split_chunks = functools.partial(
        _split_into_chunks, schedule=schedule, id_bytes=id_type.itemsize
    )
    chunk_sizes = queued_docs.withColumn("ids", F.lit(b"")).mapInArrow(
        functools.partial(split_chunks, id_bytes=0), CHUNK_SCHEMA
    )
    return _split_at_window_boundaries(
        _with_positions(
            queued_docs.mapInArrow(split_chunks, CHUNK_SCHEMA),
            chunk_sizes,
            schedule.cycles,
        ),
        window,
        id_type,
    )


def assemble_sequences(
    segments: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return (sequence_id, n_tokens, token_ids) per sequence, padded to ``window`` unless its length is a power of two."""
    ordered_ids = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))[
        "token_ids"
    ]
    concatenated = F.aggregate(
        ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated.alias("token_ids")
    )
    padded = F.rpad("token_ids", 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "token_ids",
        F.when(F.bit_count("n_tokens") > 1, padded).otherwise(F.col("token_ids")),
    )


class DeficitSchedule:
    """A queue's cumulative credit per unit of weight, as a function of the cycle.

    Credit accrues faster each time a queue is exhausted, so that every cycle emits one window of tokens.
    """

    def __init__(
        self, token_totals: Sequence[int], weights: Sequence[float], window: int
    ):
        exhaustion_credits = np.divide(token_totals, weights)
        self._credits = np.unique(np.append(exhaustion_credits, 0.0))
        self._cycles = (
            np.array(
                [
                    np.minimum(credit, exhaustion_credits) @ weights
                    for credit in self._credits
                ]
            )
            / window
        )
        self.cycles = math.ceil(self._cycles[-1])

    def cycle_of(self, credits: np.ndarray) -> np.ndarray:
        """Return the 1-based cycle in which each cumulative credit is reached."""
        return np.ceil(np.interp(credits, self._credits, self._cycles))


def _build_source_queues(
    tokenized: DataFrame, weights: Mapping, window: int, scratch: ScratchStore
) -> tuple[DataFrame, DeficitSchedule]:
    """Make ``ahead`` offsets global, add each source's ``weight`` and initial ``deficit``, and build the schedule."""
    source_window = Window.partitionBy("source").orderBy("part")
    partition_stats = (
        tokenized.groupBy("source", "part")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .withColumns(
            {
                "in_earlier_parts": F.sum("tokens").over(source_window)
                - F.col("tokens"),
                "source_tokens": F.sum("tokens").over(Window.partitionBy("source")),
            }
        )
    )
    partition_stats = scratch.store(partition_stats.hint("rebalance"))
    # Wrap sources in arrays for null-safe equality. Sources not listed in ``weights`` get index 0.
    source_names = F.array(*(F.array(F.lit(name)) for name in weights)).cast(
        "array<array<string>>"
    )
    source_index = F.array_position(source_names, F.array("source")).cast("int")
    token_totals = [0] * (len(weights) + 1)
    source_weights = [1.0, *map(float, weights.values())]
    num_stats_rows = 0
    for i, num_tokens, num_rows in (
        partition_stats.groupBy(source_index)
        .agg(F.sum("tokens"), F.count("*"))
        .collect()
    ):
        token_totals[i], num_stats_rows = num_tokens, num_stats_rows + num_rows

    weight = F.when(
        source_index > 0, F.get(F.lit(source_weights), source_index)
    ).otherwise(F.col("source_tokens") / max(token_totals[0], 1))
    # Stagger the initial deficits by a fraction of a token, so small queues don't all emit in the same few cycles.
    deficit = (F.pmod(F.xxhash64("source"), F.lit(2**30)) + 0.5) / 2**30
    join_key = F.struct("source", "part").alias("queue")
    queue_metadata = partition_stats.select(
        join_key, "in_earlier_parts", weight.alias("weight"), deficit.alias("deficit")
    )
    queue_metadata = queue_metadata.hint(
        "broadcast" if num_stats_rows <= MAX_BROADCAST_ROWS else "shuffle_hash"
    )
    queued_docs = (
        tokenized.select("*", join_key)
        .join(queue_metadata, "queue")
        .withColumn("ahead", F.expr("ahead + in_earlier_parts"))
    )
    return queued_docs.drop("queue", "part", "in_earlier_parts"), DeficitSchedule(
        token_totals, source_weights, window
    )


def _with_positions(
    chunks: DataFrame, chunk_sizes: DataFrame, num_cycles: int
) -> DataFrame:
    """Add each chunk's ``position`` in the output stream. ``chunk_sizes`` holds the same chunks without token ids.

    Tasks compute running totals within spans of cycles. The driver computes the offsets of the spans, a few per task.
    """
    num_spans = SPANS_PER_TASK * get_compute_partition_count(chunks.sparkSession)
    span = (
        F.floor(F.col("cycle") / (num_cycles // num_spans + 1))
        .cast("int")
        .alias("span")
    )
    tokens_by_span = dict(chunk_sizes.groupBy(span).sum("length").collect())
    span_offsets = np.cumulative_sum(
        [tokens_by_span.get(i, 0) for i in range(num_spans)], include_initial=True
    )
    offsets_column = F.split(F.lit(",".join(map(str, span_offsets))), ",").cast(
        "array<long>"
    )
    running_window = (
        Window.partitionBy("span")
        .orderBy("cycle", "source", "ahead")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = (
        F.get(offsets_column, "span")
        + F.sum("length").over(running_window)
        - F.col("length")
    )
    return chunks.select("*", span).withColumn("position", position)


def _split_at_window_boundaries(
    chunks: DataFrame, window: int, id_type: np.dtype
) -> DataFrame:
    """Split chunks at window boundaries so that each segment belongs to one sequence."""
    chunk_end = F.col("position") + F.col("length")
    window_start = F.col("sequence_id") * window
    sequence_ids = F.expr(
        f"explode(sequence(position div {window}, (position + length - 1) div {window}))"
    )
    segment_start = F.greatest("position", window_start)
    offset_in_chunk = segment_start - F.col("position")
    length = F.least(chunk_end, window_start + window) - segment_start
    ids = F.substring(
        "ids",
        (offset_in_chunk * id_type.itemsize + 1).cast("int"),
        (length * id_type.itemsize).cast("int"),
    )
    return chunks.withColumn("sequence_id", sequence_ids).select(
        "doc_id",
        "source",
        "doc_tokens",
        (F.col("start") + offset_in_chunk).alias("start"),
        length.alias("length"),
        "sequence_id",
        (segment_start - window_start).alias("offset"),
        F.arrow_udf(lambda packed_ids: _widen_token_ids(packed_ids, id_type), "binary")(
            ids
        ).alias("token_ids"),
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, DOCUMENTS_PER_BATCH)
        for batch in batches
        for offset in range(0, len(batch), DOCUMENTS_PER_BATCH)
    )


def _tokenize_partition(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Tokenise a partition, recording each document's partition-local token offset within its source as ``ahead``."""
    # A broadcast value lives as long as the Python worker, so later tasks can reuse the encoder and its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = load_encoder(*shared.value["settings"])
    encoder = shared.value["encoder"]
    tokens_by_source = Counter()
    for batch in _slice_batches(batches):
        ids = encoder.encode(batch["data"].to_pylist())
        sizes = [len(packed) // len(encoder.ending) for packed in ids]
        source_offsets = []
        for source, size in zip(cells(batch["source"]), sizes):
            source_offsets.append(tokens_by_source[source])
            tokens_by_source[source] += size
        columns = {"doc_tokens": sizes, "ahead": source_offsets, "ids": ids}
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "source": batch["source"], **columns}
        )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], schedule: DeficitSchedule, id_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each document into chunks of consecutive tokens that are scheduled in the same cycle."""
    for batch in _slice_batches(batches):
        sizes, source_offsets, weight, deficit = map(
            np.asarray, batch.select(["doc_tokens", "ahead", "weight", "deficit"])
        )
        required_credits = members(source_offsets, source_offsets + sizes) + (
            1 - deficit
        ).repeat(sizes)
        cycles = schedule.cycle_of(required_credits / weight.repeat(sizes))
        doc_starts = sizes.cumsum() - sizes
        chunk_starts = np.union1d(
            doc_starts, np.flatnonzero(cycles[1:] != cycles[:-1]) + 1
        )
        rows, length = doc_starts.searchsorted(chunk_starts, "right") - 1, np.diff(
            chunk_starts, append=len(cycles)
        )
        doc_columns = {
            name: batch[name].take(rows)
            for name in ("doc_id", "source", "doc_tokens", "ahead")
        }
        chunk_columns = {
            "start": chunk_starts - doc_starts[rows],
            "length": length,
            "cycle": cycles[chunk_starts].astype(np.int64),
        }
        yield pa.record_batch(
            doc_columns
            | {"ids": _split_binary(_concat_binary(batch["ids"]), id_bytes * length)}
            | chunk_columns
        )


def _concat_binary(values: pa.Array) -> pa.Buffer:
    as_one_list = pa.ListArray.from_arrays([0, len(values)], values)
    return pc.binary_join(as_one_list, pa.scalar(b"", values.type))[0].as_buffer()


def _split_binary(data: pa.Buffer, sizes: np.ndarray) -> pa.Array:
    offsets = np.cumulative_sum(sizes, dtype=np.int32, include_initial=True)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), data]
    )


def _widen_token_ids(ids: pa.Array, id_type: np.dtype) -> pa.Array:
    uint32_ids = np.frombuffer(_concat_binary(ids), id_type).astype("<u4")
    return _split_binary(
        pa.py_buffer(uint32_ids),
        pc.binary_length(ids).to_numpy() * (4 // id_type.itemsize),
    )
