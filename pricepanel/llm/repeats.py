"""Finding which pieces of a corpus occur again, as both passage deduplicators need to.

They work on *stretches*: parts of a text that may still hold a repeat. A stretch is named by its
document, by a ``variant`` that tells apart different texts under one id, and by its ``offset`` in the
text; ``data`` holds its bytes. A *probe* is the fingerprint of some bytes of a stretch, together with the
range of the stretch for which it speaks.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from pricepanel.llm.arrays import Ranges, merge_ranges, runs
from pricepanel.llm.columns import (
    make_batched_udf,
    cells,
    join_aggregate,
    set_default_arrow_batch_size,
    unique_column_name,
    utf8,
)

DOCUMENT = ["doc_id", "variant"]
STRETCH = [*DOCUMENT, "offset"]
PROBES_PER_BATCH = 200_000


class Probes(NamedTuple):
    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class _ProbedSegment(NamedTuple):
    stretch: tuple[int, int, int]
    circle: int | None
    probes: Probes


NO_PROBES = Probes(
    np.empty((0, 2), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
)


# A rule says whether a probe counts as repeated, given its document and, of all probes with its key, the lowest
# and the highest document and their number. It works on NumPy arrays and on columns alike, and once it holds
# among some of the probes, it holds among all.
def anywhere_else(doc, lowest, highest, count):
    return count > 1


def in_another_document(doc, lowest, highest, count):
    return lowest != highest


def in_an_earlier_document(doc, lowest, highest, count):
    return lowest < doc


def fingerprints(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The 128-bit XXH3 of each range of bytes, as rows of two numbers."""
    digests = [
        xxh3_128_digest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


def documents_to_segments(docs: DataFrame) -> DataFrame:
    """One stretch for each document that has an id."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        F.hash(utf8("text")).alias("variant"),
        F.lit(0).alias("offset"),
        utf8("text").alias("data"),
    )


def collect_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, with all its (start, end) rows in the column ``ranges``, which ``union_of`` reads."""
    packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    return ranges.groupBy(keys).agg(F.collect_set(packed).alias("ranges"))


def merge_packed_ranges(ranges: np.ndarray) -> Ranges:
    return merge_ranges(ranges >> 32, ranges & 0xFFFFFFFF)


def repeated(
    stretches: DataFrame, probe: Callable[..., Probes], rule: Callable, *, final: bool
) -> DataFrame:
    """The (start, end) ranges of each stretch whose probes are repeated by ``rule``.

    ``probe`` gets a stretch's columns other than its name. Tasks settle the repeats within each batch of
    probes themselves and pass on two witnesses for them, so a passage that fills a third of the corpus
    adds no more to the shuffle than it would to a partial aggregate, and nothing has to be joined back.
    Unless the answer is ``final``, half of each fingerprint is enough: a collision only keeps a candidate.

    What a task sends depends on its batches, so a partition's stretches must come in the same order if it is
    computed again. Adjacent stretches with the same ``circle``, if there is such a column and it is not null,
    are known to match none but each other. They are judged in one batch, and only their result is shuffled.
    """
    set_default_arrow_batch_size()
    key = ["high", "low"] if final else ["high"]
    circle = (
        F.col("circle") if "circle" in stretches.columns else F.lit(None).cast("long")
    )
    inputs = stretches.drop(*STRETCH, "circle").columns

    def probe_and_combine(batches):
        rows = (row for batch in batches for row in zip(*map(cells, batch.columns)))
        probed = (
            _ProbedSegment((doc, variant, offset), own, probe(*rest))
            for doc, variant, offset, own, *rest in rows
        )
        return (
            _preaggregate_probes(batch, rule, key)
            for batch in _batch_probed_segments(probed)
        )

    schema = (
        "doc_id long, variant int, offset int, start int, end int, settled boolean, "
    )
    probes = stretches.select(*STRETCH, circle, *inputs).mapInArrow(
        probe_and_combine, schema + ", ".join(f"{half} long" for half in key)
    )
    doc = F.col("doc_id")
    alike = Window.partitionBy(*key)
    verdict = rule(
        doc, F.min(doc).over(alike), F.max(doc).over(alike), F.count("*").over(alike)
    )
    return (
        probes.withColumn("settled", F.col("settled") | verdict)
        .filter("settled")
        .select(*STRETCH, "start", "end")
    )


def _batch_probed_segments(
    probed: Iterable[_ProbedSegment],
) -> Iterator[list[_ProbedSegment]]:
    batch, size = [], 0
    for each in probed:
        if size >= PROBES_PER_BATCH and (
            each.circle is None or each.circle != batch[-1].circle
        ):
            yield batch
            batch, size = [], 0
        if len(each.probes.keys):
            batch.append(each)
            size += len(each.probes.keys)
    if batch:
        yield batch


def _preaggregate_probes(
    batch: list[_ProbedSegment], rule: Callable, key: list[str]
) -> pa.RecordBatch:
    """A batch's open probes and witnesses, followed by the merged ranges that it settles by itself."""
    names = np.array([each.stretch for each in batch], np.int64)
    keys, starts, ends = map(np.concatenate, zip(*(each.probes for each in batch)))
    owners = np.repeat(np.arange(len(batch)), [len(each.probes.keys) for each in batch])

    order = np.argsort(keys[:, 0])
    docs = names[owners[order], 0]
    firsts, lasts = runs(*keys[order].T)
    group = np.repeat(np.arange(len(firsts)), lasts - firsts)
    lowest = np.minimum.reduceat(docs, firsts)[group]
    highest = np.maximum.reduceat(docs, firsts)[group]
    settled = rule(docs, lowest, highest, (lasts - firsts)[group])
    is_sent = ~settled
    for extreme in (lowest, highest):
        rows = np.flatnonzero(docs == extreme)
        is_sent[rows[runs(group[rows])[0]]] = True
    is_sent &= np.array([each.circle is None for each in batch])[owners[order]]

    sent = np.sort(order[is_sent])
    done = order[settled]
    done_starts, done_ends = merge_ranges(
        owners[done] << 32 | starts[done], owners[done] << 32 | ends[done]
    )
    doc_id, variant, offset = names[np.append(owners[sent], done_starts >> 32)].T
    columns = {
        "doc_id": doc_id,
        "variant": variant.astype(np.int32),
        "offset": offset.astype(np.int32),
        "start": np.append(starts[sent], done_starts & 0xFFFFFFFF).astype(np.int32),
        "end": np.append(ends[sent], done_ends & 0xFFFFFFFF).astype(np.int32),
        "settled": np.arange(len(doc_id)) >= len(sent),
    }
    # Settled ranges need to meet nothing, so their document id serves as a key that spreads them evenly.
    halves = {
        half: np.append(keys[sent, i], doc_id[len(sent) :])
        for i, half in enumerate(key)
    }
    return pa.record_batch(columns | halves)


def narrow_segments(
    stretches: DataFrame, ranges: DataFrame, cut: Callable, how: str = "inner"
) -> DataFrame:
    """The shorter stretches, given as (start, bytes), that ``cut(data, starts, ends)`` keeps of each stretch."""
    parts = make_batched_udf(
        lambda data, packed: cut(data, *merge_packed_ranges(packed)),
        "array<struct<start: int, data: binary>>",
    )
    return (
        stretches.join(
            collect_ranges(ranges, STRETCH).hint("shuffle_hash"), STRETCH, how
        )
        .select(*STRETCH, F.inline(parts("data", "ranges")))
        .select(*DOCUMENT, (F.col("offset") + F.col("start")).alias("offset"), "data")
    )


def with_duplicate_aggregates(stretches: DataFrame, *aggregates: Column) -> DataFrame:
    """Add aggregates over all stretches with the same bytes. They combine before the shuffle, unlike a window."""
    hashed = stretches.withColumn(
        "digest", F.struct(F.xxhash64("data"), F.xxhash64(F.lit(1), "data"))
    )
    return join_aggregate(
        hashed, hashed.groupBy("digest").agg(*aggregates), "digest"
    ).drop("digest")


def collect_document_spans(spans: DataFrame) -> DataFrame:
    """The ``gathered`` spans of each document's stretches, counted from its start."""
    return collect_ranges(
        spans.withColumns(
            {edge: F.col(edge) + F.col("offset") for edge in ("start", "end")}
        ),
        DOCUMENT,
    )


def join_document_spans(docs: DataFrame, spans: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with one more column, and its name: the spans ``per_document``."""
    doc_id, variant, ranges = (
        unique_column_name(docs, stem) for stem in (*DOCUMENT, "ranges")
    )
    found = collect_document_spans(spans).toDF(doc_id, variant, ranges)
    same = (F.col("doc_id") == F.col(doc_id)) & (F.hash(utf8("text")) == F.col(variant))
    return (
        docs.join(found.hint("shuffle_hash"), same, "left").drop(doc_id, variant),
        ranges,
    )
