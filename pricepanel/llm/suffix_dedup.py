"""Remove long repeated byte strings using a sparse suffix array built by distributed prefix doubling.

Ranking the suffix at every byte would shuffle on the order of a hundred times the corpus size. Suffixes
therefore start only at *anchors*: content-defined positions that are the same in every copy of a passage
(compare Kempa and Kociumaka, "String synchronizing sets", 2019). A *phrase* runs from one anchor to the
next and includes the context bytes that determine both.

1. Suffixes whose first phrase is unique are pruned, along with the surrounding text.
2. The rest are ranked by prefix doubling (Manber and Myers, 1993): Spark sorts the pairs of a position's
   rank and the rank 1, 2, 4... phrases ahead, and reranks, until every suffix is unique or shares a prefix
   of at least the threshold length with another. These shared prefixes account for most removed bytes.
3. Repeats rarely end on an anchor. Substrings that extend beyond the shared prefixes are compared
   individually with all substrings whose first phrase has the same rank, making the result byte-exact.
"""

import functools

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.llm import repeats
from pricepanel.llm.arrays import (
    GOLDEN_RATIO_64,
    Ranges,
    between,
    eight_grams,
    members,
    sliding_min,
)
from pricepanel.llm.columns import (
    make_batched_udf,
    join_aggregate,
    utf8,
    with_struct_fields,
)
from pricepanel.llm.repeats import (
    DOCUMENT,
    STRETCH,
    Probes,
    fingerprints,
    merge_packed_ranges,
)
from pricepanel.llm.scratch import ScratchStore

PAIR = ["rank", "next_rank"]
POSITIONS = """array<struct<
    position: int, start: int, end: int, led_start: int, led_end: int, rank: long, next_rank: long
>>"""
# Substrings whose first phrase occurs more often than this are compared across tasks to avoid skew.
LARGEST_CIRCLE = 4_000
STRINGS_PER_ROW = 50_000
RESULT = "text binary, n_bytes long, n_removed long, removed_spans array<struct<start: int, end: int>>"


def remove_repeated_bytes(
    docs: DataFrame,
    threshold: int = 400,
    as_bytes: bool = False,
    count_from: int | None = None,
) -> DataFrame:
    """Remove every substring of ``threshold`` UTF-8 bytes that also occurs at another position in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Matches never cross
    document boundaries. Matching runs on the original input, using 128-bit fingerprints.

    Returns each row of ``docs`` with the remaining ``text``, plus ``n_bytes``, ``n_removed`` and
    ``removed_spans`` (maximal half-open byte ranges). These overwrite columns of the same names; all others
    pass through. If a span boundary splits a character, its other bytes are also dropped from ``text``; set
    ``as_bytes`` to get exactly the remaining bytes as binary instead. If a lower threshold ``count_from`` is
    given, ``n_repeated`` reports how many bytes would be removed at that threshold.

    Null text is treated as empty. Rows with a null id keep their text and are excluded from matching. Rows
    that share an id are separate documents, so duplicate rows count as repeats. Texts are not truncated,
    and empty input produces empty output.
    """
    if threshold < 1 or (count_from is not None and not 1 <= count_from <= threshold):
        raise ValueError(
            "threshold must be positive, and count_from between 1 and threshold"
        )
    scratch = ScratchStore(docs.sparkSession)
    candidates = _find_candidate_segments(
        repeats.documents_to_segments(docs), count_from or threshold, scratch
    )
    if count_from is not None:
        short_repeat_spans = _find_repeated_spans(
            *_deduplicate_segments(candidates, scratch), count_from, scratch
        )
        # A long repeat consists of short repeats, so only the text they cover needs to be searched again.
        candidates, previous_candidates = (
            _find_covered_segments(candidates, short_repeat_spans, threshold, scratch),
            candidates,
        )
        scratch.release(previous_candidates)
    segments, duplicate_spans = _deduplicate_segments(candidates, scratch)
    scratch.release(candidates)
    joined, spans = repeats.join_document_spans(
        docs, _find_repeated_spans(segments, duplicate_spans, threshold, scratch)
    )
    if count_from is not None:
        joined, spans_to_count = repeats.join_document_spans(joined, short_repeat_spans)
        joined = joined.withColumn(
            "n_repeated", make_batched_udf(_count_covered_bytes, "long")(spans_to_count)
        ).drop(spans_to_count)
    remove_spans_udf = make_batched_udf(
        functools.partial(_remove_spans, as_bytes=as_bytes), RESULT
    )
    result = with_struct_fields(joined, remove_spans_udf(utf8("text"), spans)).drop(
        spans
    )
    return (
        result if as_bytes else result.withColumn("text", F.col("text").cast("string"))
    )


def _find_repeated_spans(
    segments: DataFrame,
    duplicate_spans: DataFrame,
    threshold: int,
    scratch: ScratchStore,
) -> DataFrame:
    positions_udf = make_batched_udf(
        functools.partial(_build_position_rows, threshold=threshold), POSITIONS
    )
    phrases = scratch.store(segments.select(*STRETCH, F.inline(positions_udf("data"))))
    initial_ranks = scratch.store(_rerank_suffixes(phrases), like=phrases)
    shared = find_shared_prefixes(initial_ranks, threshold, scratch).unionByName(
        duplicate_spans
    )
    without_phrase = phrases.filter(F.col("rank").isNull())
    unresolved = _find_unresolved_phrases(initial_ranks, shared).unionByName(
        without_phrase, allowMissingColumns=True
    )
    return shared.unionByName(
        scratch.store(
            _find_repeated_strings(segments, unresolved, threshold), like=phrases
        )
    )


def _find_candidate_segments(
    segments: DataFrame, threshold: int, scratch: ScratchStore
) -> DataFrame:
    """Materialise the parts of ``segments`` that contain no unique phrase, each with a unique ``row`` id."""
    segments = segments.filter(F.length("data") >= threshold)
    build_probes = functools.partial(_build_phrase_probes, threshold=threshold)
    repeated_phrases = repeats.repeated(
        segments, build_probes, repeats.anywhere_else, final=False
    )
    candidates = repeats.narrow_segments(
        segments,
        repeated_phrases,
        functools.partial(_extract_candidates, threshold=threshold),
        "left",
    )
    return scratch.store(candidates.withColumn("row", F.monotonically_increasing_id()))


def _find_covered_segments(
    candidates: DataFrame, spans: DataFrame, threshold: int, scratch: ScratchStore
) -> DataFrame:
    """Materialise the parts of ``candidates`` covered by ``spans``, at least ``threshold`` long, with ``row`` ids."""
    extract_udf = make_batched_udf(
        functools.partial(_extract_covered_segments, threshold=threshold),
        "array<struct<offset: int, data: binary>>",
    )
    joined = candidates.join(
        repeats.collect_document_spans(spans).hint("shuffle_hash"), DOCUMENT
    )
    covered = joined.select(
        *DOCUMENT, F.inline(extract_udf("data", "offset", "ranges"))
    )
    return scratch.store(covered.withColumn("row", F.monotonically_increasing_id()))


def _deduplicate_segments(
    candidates: DataFrame, scratch: ScratchStore
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct candidates and a full-length span for every candidate that has an exact duplicate."""
    with_stats = repeats.with_duplicate_aggregates(
        candidates, F.min("row").alias("first_row"), F.count("*").alias("copies")
    )
    flagged = scratch.store(
        with_stats.select(
            *STRETCH,
            F.when(F.col("row") == F.col("first_row"), F.col("data")).alias("data"),
            F.when(F.col("copies") > 1, F.length("data")).alias("end"),
        )
    )
    duplicate_spans = flagged.filter(F.col("end").isNotNull()).select(
        *STRETCH, F.lit(0).alias("start"), "end"
    )
    return flagged.filter(F.col("data").isNotNull()).drop("end"), duplicate_spans


def _rerank_suffixes(pairs: DataFrame) -> DataFrame:
    """Rerank positions by the sort order of their rank pairs, dropping positions whose pair is unique.

    Only distinct pairs are sorted, so suffixes that share a frequent pair never have to fit in one task.
    """
    ranks = (
        pairs.groupBy(PAIR)
        .count()
        .filter(F.col("count") > 1)
        .orderBy(PAIR)
        .select(*PAIR, "count", F.monotonically_increasing_id().alias("new_rank"))
    )
    return (
        pairs.join(ranks.hint("merge"), PAIR)
        .drop(*PAIR)
        .withColumnRenamed("new_rank", "rank")
    )


def find_shared_prefixes(
    ranked: DataFrame, threshold: int, scratch: ScratchStore
) -> DataFrame:
    """Use prefix doubling to find byte ranges, at least ``threshold`` long, that a suffix shares with another.

    ``ranked`` is a materialised table of repeated phrases with their segment key, ``position``, ``start``,
    ``end`` and ``rank``.
    """
    segment_window = Window.partitionBy(*STRETCH).orderBy("position")
    meets_threshold = F.col("end") - F.col("start") >= threshold
    levels, step = [ranked], 1
    while not ranked.filter(~meets_threshold).isEmpty():
        pairs = (
            ranked.withColumn(
                "next",
                F.lead(F.struct("position", "end", "rank"), step).over(segment_window),
            )
            .filter(F.col("next.position") == F.col("position") + step)
            .select(
                *STRETCH,
                "position",
                "start",
                "next.end",
                "rank",
                F.col("next.rank").alias("next_rank"),
            )
        )
        ranked = scratch.store(_rerank_suffixes(pairs), like=ranked)
        step = 2 * step
        levels.append(ranked)
    level_spans = (
        level.filter(meets_threshold).select(*STRETCH, "start", "end")
        for level in levels
    )
    return functools.reduce(DataFrame.union, level_spans)


def _find_unresolved_phrases(initial_ranks: DataFrame, shared: DataFrame) -> DataFrame:
    """Return all phrases of each rank that has a substring extending beyond the shared prefixes."""
    leading_phrases = initial_ranks.filter(F.col("led_start").isNotNull())
    preceding_window = (
        Window.partitionBy(*STRETCH)
        .orderBy("start")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    unresolved_ranks = (
        leading_phrases.drop("end")
        .unionByName(shared, allowMissingColumns=True)
        .withColumn("reach", F.coalesce(F.max("end").over(preceding_window), F.lit(0)))
        .filter(F.col("reach") < F.col("led_end"))
        .select("rank")
        .distinct()
    )
    return join_aggregate(leading_phrases, unresolved_ranks, "rank", "left_semi")


def _find_repeated_strings(
    segments: DataFrame, unresolved: DataFrame, threshold: int
) -> DataFrame:
    """Compare every substring between each row's ``led_start`` and ``led_end``, and return the repeated spans."""
    ranges_agg = F.collect_list(
        F.struct("led_start", "led_end", "rank", "count")
    ).alias("parts")
    salt = F.pmod(F.hash(*STRETCH), F.ceil(F.col("count") / LARGEST_CIRCLE))
    unresolved_segments = (
        segments.join(
            unresolved.groupBy(STRETCH).agg(ranges_agg).hint("shuffle_hash"), STRETCH
        )
        .select(*STRETCH, "data", F.inline("parts"))
        .select(
            *DOCUMENT,
            (F.col("offset") + F.col("led_start")).alias("offset"),
            F.substring(
                "data", F.col("led_start") + 1, F.col("led_end") - F.col("led_start")
            ).alias("data"),
            F.when(F.col("count") <= LARGEST_CIRCLE, F.col("rank")).alias("circle"),
            F.xxhash64("rank", F.coalesce(salt, F.hash(*STRETCH, "led_start"))).alias(
                "group"
            ),
        )
    )
    partitioned = (
        unresolved_segments.repartition("group")
        .sortWithinPartitions("group", "circle", *STRETCH)
        .drop("group")
    )
    build_probes = functools.partial(_build_string_probes, threshold=threshold)
    start_ranges = repeats.repeated(
        partitioned, build_probes, repeats.anywhere_else, final=True
    )
    return start_ranges.withColumn("end", F.col("end") + (threshold - 1))


def _find_phrase_ranges(data: bytes, threshold: int) -> Ranges:
    """Return the byte ranges of the phrases in ``data``.

    An anchor's 8-byte hash is the minimum within a radius of a tenth of the threshold, so three doublings
    exceed the threshold.
    """
    radius = max(threshold // 10, 1)
    hashes = (eight_grams(data) * GOLDEN_RATIO_64 >> 32).astype(np.uint32)
    window_mins = sliding_min(hashes, radius)
    centre_hashes = hashes[radius:-radius]
    context_starts = np.flatnonzero(
        (centre_hashes < window_mins[: len(centre_hashes)])
        & (centre_hashes <= window_mins[radius + 1 :])
    )
    return context_starts[:-1], context_starts[1:] + (2 * radius + 8)


def _starts_excluding_phrases(
    starts: np.ndarray, ends: np.ndarray, size: int, threshold: int
) -> Ranges:
    """Return the start ranges of ``threshold``-byte substrings that do not fully contain any given phrase."""
    within_threshold = ends - starts <= threshold
    low = np.append(0, starts[within_threshold] + 1)
    high = np.append(ends[within_threshold], size + 1) - threshold
    return low[low < high], high[low < high]


def _build_phrase_probes(data: bytes, threshold: int) -> Probes:
    starts, ends = _find_phrase_ranges(data, threshold)
    positions = np.arange(len(starts))
    return Probes(fingerprints(data, starts, ends), positions, positions + 1)


def _extract_candidates(
    data: bytes, first: np.ndarray, last: np.ndarray, threshold: int
) -> list[tuple[int, bytes]]:
    """Extract segments whose substrings contain no unique phrase, given the index ranges of repeated phrases."""
    starts, ends = _find_phrase_ranges(data, threshold)
    is_unique = np.ones(len(starts), bool)
    is_unique[members(first, last)] = False
    lows, highs = _starts_excluding_phrases(
        starts[is_unique], ends[is_unique], len(data), threshold
    )
    return [
        (low, data[low : high + threshold - 1])
        for low, high in zip(lows.tolist(), highs.tolist())
    ]


def _build_position_rows(data: bytes, threshold: int) -> list[tuple]:
    """Build one row per phrase, using its fingerprint as the initial rank pair.

    ``led_start`` and ``led_end`` bound the substrings in which it is the first phrase. Additional rows, with
    only those two fields set, cover the substrings that contain no complete phrase.
    """
    starts, ends = _find_phrase_ranges(data, threshold)
    lows = np.maximum(np.append(0, starts + 1)[:-1], ends - threshold).tolist()
    highs = np.minimum(starts + threshold, len(data)).tolist()
    substring_spans = [
        (low, high) if high - low >= threshold else (None, None)
        for low, high in zip(lows, highs)
    ]
    phrases = zip(
        starts.tolist(),
        ends.tolist(),
        substring_spans,
        fingerprints(data, starts, ends).tolist(),
    )
    rows = [
        (position, start, end, *span, *rank_pair)
        for position, (start, end, span, rank_pair) in enumerate(phrases)
    ]
    without_phrase = zip(
        *(
            bounds.tolist()
            for bounds in _starts_excluding_phrases(starts, ends, len(data), threshold)
        )
    )
    chunks = (
        (start, min(start + STRINGS_PER_ROW, high))
        for low, high in without_phrase
        for start in range(low, high, STRINGS_PER_ROW)
    )
    return rows + [
        (None, None, None, low, high + threshold - 1, None, None)
        for low, high in chunks
    ]


def _build_string_probes(data: bytes, threshold: int) -> Probes:
    starts = np.arange(len(data) - threshold + 1)
    return Probes(fingerprints(data, starts, starts + threshold), starts, starts + 1)


def _extract_covered_segments(
    data: bytes, offset: int, ranges: np.ndarray, threshold: int
) -> list[tuple[int, bytes]]:
    clipped_spans = np.clip(merge_packed_ranges(ranges), offset, offset + len(data)).T
    long_spans = clipped_spans[clipped_spans[:, 1] - clipped_spans[:, 0] >= threshold]
    return [
        (start, data[start - offset : end - offset])
        for start, end in long_spans.tolist()
    ]


def _count_covered_bytes(ranges: np.ndarray) -> int:
    starts, ends = merge_packed_ranges(ranges)
    return int((ends - starts).sum())


def _remove_spans(data: bytes, ranges: np.ndarray, as_bytes: bool) -> tuple:
    if not len(ranges):
        return data, len(data), 0, []
    starts, ends = merge_packed_ranges(ranges)
    remaining_parts = [
        data[start:end] for start, end in between(starts, ends, len(data))
    ]
    if not as_bytes:
        remaining_parts = [
            part.decode(errors="ignore").encode() for part in remaining_parts
        ]
    return (
        b"".join(remaining_parts),
        len(data),
        int((ends - starts).sum()),
        list(zip(starts.tolist(), ends.tolist())),
    )
