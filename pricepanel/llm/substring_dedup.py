"""Remove word windows that occur in an earlier document, doubling the match length at each level.

Every full window starts as a candidate, represented by a short seed n-gram within it. Seeds are selected
by content alone (winnowing; Schleimer, Wilkerson and Aiken, 2003), so identical windows have identical
seeds and adjacent windows usually share one. Only repeated seeds are doubled in length, up to the full
window; a candidate is pruned at the first length at which it is unique. There are no false negatives,
because every substring of a repeated window is also repeated.
"""

import functools
import itertools
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm import repeats
from pricepanel.llm.arrays import (
    GOLDEN_RATIO_64,
    between,
    eight_grams,
    runs,
    sliding_min,
)
from pricepanel.llm.columns import make_batched_udf, utf8, with_struct_fields
from pricepanel.llm.repeats import (
    NO_PROBES,
    STRETCH,
    Probes,
    fingerprints,
    merge_packed_ranges,
)
from pricepanel.llm.scratch import ScratchStore

WORD_WITH_SPACING = re.compile(rb"\s*\S+\s*")
RESULT_SCHEMA = "text binary, n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"


def remove_repeated_windows(
    docs: DataFrame, window: int = 50, seed_words: int = 13, keep_spacing: bool = True
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation, using 128-bit fingerprints.
    Matching runs on the original input, so the first document containing a passage keeps it. ``seed_words``,
    the n-gram length at the first level, affects only performance.

    Returns each row of ``docs`` with ``text`` reduced to the remaining words, plus ``n_words``, ``n_removed``
    and ``removed_spans`` (half-open word ranges). These overwrite columns of the same names; all others pass
    through. Words retain their trailing whitespace if ``keep_spacing`` is set, and are otherwise joined by
    single spaces.

    Null text is treated as empty. Rows with a null id keep their words and are excluded from matching. Rows
    that share an id are all returned and are not deduplicated against each other. Texts are not truncated,
    and empty input produces empty output.
    """
    if window < 1 or seed_words < 1:
        raise ValueError("window and seed_words must be positive")
    lengths = [min(seed_words, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    joined, spans = repeats.join_document_spans(
        docs, _find_repeated_spans(docs, lengths)
    )
    remove_spans_udf = make_batched_udf(
        functools.partial(_remove_spans, keep_spacing=keep_spacing), RESULT_SCHEMA
    )
    return (
        with_struct_fields(joined, remove_spans_udf(utf8("text"), spans))
        .withColumn("text", F.col("text").cast("string"))
        .drop(spans)
    )


def _find_repeated_spans(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Return the word ranges to remove from each segment. Each level scans only the previous level's candidates."""
    scratch = ScratchStore(docs.sparkSession)
    window = lengths[-1]
    segments = repeats.documents_to_segments(docs)
    spans = []
    for level in range(1, len(lengths)):
        build_probes = functools.partial(
            _build_probes, lengths=lengths[:level], window=window
        )
        candidate_ranges = repeats.repeated(
            segments, build_probes, repeats.in_another_document, final=False
        )
        segments = scratch.store(
            repeats.narrow_segments(
                segments,
                candidate_ranges,
                functools.partial(_extract_candidates, window=window),
            )
        )
        if level == 1:
            segments, duplicate_spans = _deduplicate_segments(segments, scratch)
            spans.append(duplicate_spans)
        if segments.isEmpty():
            break
    else:
        build_probes = functools.partial(_build_probes, lengths=lengths, window=window)
        start_ranges = repeats.repeated(
            segments, build_probes, repeats.in_an_earlier_document, final=True
        )
        spans.append(start_ranges.withColumn("end", F.col("end") + (window - 1)))
    return functools.reduce(DataFrame.unionByName, spans)


def _deduplicate_segments(
    segments: DataFrame, scratch: ScratchStore
) -> tuple[DataFrame, DataFrame]:
    """Keep identical segments only in their earliest document; return those and full-length spans for the rest."""
    with_stats = repeats.with_duplicate_aggregates(
        segments, F.min("doc_id").alias("first_doc")
    )
    is_duplicate = F.col("doc_id") > F.col("first_doc")
    text = F.col("data").cast("string")
    word_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))) + 1
    flagged = scratch.store(
        with_stats.select(
            *STRETCH,
            F.when(~is_duplicate, F.col("data")).alias("data"),
            F.when(is_duplicate, word_count).alias("end")
        )
    )
    scratch.release(segments)
    duplicate_spans = flagged.filter(F.col("end").isNotNull()).select(
        *STRETCH, F.lit(0).alias("start"), "end"
    )
    return flagged.filter(F.col("end").isNull()).drop("end"), duplicate_spans


def _build_probes(data: bytes, lengths: list[int], window: int) -> Probes:
    """Fingerprint a segment's seeds of ``lengths[-1]`` words, each with the range of window starts it represents."""
    words = data.split()
    if len(words) < window:
        return NO_PROBES
    text = b" ".join(words) + b" "
    word_offsets = np.append(
        0, np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" ")) + 1
    )
    window_starts = np.arange(len(words) - window + 1)
    seed_starts = (
        window_starts
        if lengths[-1] == window
        else _extend_seeds(
            _find_minimizers(text, word_offsets, lengths[0], window), lengths, window
        )
    )
    starts, ends = runs(seed_starts)
    return Probes(
        fingerprints(
            text,
            word_offsets[seed_starts[starts]],
            word_offsets[seed_starts[starts] + lengths[-1]],
        ),
        starts,
        ends,
    )


def _find_minimizers(
    text: bytes, word_offsets: np.ndarray, length: int, window: int
) -> np.ndarray:
    """Return the start of each window's minimizer: the leftmost ``length``-word n-gram with the lowest cheap hash."""
    unused_bits = (64 - 8 * np.minimum(np.diff(word_offsets), 8)).astype(np.uint64)
    word_prefix_hashes = (
        eight_grams(text + bytes(7))[word_offsets[:-1]] << unused_bits >> unused_bits
    ) * GOLDEN_RATIO_64
    hash_sums = np.cumulative_sum(
        (word_prefix_hashes ^ word_prefix_hashes >> 32) * GOLDEN_RATIO_64,
        include_initial=True,
    )
    hashes = (hash_sums[length:] - hash_sums[:-length]).view(np.int64)
    return (
        sliding_min(hashes >> 32 << 32 | np.arange(len(hashes)), window - length + 1)
        & 0xFFFFFFFF
    )


def _extend_seeds(
    seed_starts: np.ndarray, lengths: list[int], window: int
) -> np.ndarray:
    """Extend each window's seed through ``lengths``: to the right if it fits in the window, otherwise to the left."""
    window_starts = np.arange(len(seed_starts))
    for length, next_length in itertools.pairwise(lengths):
        left_extended_starts = np.maximum(
            seed_starts + length - next_length, window_starts
        )
        seed_starts = np.where(
            seed_starts + next_length <= window_starts + window,
            seed_starts,
            left_extended_starts,
        )
    return seed_starts


def _extract_candidates(
    data: bytes, starts: np.ndarray, ends: np.ndarray, window: int
) -> list[tuple[int, bytes]]:
    words = data.split()
    return [
        (start, b" ".join(words[start : end + window - 1]))
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _remove_spans(data: bytes, ranges: np.ndarray, keep_spacing: bool) -> tuple:
    starts, ends = merge_packed_ranges(ranges)
    if keep_spacing and not len(starts):
        return data, len(data.split()), 0, []
    words, separator = (
        (WORD_WITH_SPACING.findall(data), b"") if keep_spacing else (data.split(), b" ")
    )
    remaining_text = separator.join(
        separator.join(words[start:end])
        for start, end in between(starts, ends, len(words))
    )
    return (
        remaining_text,
        len(words),
        int((ends - starts).sum()),
        list(zip(starts.tolist(), ends.tolist())),
    )
