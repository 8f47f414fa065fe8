"""Detection of benchmark questions and answers in a corpus, using an Aho-Corasick automaton."""

import itertools
import re
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pricepanel.llm.arrays import merge_ranges, runs
from pricepanel.llm.automaton import END_OF_TEXT, UNKNOWN, WindowAutomaton
from pricepanel.llm.columns import (
    set_default_arrow_batch_size,
    utf8,
    with_struct_fields,
)

# A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
NORMALIZATION_TABLE = bytes(
    byte if WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

SCAN_RESULT_SCHEMA = (
    "struct<n_words: long, n_hit: long, item_ids: array<string>,"
    " hits: array<struct<first_word: int, end_word: int, start: int, end: int>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    threshold_denominator: int = 20,
    largest_benchmark: int = 256 << 20,
) -> DataFrame:
    """Flag the words in each ``text`` that belong to an n-gram of ``window`` words shared with a benchmark item.

    Each of an item's ``fields`` (e.g. question and answer) is matched separately. A non-empty field shorter than
    the window must match in full. ASCII case, punctuation and whitespace are ignored.

    Returns each row of ``docs`` with ``n_words``, ``n_hit``, ``item_ids`` (distinct, as sorted strings), ``hits``
    (merged matches, as half-open word and character ranges in the original text) and ``contaminated`` (true when
    at least ``1 / threshold_denominator`` of the words match). Existing columns with these names are replaced.

    A single automaton covers the whole benchmark, and the corpus is scanned once, without a shuffle. The automaton
    is broadcast and uses about ten bytes per byte of benchmark text in each Python worker. A benchmark larger than
    ``largest_benchmark`` bytes raises ``ValueError`` before any of it is collected to the driver.

    Null text is treated as empty in both inputs. Items with a null id still match but are omitted from
    ``item_ids``; duplicate items count once. Each document row is evaluated independently and without truncation.
    An empty benchmark matches nothing, and an empty ``docs`` gives an empty result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    set_default_arrow_batch_size()
    texts = F.explode(F.array(*map(utf8, fields))).alias("data")
    items = benchmark.select(F.col("item_id").cast("string"), texts).distinct()
    if (size := items.agg(F.sum(F.length("data"))).first()[0] or 0) > largest_benchmark:
        raise ValueError(
            f"The benchmark has {size} bytes of text; raise largest_benchmark if the workers can hold it"
        )
    scanner = docs.sparkSession.sparkContext.broadcast(
        ContaminationScanner(items.toArrow(), window)
    )
    arrow_type = to_arrow_type(DataType.fromDDL(SCAN_RESULT_SCHEMA))
    scan = F.arrow_udf(
        lambda batch: pa.array(scanner.value.findings(batch.to_pylist()), arrow_type),
        SCAN_RESULT_SCHEMA,
    )
    contaminated = (F.col("n_hit") > 0) & (
        threshold_denominator * F.col("n_hit") >= F.col("n_words")
    )
    # Mark as nondeterministic, or the optimiser inlines the UDF into every filter on its result.
    return with_struct_fields(docs, scan.asNondeterministic()(utf8("text"))).withColumn(
        "contaminated", contaminated
    )


class ContaminationScanner:
    """Scans texts using a vocabulary and an n-gram automaton built from a benchmark's (item_id, data) rows."""

    def __init__(self, items: pa.Table, window: int):
        vocabulary = defaultdict(itertools.count().__next__)
        texts = (
            [*map(vocabulary.__getitem__, _split_words(text.as_py())), END_OF_TEXT]
            for text in items["data"]
        )
        self._automaton = WindowAutomaton(
            np.fromiter(itertools.chain.from_iterable(texts), np.int32), window
        )
        self._numbers = dict(vocabulary)
        self._item_ids = items["item_id"].to_pylist()

    def findings(self, texts: list[bytes]) -> list[tuple]:
        """Return a ``SCAN_RESULT_SCHEMA`` tuple per text. Texts are scanned in one pass, separated by ``UNKNOWN``."""
        word_ids, offsets = [], [0]
        for text in texts:
            word_ids += map(
                self._numbers.get, _split_words(text), itertools.repeat(UNKNOWN)
            )
            word_ids.append(UNKNOWN)
            offsets.append(len(word_ids))
        results = [
            (end - start - 1, 0, [], []) for start, end in itertools.pairwise(offsets)
        ]
        last_word_indices, patterns = self._automaton.matches(
            np.array(word_ids, np.int32)
        )
        row_indices = np.searchsorted(offsets, last_word_indices, "right") - 1
        for first, end in zip(*runs(row_indices)):
            row = row_indices[first]
            results[row] = self._hits(
                texts[row],
                last_word_indices[first:end] + 1 - offsets[row],
                patterns[first:end],
            )
        return results

    def _hits(self, text: bytes, ends: np.ndarray, patterns: np.ndarray) -> tuple:
        """Build one text's scan result, with character offsets. ``ends`` holds each match's exclusive word index."""
        starts, ends = merge_ranges(
            ends - self._automaton.pattern_words[patterns], ends
        )
        spans = [
            word.span() for word in WORD_PATTERN.finditer(text.decode(errors="replace"))
        ]
        hits = [
            (start, end, spans[start][0], spans[end - 1][1])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        item_ids = {
            self._item_ids[text_idx] for text_idx in self._automaton.texts_of(patterns)
        }
        return len(spans), int((ends - starts).sum()), sorted(item_ids - {None}), hits


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(NORMALIZATION_TABLE).split()
