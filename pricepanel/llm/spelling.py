"""Map rare spelling variants to a canonical form using reduced-alphabet neighbourhood generation.

A word has roughly 2 * length * alphabet size neighbours at edit distance 1, which is too many to look up.
Letters are therefore hashed to a few symbols first (Boytsov, "Indexing methods for approximate dictionary
searching", 2011). Words within one edit of each other remain so after reduction, so the steps are:

1. Generate the full one-edit neighbourhood of each distinct reduced word, which is small.
2. Join with the reduced vocabulary to keep only the neighbours that occur.
3. Verify the edit distance between the original words of each match. A match records which half of the
   neighbour is unaffected by the edit, and that half is part of the join key. This avoids collecting or
   cross-joining the many words that may share a reduced form.

Reduced words are shuffled as polynomial hashes, from which each neighbour's hash is derived in constant time
regardless of word length. Hash collisions only add candidates.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.arrays import GOLDEN_RATIO_64, Ranges
from pricepanel.llm.columns import set_default_arrow_batch_size, utf8
from pricepanel.llm.scratch import ScratchStore
from pricepanel.session import get_compute_partition_count

# The UTF-8 lead byte of exactly the characters from U+00C0 to U+00FF.
LATIN_LEAD_BYTE = 0xC3
GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
NEIGHBOURS_PER_BATCH = 200_000


def group_spelling_variants(
    docs: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    ratio: int = 10,
    symbols: int = 6,
) -> DataFrame:
    """Apply ``choose_canonical_forms`` to words with at least ``min_length`` letters and ``min_count`` occurrences.

    A word is a maximal run of A to Z, a to z and U+00C0 to U+00FF; only A to Z are lowercased. Null and empty
    texts contribute no words, texts and words are not truncated, and duplicate rows are each counted.
    Only the ``text`` column is read. Empty input produces empty output.
    """
    return choose_canonical_forms(
        count_words(docs, min_length).filter(F.col("n") >= min_count), ratio, symbols
    )


def count_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return (word, n) counts across all texts, pre-aggregating within each task before the shuffle."""
    set_default_arrow_batch_size()
    partial_counts = docs.select(utf8("text")).mapInArrow(
        functools.partial(_count_batches, min_length=min_length), "word string, n long"
    )
    return (
        partial_counts.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(F.length("word") >= min_length)
    )


def choose_canonical_forms(
    vocabulary: DataFrame, ratio: int = 10, symbols: int = 6
) -> DataFrame:
    """Choose a canonical spelling for each word, given distinct words in any script and their counts ``n``.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. Returns ``word``,
    ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. ``form`` is the most frequent neighbour (ties broken by
    code-point order) if it is at least ``ratio`` times as frequent as the word, and null otherwise. ``root`` is
    the last word in the chain of forms. Rows with a null word or count are dropped.

    ``symbols``, the reduced alphabet size, affects only performance: higher values produce larger
    neighbourhoods but fewer candidates.
    """
    if ratio <= 1 or not 1 <= symbols <= 255:
        raise ValueError("ratio must be above 1, and symbols between 1 and 255")
    scratch = ScratchStore(vocabulary.sparkSession)
    key_udf = F.arrow_udf(lambda words: _keys(words, symbols), "long")
    words = scratch.store(
        vocabulary.select("word", F.col("n").cast("long"))
        .dropna()
        .withColumn("key", key_udf("word"))
    )
    pairs = _find_similar_pairs(words, symbols, scratch)

    symmetric_pairs = pairs.selectExpr(
        "stack(2, one.word, other, other.word, one) AS (word, near)"
    )
    best_neighbour = F.min(
        F.struct((-F.col("near.n")).alias("rarity"), "near.word")
    ).alias("best")
    word_stats = words.join(
        symmetric_pairs.groupBy("word").agg(
            F.count("*").alias("n_near"), best_neighbour
        ),
        "word",
        "left",
    )
    form_n = F.when(-F.col("best.rarity") >= ratio * F.col("n"), -F.col("best.rarity"))
    form = F.when(form_n.isNotNull(), F.col("best.word"))
    forms = scratch.store(
        word_stats.select(
            "word",
            form.alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            form_n.alias("form_n"),
        )
    )
    scratch.release(words)
    forms_with_roots = forms.join(
        _resolve_root_forms(forms, scratch).hint("shuffle_hash"), "word", "left"
    )
    return forms_with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def letter_runs(data: bytes, min_bytes: int = 1) -> Ranges:
    """Return the byte ranges of the words in a UTF-8 text that are at least ``min_bytes`` long."""
    codes = np.frombuffer(b" %b " % data, np.uint8)
    is_letter = (codes | 0x20) - np.uint8(ord("a")) < 26
    lead_offsets = np.flatnonzero(codes == LATIN_LEAD_BYTE)
    lead_offsets = lead_offsets[codes[lead_offsets + 1] >> 6 == 0b10]
    is_letter[lead_offsets] = is_letter[lead_offsets + 1] = True
    starts, ends = np.flatnonzero(is_letter[1:] != is_letter[:-1]).reshape(-1, 2).T
    long_enough = ends - starts >= min_bytes
    return starts[long_enough], ends[long_enough]


def _count_batches(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data = b" ".join(batch[0].to_pylist()).lower()
        offsets = np.column_stack(letter_runs(data, min_length)).ravel()
        if len(offsets):
            # Build a zero-copy array over the text in which words alternate with separators.
            tokens = pa.LargeStringArray.from_buffers(
                len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
            )
            words, counts = pc.value_counts(
                tokens.take(np.arange(0, len(tokens), 2))
            ).flatten()
            yield pa.record_batch({"word": words.cast(pa.string()), "n": counts})


def _find_similar_pairs(
    words: DataFrame, symbols: int, scratch: ScratchStore
) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as (word, n) structs ``one`` and ``other``."""
    reduce_alphabet_udf = F.arrow_udf(
        lambda batch: _reduce_alphabet(batch, symbols), "binary"
    )
    reduced_words = scratch.store(
        words.select("key", reduce_alphabet_udf("word").alias("reduced")).distinct()
    )
    # Each row expands into dozens, so partitions must not be sized by input bytes.
    neighbours = (
        reduced_words.select("reduced")
        .repartition(get_compute_partition_count(words.sparkSession), "reduced")
        .mapInArrow(
            functools.partial(_generate_neighbour_keys, symbols=symbols),
            "key long, neighbour long",
        )
    )
    vocabulary_keys = reduced_words.select(
        F.col("key").alias("other_key"), F.length("reduced").alias("size")
    )
    key_pairs = neighbours.join(
        vocabulary_keys.hint("shuffle_hash"), F.expr("neighbour & -2 = other_key")
    )
    # Materialise the matches so the much larger shuffle of all neighbours is freed before later shuffles start.
    key_pairs = scratch.store(key_pairs.drop("other_key"))
    scratch.release(reduced_words)

    unedited_half = F.expr(
        "if(neighbour & 1 = 0, left(word, size div 2), right(word, size - size div 2))"
    )
    join_key = F.xxhash64("neighbour", unedited_half).alias("meeting")
    word_struct = F.struct("word", "n")
    probe_side = key_pairs.join(words.hint("merge"), "key").select(
        join_key, word_struct.alias("one")
    )
    build_side = words.selectExpr(
        "*", "length(word) AS size", "explode(array(key, key + 1)) AS neighbour"
    )
    candidates = probe_side.join(
        build_side.select(join_key, word_struct.alias("other")).hint("shuffle_hash"),
        "meeting",
    )
    verified = candidates.filter(F.levenshtein("one.word", "other.word", 1) == 1)
    return verified.select(
        F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")
    ).distinct()


def _resolve_root_forms(forms: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Return (word, root) for each word that has a form, using pointer jumping.

    Counts increase along a chain, so there are no cycles. Each iteration halves the remaining chain length.
    """
    roots = scratch.store(
        forms.dropna(subset="form").selectExpr("word", "form AS root", "true AS moved")
    )
    while not roots.filter("moved").isEmpty():
        next_roots = roots.selectExpr("word AS root", "root AS next").hint(
            "shuffle_hash"
        )
        joined = roots.join(next_roots, "root", "left")
        previous_roots = roots
        roots = scratch.store(
            joined.selectExpr(
                "word", "coalesce(next, root) AS root", "next IS NOT NULL AS moved"
            )
        )
        scratch.release(previous_roots)
    return roots.drop("moved")


def _reduce_alphabet(words: pa.Array, symbols: int) -> pa.Array:
    """Encode each word by hashing every code point to a byte from 1 to ``symbols``."""
    code_points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
    letters = ((code_points * GOLDEN_RATIO_64 >> 32) * symbols >> 32).astype(
        np.uint8
    ) + 1
    offsets = np.cumulative_sum(
        pc.utf8_length(words).to_numpy(), dtype=np.int32, include_initial=True
    )
    return pa.Array.from_buffers(
        pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
    )


def _prefix_hashes_by_length(
    reduced_words: pa.Array, symbols: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row indices, prefix hashes, powers of the hash base) for chunks of equal-length reduced words."""
    lengths = pc.binary_length(reduced_words).to_numpy()
    for length in np.unique(lengths).tolist():
        powers = np.cumulative_prod(
            np.full(length, GOLDEN_RATIO_64), include_initial=True
        )
        group_indices = np.flatnonzero(lengths == length)
        chunk_size = NEIGHBOURS_PER_BATCH // (2 * symbols * (length + 1)) + 1
        for indices in np.split(
            group_indices, range(chunk_size, len(group_indices), chunk_size)
        ):
            letters = np.frombuffer(
                b"".join(reduced_words.take(indices).to_pylist()), np.uint8
            ).reshape(len(indices), length)
            yield indices, np.cumulative_sum(
                letters * powers[:-1], axis=1, include_initial=True
            ), powers


def _keys(words: pa.Array, symbols: int) -> pa.Array:
    """Hash each word's reduced form, reserving the lowest bit for the edit-position flag."""
    keys = np.zeros(len(words), np.uint64)
    for indices, prefix_hashes, _ in _prefix_hashes_by_length(
        _reduce_alphabet(words, symbols), symbols
    ):
        keys[indices] = prefix_hashes[:, -1] << 1
    return pa.array(keys.view(np.int64))


def _generate_neighbour_keys(
    batches: Iterator[pa.RecordBatch], symbols: int
) -> Iterator[pa.RecordBatch]:
    """Yield (key, neighbour) rows for each reduced word's one-edit neighbourhood, including the word itself.

    A neighbour's lowest bit is set if the edit is in its first half. Each pair is emitted only by the word
    with the lower key.
    """
    for batch in batches:
        for indices, prefix_hashes, powers in _prefix_hashes_by_length(
            batch["reduced"], symbols
        ):
            prefixes = prefix_hashes[:, :, None]
            suffixes = prefixes[:, -1:] - prefixes
            letter_terms = powers[:, None] * np.arange(1, symbols + 1, dtype=np.uint64)
            hashes_by_length = {
                len(powers)
                - 2: prefixes[:, :-1]
                + suffixes[:, 1:] * GOLDEN_RATIO_64_INVERSE,
                len(powers) - 1: prefixes[:, :-1] + letter_terms[:-1] + suffixes[:, 1:],
                len(powers): prefixes + letter_terms + suffixes * GOLDEN_RATIO_64,
            }
            flagged_hashes = [
                (
                    hashes << 1 | (np.arange(hashes.shape[1]) < length // 2)[:, None]
                ).reshape(len(indices), -1)
                for length, hashes in hashes_by_length.items()
            ]
            keys = prefix_hashes[:, -1:] << 1
            neighbours = np.sort(np.hstack([keys, *flagged_hashes]), axis=1)
            keep_mask = neighbours >= keys
            keep_mask[:, 1:] &= neighbours[:, 1:] != neighbours[:, :-1]
            columns = {
                "key": np.repeat(keys, keep_mask.sum(axis=1)),
                "neighbour": neighbours[keep_mask],
            }
            yield pa.record_batch(
                {name: values.view(np.int64) for name, values in columns.items()}
            )
