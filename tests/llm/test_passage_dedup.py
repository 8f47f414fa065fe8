"""Test word- and byte-level passage deduplication against dictionary-based brute-force implementations."""

import pytest

from pricepanel.llm import repeats, suffix_dedup
from pricepanel.llm.scratch import ScratchStore
from pricepanel.llm.substring_dedup import remove_repeated_windows
from pricepanel.llm.suffix_dedup import remove_repeated_bytes, find_shared_prefixes
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_text,
    generate_corpus_with_duplicates,
    table,
)


@pytest.mark.parametrize(
    ("window", "seed_words", "batch"), [(50, 13, 100_000), (9, 2, 30), (4, 4, 1)]
)
def test_removes_windows_seen_in_earlier_documents(
    spark, monkeypatch, window, seed_words, batch
):
    monkeypatch.setattr(repeats, "PROBES_PER_BATCH", batch)
    docs = generate_corpus_with_duplicates(window, passage_words=window)
    result = remove_repeated_windows(
        table(spark, docs), window, seed_words, keep_spacing=False
    )
    word_counts = [
        len(brute_force.WHITESPACE_TOKEN_PATTERN.findall(text or ""))
        for _, text in docs
    ]
    expected = [
        (
            doc_id,
            " ".join(kept_words),
            n_words,
            n_words - len(kept_words),
            *["kept"] * len(CONFLICTING_COLUMNS),
        )
        for (doc_id, _), kept_words, n_words in zip(
            docs, brute_force.deduplicate_word_spans(docs, window), word_counts
        )
    ]
    assert sum(row[3] > 0 for row in expected) > 20
    assert_rows_equal(
        result.select("doc_id", "text", "n_words", "n_removed", *CONFLICTING_COLUMNS),
        expected,
    )


def test_preserves_whitespace_of_remaining_words(spark):
    docs = [(1, " a b\tc\n"), (2, "x\n\na  b c y\tz"), (3, "a b")]
    result = (
        remove_repeated_windows(table(spark, docs), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [" a b\tc\n", "x\n\ny\tz", "a b"]
    assert [row.removed_spans for row in result] == [[], [(1, 4)], []]


def test_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    final_flags = []
    original_repeated = repeats.repeated
    monkeypatch.setattr(
        repeats,
        "repeated",
        lambda *args, final: final_flags.append(final)
        or original_repeated(*args, final=final),
    )
    result = remove_repeated_windows(
        table(spark, [(i, generate_text(200, i)) for i in range(5)])
    )
    assert final_flags == [False] and result.filter("n_removed > 0").isEmpty()


@pytest.mark.parametrize(
    ("threshold", "circle", "batch"), [(400, 4_000, 100_000), (60, 3, 50)]
)
def test_removes_duplicate_byte_spans(spark, monkeypatch, threshold, circle, batch):
    monkeypatch.setattr(repeats, "PROBES_PER_BATCH", batch)
    monkeypatch.setattr(suffix_dedup, "LARGEST_CIRCLE", circle)
    monkeypatch.setattr(suffix_dedup, "STRINGS_PER_ROW", batch)
    ascii_text = generate_text(200, "core").encode("ascii", "ignore").decode()
    at_threshold = ascii_text[:threshold]
    too_short = ascii_text[threshold : 2 * threshold - 1]
    boundary_docs = [
        (700, f"<{at_threshold}>"),
        (701, f"[{at_threshold}]"),
        (702, f"<{too_short}>"),
        (703, f"[{too_short}]"),
    ]
    docs = (
        generate_corpus_with_duplicates(threshold, passage_words=threshold // 7)
        + boundary_docs
    )
    result = remove_repeated_bytes(
        table(spark, docs), threshold, as_bytes=True
    ).collect()
    expected = [
        (doc_id, kept_bytes, len((text or "").encode()), len(kept_bytes), spans)
        for (doc_id, text), (kept_bytes, spans) in zip(
            docs, brute_force.deduplicate_byte_spans(docs, threshold)
        )
    ]
    assert [spans for *_, spans in expected[-4:]] == [[(1, threshold + 1)]] * 2 + [
        []
    ] * 2
    actual = [
        (
            row.doc_id,
            bytes(row.text),
            row.n_bytes,
            row.n_bytes - row.n_removed,
            list(map(tuple, row.removed_spans)),
        )
        for row in result
    ]
    assert_rows_equal(actual, expected)
    assert {row[name] for row in result for name in CONFLICTING_COLUMNS} == {"kept"}


def test_counting_shorter_duplicates_does_not_affect_removal(spark):
    docs = generate_corpus_with_duplicates(5, passage_words=9)
    result = remove_repeated_bytes(table(spark, docs), 90, as_bytes=True, count_from=50)
    reference = zip(
        docs,
        brute_force.deduplicate_byte_spans(docs, 90),
        brute_force.deduplicate_byte_spans(docs, 50),
    )
    expected = [
        (doc_id, kept_bytes, sum(end - start for start, end in spans))
        for (doc_id, _), (kept_bytes, _), (_, spans) in reference
    ]
    assert_rows_equal(result.select("doc_id", "text", "n_repeated"), expected)


def test_prefix_doubling_finds_shared_rank_sequences(spark):
    ranks_by_doc = {1: [5, 6, 7, 8, 9], 2: [6, 7, 8, 9, 5], 3: [5, 6, 7, 9]}
    rows = [
        (doc_id, 0, 0, i, 10 * i, 10 * i + 10, rank)
        for doc_id, ranks in ranks_by_doc.items()
        for i, rank in enumerate(ranks)
    ]
    schema = "doc_id long, variant int, offset int, position int, start int, end int, rank long"
    scratch = ScratchStore(spark)
    prefixes_df = find_shared_prefixes(
        scratch.store(spark.createDataFrame(rows, schema)), 40, scratch
    )
    assert_rows_equal(
        prefixes_df.select("doc_id", "start", "end"), [(1, 10, 50), (2, 0, 40)]
    )


def test_drops_multibyte_character_split_by_removed_span(spark):
    result = remove_repeated_bytes(
        table(spark, [(1, "1 abcdé x"), (2, "2 abcdñ y")]), threshold=5
    )
    assert_rows_equal(result.select("text", "n_removed"), [("1 x", 6), ("2 y", 6)])


@pytest.mark.parametrize("operator", [remove_repeated_windows, remove_repeated_bytes])
def test_handles_empty_input_and_rejects_non_positive_length(spark, operator):
    assert operator(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="positive"):
        operator(None, 0)
