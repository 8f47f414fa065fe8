"""Test the contamination scanner against a brute-force n-gram lookup, using synthetic benchmark items."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricepanel.llm.decontamination import ContaminationScanner, find_contamination
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text, table

LONG = generate_text(40, "long")
OTHER = generate_text(13, "other")
ITEMS = [
    (10, LONG),
    (9, LONG[20:]),
    (2, OTHER),
    (2, OTHER),
    (3, "Who, me?"),
    (None, "no id"),
    (4, None),
    (5, "?!"),
]
TEXTS = [
    None,
    "",
    LONG,
    LONG,
    f"{generate_text(30, 1)} {LONG[40:200].replace(' ', ' -- ').replace('a', 'A')} {generate_text(30, 2)}",
    OTHER.upper(),
    OTHER.rsplit(" ", 1)[0],
    f"x{OTHER}",
    "who_ME who me; whom e, no id",
    f"{generate_text(247, 3)} {OTHER}",
    f"{generate_text(248, 3)} {OTHER}",
    f"{generate_text(30_000, 4)} {LONG}",
]
SHORT_TEXT_STRATEGY = st.lists(st.sampled_from("aaabbc"), max_size=25).map(" ".join)


def make_scanner(items, window):
    ids = [str(item_id) for item_id, _ in items]
    texts = [text.encode() for _, text in items]
    return ContaminationScanner(pa.table({"item_id": ids, "data": texts}), window)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@given(
    st.lists(SHORT_TEXT_STRATEGY, max_size=6),
    st.lists(SHORT_TEXT_STRATEGY, max_size=6),
    st.integers(1, 7),
)
@settings(max_examples=300, deadline=None, database=None)
def test_scanner_finds_overlapping_repeated_and_nested_patterns(items, texts, window):
    items, texts = list(enumerate(items)), [*texts, " ".join([*items, *texts] * 3)]
    findings = make_scanner(items, window).findings([text.encode() for text in texts])
    assert [row[:3] for row in findings] == brute_force.compute_contamination(
        texts, items, window
    )


def test_serialized_scanner_is_under_ten_times_benchmark_size():
    words = np.array(generate_text(30_000, "vocabulary").split())[
        np.random.default_rng(0).zipf(1.2, (8_000, 50)) % 30_000
    ]
    items = list(enumerate(map(" ".join, words)))
    scanner = make_scanner(items, 13)
    texts = [f"{generate_text(50, 1)} {items[7_999][1]}", generate_text(50, 2)]
    assert (
        len(pickle.dumps(scanner))
        < 10 * sum(len(text.encode()) for _, text in items)
        > 20_000_000
    )
    findings = scanner.findings([text.encode() for text in texts])
    assert [row[:3] for row in findings] == brute_force.compute_contamination(
        texts, items
    )


def test_rejects_benchmark_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="largest_benchmark"):
        find_contamination(
            table(spark, []), benchmark(spark, ITEMS), largest_benchmark=300
        )


def test_contamination_matches_brute_force(spark):
    docs = table(spark, [(doc_id or None, text) for doc_id, text in enumerate(TEXTS)])
    result = find_contamination(docs, benchmark(spark, ITEMS))
    expected = [
        (
            text,
            n_words,
            n_hit,
            item_ids,
            0 < n_hit >= n_words / 20,
            *["kept"] * len(CONFLICTING_COLUMNS),
        )
        for text, (n_words, n_hit, item_ids) in zip(
            TEXTS, brute_force.compute_contamination(TEXTS, ITEMS)
        )
    ]
    assert [row[4] for row in expected[-3:]] == [True, False, False] and expected[2][
        3
    ] == ["10", "9"]
    assert_rows_equal(
        result.select(
            "text", "n_words", "n_hit", "item_ids", "contaminated", *CONFLICTING_COLUMNS
        ),
        expected,
    )


def test_question_and_answer_match_offsets_refer_to_original_text(spark):
    items = spark.createDataFrame(
        [("q1", "What is ñ?", "A letter")],
        "item_id string, question string, answer string",
    )
    text = "\U0001f600 ... WHAT   is\nñ? Perhaps a -- letter."
    [row] = find_contamination(
        table(spark, [(1, text)]), items, fields=["question", "answer"]
    ).collect()
    assert [text[hit.start : hit.end] for hit in row.hits] == [
        "WHAT   is\nñ",
        "a -- letter",
    ]
    assert (row.n_hit, row.item_ids) == (5, ["q1"])


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(table(spark, []), benchmark(spark, ITEMS)).collect() == []
    result = find_contamination(table(spark, [(1, LONG)]), benchmark(spark, []))
    assert_rows_equal(
        result.select("n_words", "n_hit", "contaminated"), [(40, 0, False)]
    )
