"""Test spelling variant grouping against an all-pairs comparison. All words and misspellings are synthetic."""

import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricepanel.llm import spelling
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm import brute_force
from tests.llm.corpus import generate_text, table, with_conflicting_columns

WORD_PATTERN = re.compile("[A-Za-zÀ-ÿ]+")


def vocabulary(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "word string, n long")
    ).selectExpr("*", "0 AS key", "0 AS form")


@given(st.text(st.sampled_from("azAZ@[`{ 0\x00\xbf\xc0×é\xffĀ€😀")))
def test_letter_runs_match_word_regex(text):
    data = text.encode()
    assert [
        data[start:end].decode() for start, end in zip(*spelling.letter_runs(data))
    ] == WORD_PATTERN.findall(text)


@given(st.text("abcdefé", max_size=9), st.integers(1, 4))
@settings(deadline=None)
def test_neighbour_keys_match_reduced_words_within_one_edit(word, alphabet_size):
    letters = ["", *"abcdefghijklmnopqrstuvwxyz"]
    variants = [
        word[:i] + letter + word[i + n_deleted :]
        for i in range(len(word) + 1)
        for n_deleted in (0, 1)
        for letter in letters
    ]
    word_key, *variant_keys = (
        key % 2**64
        for key in spelling._keys(
            pa.array([word, *variants]), alphabet_size
        ).to_pylist()
    )
    reduced_batch = pa.record_batch(
        {"reduced": spelling._reduce_alphabet(pa.array([word]), alphabet_size)}
    )
    (result,) = spelling._generate_neighbour_keys([reduced_batch], alphabet_size)
    assert {key % 2**64 & -2 for key in result["neighbour"].to_pylist()} == {
        key for key in variant_keys if key >= word_key
    }


@pytest.mark.parametrize("symbols", [1, 2, 6])
def test_canonical_forms_match_brute_force_across_alphabet_sizes(spark, symbols):
    """With a one-symbol alphabet, all words of the same length have the same reduced form."""
    rng = random.Random(symbols)
    words = [
        "".join(letters)
        for size in range(6)
        for letters in itertools.product("abé😀", repeat=size)
    ]
    words = words[:21] + rng.sample(words, 600)
    counts = {word: rng.choice([2, 3, 20, 29, 200, 2_000, 20_000]) for word in words}
    expected = brute_force.spelling_forms(counts)
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    assert_rows_equal(
        spelling.choose_canonical_forms(
            vocabulary(spark, counts.items()), symbols=symbols
        ),
        expected,
    )


def test_canonical_forms_match_known_examples(spark):
    chain = {"a" * (12 - step) + "b" * step: 10**step for step in range(13)}
    counts = {"receive": 50, "recieve": 4, "receve": 5, "recede": 50, "deceive": 6}
    rows = [*chain.items(), *counts.items(), (None, 9), ("receives", None)]
    actual = {
        row[0]: row[1:]
        for row in to_tuples(spelling.choose_canonical_forms(vocabulary(spark, rows)))
    }
    assert {actual.pop(word)[1] for word in chain} == {"b" * 12}
    assert actual == {
        "receive": (None, "receive", 50, 2, None),
        "recieve": (None, "recieve", 4, 1, None),
        "receve": ("recede", "recede", 5, 3, 50),
        "recede": (None, "recede", 50, 1, None),
        "deceive": (None, "deceive", 6, 1, None),
    }


def test_spelling_variants_match_brute_force_on_edge_cases(spark):
    long_word = generate_text(1_200, "long").translate(dict.fromkeys(map(ord, " ,.")))
    texts = [
        *[
            None,
            "",
            " 42 ",
            generate_text(12_000, 1),
            "Élection ÉLECTION élection " * 10,
            "Électon_électon€Électon",
        ],
        *[
            f"{long_word} " * 20,
            long_word[:900] + long_word[901:],
            long_word[:900] + long_word[901:],
            "z" * 3_000 + " " + "z" * 3_001,
        ],
    ]
    docs = [*enumerate(texts), (None, texts[-1]), (5, texts[5])]
    counts = Counter(
        word
        for _, text in docs
        for word in WORD_PATTERN.findall(brute_force.ascii_lower(text))
    )
    expected = brute_force.spelling_forms(
        {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    )
    assert long_word in [form for _, form, *_ in expected]
    assert_rows_equal(spelling.group_spelling_variants(table(spark, docs)), expected)


def test_empty_input_returns_no_words(spark):
    assert to_tuples(spelling.group_spelling_variants(table(spark, []))) == []


def test_rejects_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="ratio"):
        spelling.choose_canonical_forms(vocabulary(spark, []), ratio=1)
