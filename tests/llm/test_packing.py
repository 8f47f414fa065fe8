"""Test that packing round-trips token IDs exactly and its schedule matches a deficit round-robin simulation."""

import os
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricepanel.llm.packing import DeficitSchedule, assemble_sequences, pack_documents
from pricepanel.llm.tokens import WordwiseEncoder, load_encoder
from tests.llm.corpus import generate_text, with_conflicting_columns

EOS_TOKEN_ID = 2


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]


def documents(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, source string, text string").coalesce(
            3
        )
    )


@pytest.mark.parametrize("table_bits", [3, 16])
def test_wordwise_encoder_matches_reference_tokenizer(tokenizer, table_bits):
    encoder = WordwiseEncoder(tokenizer, EOS_TOKEN_ID, table_bits)
    edge_cases = [
        *"aZ1 .'=\0\t\x1c\x85\xa0×÷ÉßÿİΣ̸́…",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    fragments = (
        st.sampled_from([*edge_cases, "qzxjkvw" * 2])
        | st.characters(codec="utf-8")
        | st.characters(codec="latin-1")
    )

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(st.lists(fragments, max_size=25).map("".join), min_size=1, max_size=4)
    )
    def assert_encodings_match(texts):
        for _ in range(2):
            buffers = encoder.encode([text.encode() for text in texts])
            assert [
                np.frombuffer(buffer, np.uint16).tolist() for buffer in buffers
            ] == [encode_with_eos(tokenizer, t) for t in texts]

    assert_encodings_match()


@pytest.mark.parametrize(
    ("name", "wordwise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_uses_wordwise_encoder_only_for_whitespace_insensitive_tokenizers(
    name, wordwise
):
    encoder = load_encoder(Path(tokenizer_path(name)).read_text(), EOS_TOKEN_ID)
    text = f"Two  spaces\n{generate_text(500, 1)}"
    assert isinstance(encoder, WordwiseEncoder) == wordwise
    assert np.frombuffer(
        encoder.encode([text.encode()])[0], np.uint16
    ).tolist() == encode_with_eos(encoder.tokenizer, text)


def test_deficit_schedule_matches_round_robin_simulation():
    """Allocate credit in thirds of a cycle because one queue is exhausted two thirds of the way through a cycle."""
    totals = [40, 500, 0, 300]
    weights = [4, 3, 9, 1]
    window = 10
    initial_deficit = Fraction(1, 7)
    remaining = list(totals)
    deficits = [initial_deficit] * 4
    served = []
    step = 0
    while active_queues := [queue for queue in range(4) if remaining[queue]]:
        step += 1
        for queue in active_queues:
            deficits[queue] += Fraction(
                window * weights[queue], 3 * sum(weights[q] for q in active_queues)
            )
            while deficits[queue] >= 1 and remaining[queue]:
                deficits[queue], remaining[queue] = (
                    deficits[queue] - 1,
                    remaining[queue] - 1,
                )
                required_credit = totals[queue] - remaining[queue] - initial_deficit
                served.append(
                    (float(required_credit / weights[queue]), (step + 2) // 3)
                )
    credits, cycles = zip(*served)
    assert (
        tuple(DeficitSchedule(totals, weights, window).cycle_of(np.array(credits)))
        == cycles
    )


@pytest.mark.parametrize("sources", [100, 5_000])
def test_each_source_stays_within_one_quantum_of_its_target(spark, sources):
    rows = [
        (i, f"source {i}", "word " * (i % 7 * 600 // sources + 2))
        for i in range(sources)
    ] * 2
    pieces = pack_documents(
        documents(spark, rows), tokenizer_path(), EOS_TOKEN_ID, window=512
    ).toPandas()
    cumulative_tokens = (
        pieces.pivot_table("length", "sequence_id", "source", "sum", fill_value=0)
        .to_numpy()
        .cumsum(axis=0)
    )
    shares = cumulative_tokens[-1] / cumulative_tokens[-1].sum()
    assert len(shares) == sources and set(
        np.diff(cumulative_tokens.sum(axis=1))[:-1]
    ) == {512}
    assert (
        abs(cumulative_tokens - cumulative_tokens.sum(axis=1)[:, None] * shares)
        <= 512 * shares + 1
    ).all()


def test_packing_round_trips_documents_and_fills_sequences_with_target_mixture(
    spark, tokenizer
):
    sources = ["web", "web", "web", "books", None]
    rows = [(i, sources[i % 5], generate_text(7 * i, i)) for i in range(40)]
    rows += [
        (40, "web", None),
        (41, "rare", ""),
        (42, "rarer", generate_text(4_000, 42)),
        (None, "web", "no id"),
        rows[7],
    ]
    packed_df = pack_documents(
        documents(spark, rows), tokenizer_path(), EOS_TOKEN_ID, window=256
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()

    actual = Counter()
    sequences = defaultdict(list)
    mixtures = defaultdict(Counter)
    for piece in pieces:
        ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        assert piece.length == len(ids) > 0 and piece.offset == len(
            sequences[piece.sequence_id]
        )
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
        sequences[piece.sequence_id] += ids
        mixtures[piece.sequence_id][piece.source] += piece.length
    expected = [(doc_id, encode_with_eos(tokenizer, text)) for doc_id, _, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in expected
        for indexed_token in enumerate(ids)
    )

    *full_seq_ids, last_seq_id = sequences
    assert last_seq_id == len(full_seq_ids) and {
        len(sequences[seq_id]) for seq_id in full_seq_ids
    } == {256}
    totals = sum(mixtures.values(), Counter())
    for source in totals:
        assert all(
            abs(mixtures[seq_id][source] - 256 * totals[source] / totals.total()) < 4
            for seq_id in full_seq_ids
        )
    for seq_id, size, ids in assemble_sequences(
        packed_df, window=256, pad_id=7
    ).collect():
        padding = [7] * (256 - size) if size.bit_count() > 1 else []
        assert np.frombuffer(ids, "<u4").tolist() == sequences[seq_id] + padding


def test_weights_control_mixture_until_a_source_is_exhausted(spark):
    rows = [(i, "ab"[i % 2], "word " * 99) for i in range(12)]
    packed_df = pack_documents(
        documents(spark, rows),
        tokenizer_path(),
        EOS_TOKEN_ID,
        window=100,
        weights={"a": 3, "b": 1},
    )
    token_counts = (
        packed_df.where("source = 'b'")
        .groupBy("sequence_id")
        .sum("length")
        .orderBy("sequence_id")
        .collect()
    )
    assert [count for _, count in token_counts] == [25] * 8 + [100] * 4


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(documents(spark, []), tokenizer_path(), EOS_TOKEN_ID).collect()
        == []
    )
