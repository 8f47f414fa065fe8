"""Encoders that return the same token IDs as the `tokenizers` library, with a fast path for supported configs."""

import json
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

from pricepanel.llm.arrays import GOLDEN_RATIO_64, eight_grams

# Pipeline config of lowercasing tokenizers with end-of-word markers, whose IDs do not depend on word separators.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# UTF-8 lead byte of the Latin-1 letters, and the continuation bytes of the multiplication and division signs.
LATIN_LEAD, LATIN_SIGNS = 0xC3, (0x97, 0xB7)
LATIN_LETTERS = re.compile(rb"(?:[a-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_ALPHABET = [
    256 + NON_PRINTABLE_BYTES.index(byte) if byte in NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]

NO_ID = 0xFFFF
KEY_BYTES, VALUE_BYTES, PROBES = 15, 16, 3
BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def load_encoder(tokenizer_json: str, eos_id: int) -> "Encoder":
    """Return the fastest encoder that exactly matches the tokenizer defined by ``tokenizer_json``."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    fits_uint16 = max(eos_id, *tokenizer.get_vocab().values()) < NO_ID
    if (
        fits_uint16
        and (config["normalizer"] or {}).get("normalizers") == WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == WORDWISE_SPLITTERS
        and not any(token["normalized"] for token in config["added_tokens"])
    ):
        return WordwiseEncoder(tokenizer, eos_id)
    return Encoder(tokenizer, eos_id, "H" if fits_uint16 else "I")


class Encoder:
    """Encodes each text as its token IDs followed by ``eos_id``, packed with the ``array`` typecode ``id_type``."""

    def __init__(self, tokenizer: Tokenizer, eos_id: int, id_type: str):
        self.tokenizer, self.id_type = tokenizer, id_type
        self.ending = array(id_type, [eos_id]).tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        return [self._by_library(text) + self.ending for text in texts]

    def _by_library(self, text: bytes) -> bytes:
        encoding = self.tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return array(self.id_type, encoding.ids).tobytes()


class WordwiseEncoder(Encoder):
    """Looks up all words of a batch at once in a fixed-size hash table and tokenizes only the cache misses.

    Each table row has four uint64 values: two for the word and its length, and two for its ``NO_ID``-padded token IDs.
    """

    def __init__(self, tokenizer: Tokenizer, eos_id: int, table_bits: int = 21):
        super().__init__(tokenizer, eos_id, "H")
        self._added = [
            token.content.encode().lower()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._merge = tokenizer.model.tokenize
        self._table = np.zeros((2**table_bits + PROBES, 4), np.uint64)
        self._shift = 64 - table_bits

    def encode(self, texts: list[bytes]) -> list[bytes]:
        lowercased = [text.lower() for text in texts]
        joined = b" ".join([b" ", *lowercased, b" " * VALUE_BYTES])
        starts, ends = _find_word_boundaries(np.frombuffer(joined, np.uint8))
        ids, counts = self._ids_of_words(joined, starts, ends)
        word_offsets = np.searchsorted(
            starts, np.cumsum([2, *(len(text) + 1 for text in texts)])
        )
        token_offsets = np.cumulative_sum(counts, include_initial=True)[
            word_offsets
        ].tolist()
        # Special tokens are matched before lowercasing and splitting, so texts with one fall back to the library.
        special_flags = (
            any(token in text for token in self._added) for text in lowercased
        )
        return [
            (self._by_library(text) if has_special else ids[start:end].tobytes())
            + self.ending
            for text, has_special, start, end in zip(
                texts, special_flags, token_offsets, token_offsets[1:]
            )
        ]

    def _ids_of_words(
        self, text: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all words and the token count of each word."""
        grams = eight_grams(text)
        lengths = np.minimum(ends - starts, KEY_BYTES + 1)
        key_lo = grams[starts] & BYTE_MASKS.take(lengths, mode="clip")
        key_hi = (
            grams[starts + 8] & BYTE_MASKS[:8].take(lengths - 8, mode="clip")
            | lengths.astype(np.uint64) << 56
        )
        slots = (
            (key_lo * GOLDEN_RATIO_64 + key_hi ^ key_lo >> 32) * GOLDEN_RATIO_64
            >> self._shift
        ).astype(np.intp)
        rows = self._table.take(slots, axis=0)
        misses = np.flatnonzero((rows[:, 0] != key_lo) | (rows[:, 1] != key_hi))
        for _ in range(PROBES):
            slots[misses] += rows[misses, 1] != 0
            rows[misses] = self._table.take(slots[misses], axis=0)
            misses = misses[
                (rows[misses, 0] != key_lo[misses])
                | (rows[misses, 1] != key_hi[misses])
            ]

        missed_words = [
            text[start:end]
            for start, end in zip(starts[misses].tolist(), ends[misses].tolist())
        ]
        ids_by_word = {word: self._ids_of_word(word) for word in set(missed_words)}
        packed = [ids_by_word[word] for word in missed_words]
        rows[misses, 2:] = ~np.uint64(0)
        cached_ids = np.ascontiguousarray(rows[:, 2:]).view(np.uint16).ravel()
        counts = np.bitwise_count((cached_ids != NO_ID).view(np.uint64)).astype(np.intp)
        counts[misses] = [len(ids) // 2 for ids in packed]

        values = np.frombuffer(
            b"".join([ids[:VALUE_BYTES].ljust(VALUE_BYTES, b"\xff") for ids in packed]),
            np.uint64,
        )
        cacheable = np.flatnonzero(
            (lengths[misses] <= KEY_BYTES) & (2 * counts[misses] <= VALUE_BYTES)
        )
        write_slots, first_idx = np.unique(slots[misses[cacheable]], return_index=True)
        self._table[write_slots] = np.column_stack(
            [key_lo[misses], key_hi[misses], values.reshape(-1, 2)]
        )[cacheable[first_idx]]

        offsets = np.cumsum(counts)[misses] - np.cumsum(counts[misses])
        new_ids = np.frombuffer(b"".join(packed), np.uint16)
        return (
            np.insert(
                cached_ids.compress(cached_ids != NO_ID),
                offsets.repeat(counts[misses]),
                new_ids,
            ),
            counts,
        )

    def _ids_of_word(self, word: bytes) -> bytes:
        """Tokenize one word. Latin letters need no splitting, so they bypass the library's costly offset tracking."""
        if word.isalpha():
            letters = word.decode()
        elif LATIN_LETTERS.fullmatch(word):
            letters = (
                word.decode()
                .lower()
                .encode()
                .decode("latin-1")
                .translate(BYTE_ALPHABET)
            )
        else:
            return self._by_library(word)
        return array("H", [token.id for token in self._merge(letters)]).tobytes()


def _find_word_boundaries(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words in lowercased bytes.

    Words are split on whitespace and wherever a Latin letter is followed by an ASCII symbol or digit.
    """
    non_space = (text != ord(" ")) & (text - ord("\t") > 4)
    is_letter = text - ord("a") < 26
    is_symbol = non_space & ~is_letter & (text < 0x80)
    pos = np.flatnonzero(is_symbol[1:] & ~is_symbol[:-1]) + 1
    follows_accented = (
        (text[pos - 2] == LATIN_LEAD)
        & (text[pos - 1] >> 6 == 2)
        & ~np.isin(text[pos - 1], LATIN_SIGNS)
    )
    same_word = non_space[1:] & non_space[:-1]
    same_word[pos[is_letter[pos - 1] | follows_accented] - 1] = False
    return (
        np.flatnonzero(non_space[1:] & ~same_word) + 1,
        np.flatnonzero(non_space[:-1] & ~same_word) + 1,
    )
