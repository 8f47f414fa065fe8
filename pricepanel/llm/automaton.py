"""An Aho-Corasick automaton (Aho and Corasick, 1975) over word ids that matches every window of a set of texts.

A trie of every 13-word window would need about 12 states per word of text. Nearly all of them represent an n-gram
that occurs only once. Unique n-grams that end at the same word behave identically, so they share one state: the
*position* of that word. Its only transition is to the next position and need not be stored. Only repeated n-grams
get dedicated states, so the automaton fits in a few flat arrays totalling about 40 bytes per word.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pricepanel.llm.arrays import GOLDEN_RATIO_64, members

UNKNOWN, END_OF_TEXT = -1, -2
LANE_WORDS = 64


class Transitions:
    """A hash table from distinct 64-bit keys to states, with vectorised lookups.

    Keys are hashed bijectively and sorted by hash. The top bits of a hash select where linear probing starts.
    """

    def __init__(self, keys: np.ndarray, states: np.ndarray):
        hashes = keys.view(np.uint64) * GOLDEN_RATIO_64
        bits = max(len(keys).bit_length(), 16)
        order = hashes.argsort()
        self._keys = np.append(hashes[order], ~np.uint64(0))
        self._states = np.append(states[order], np.int32(-1))
        self._shift = 64 - bits
        self._starts = self._keys.searchsorted(
            np.arange(2**bits, dtype=np.uint64) << self._shift
        ).astype(np.int32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the state for each key, or -1 if the key is missing."""
        hashes = keys.view(np.uint64) * GOLDEN_RATIO_64
        slots = self._starts[hashes >> self._shift].astype(np.int64)
        pending = np.flatnonzero(self._keys[slots] < hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._keys[slots[pending]] < hashes[pending]]
        return np.where(self._keys[slots] == hashes, self._states[slots], -1)


class WindowAutomaton:
    """Matches any ``window`` consecutive words of a text, or the entire text if it is shorter than the window.

    ``words`` holds the concatenated word ids of all texts, with ``END_OF_TEXT`` after each text. A pattern's id is
    its accepting state.
    """

    def __init__(self, words: np.ndarray, window: int):
        self._window, self._root = window, len(words)
        self._build_states(words)
        self._next_word = np.full(len(self._depth), END_OF_TEXT, np.int32)
        self._next_word[: max(len(words) - 1, 0)] = words[1:]

        text_ends = np.flatnonzero(words == END_OF_TEXT)
        text_sizes = np.diff(text_ends, prepend=-1) - 1
        lengths = np.minimum(text_sizes, window)
        window_counts = np.where(text_sizes, text_sizes - lengths + 1, 0)
        positions = members(text_ends - window_counts, text_ends)
        lengths = lengths.repeat(window_counts)
        patterns = np.where(
            self._depth[self._failure[positions]] == lengths,
            self._failure[positions],
            positions,
        )
        self.pattern_words = np.zeros_like(self._depth)
        self.pattern_words[patterns] = lengths

        order = patterns.argsort()
        self._patterns = patterns[order].astype(np.int32)
        self._texts = np.arange(len(text_sizes), dtype=np.int32).repeat(window_counts)[
            order
        ]
        self._next_pattern = self._failure.copy()
        while len(
            pending := np.flatnonzero(
                (self._depth > self.pattern_words)[self._next_pattern]
            )
        ):
            self._next_pattern[pending] = self._failure[self._next_pattern[pending]]

    def _build_states(self, words: np.ndarray) -> None:
        """Build states breadth-first by extending repeated n-grams. A failure link drops the n-gram's first word."""
        position_failures = np.full(len(words) + 1, self._root, np.int32)
        failures = [position_failures]
        keys = []
        targets = []
        positions = np.flatnonzero(words != END_OF_TEXT)
        states = np.full(len(positions), self._root)
        for _ in range(self._window):
            unique_keys, first_idx, inverse, counts = np.unique_all(
                states << 32 | words[positions]
            )
            repeated = counts > 1
            next_states = np.where(
                repeated,
                sum(map(len, failures)) + repeated.cumsum() - 1,
                positions[first_idx],
            )
            keys.append(unique_keys)
            targets.append(next_states.astype(np.int32))
            failures.append(position_failures[positions[first_idx[repeated]]])
            positions = positions[repeated[inverse]]
            states = next_states[inverse[repeated[inverse]]]
            position_failures[positions] = states
            has_next_word = words[positions + 1] != END_OF_TEXT
            positions = positions[has_next_word] + 1
            states = states[has_next_word]
        self._failure, keys, targets = map(np.concatenate, (failures, keys, targets))
        self._transitions = Transitions(keys, targets)
        levels = np.arange(len(failures), dtype=np.min_scalar_type(self._window))
        self._depth = levels.repeat([len(level) for level in failures])

    def matches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's last word index and pattern id, sorted by index. Matches never contain ``UNKNOWN``."""
        states, match_lengths = self._run(words)
        positions = np.arange(len(words))
        is_full_match = (self.pattern_words[states] > 0) & (
            match_lengths >= self.pattern_words[states]
        )
        results = [(positions[is_full_match], states[is_full_match])]
        while len(positions):
            states = self._next_pattern[states]
            positions = positions[states != self._root]
            states = states[states != self._root]
            results.append((positions, states))
        results = np.hstack(results)
        return tuple(results[:, results[0].argsort()])

    def texts_of(self, patterns: np.ndarray) -> np.ndarray:
        """Return the indices of the texts that contain any of the patterns."""
        patterns = np.unique(patterns).astype(np.int32)
        starts, ends = (
            self._patterns.searchsorted(patterns, side) for side in ("left", "right")
        )
        return np.unique(self._texts[members(starts, ends)])

    def _run(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and the match length, in words, after each input word.

        No match is longer than a window, so the input is split into overlapping lanes for a vectorised scan.
        """
        overlap = self._window - 1
        padded = np.pad(words, (overlap, LANE_WORDS), constant_values=UNKNOWN)
        steps = sliding_window_view(padded, overlap + LANE_WORDS)[::LANE_WORDS].T.copy()
        states, match_lengths = (
            np.full((len(steps) + 1, steps.shape[1]), initial)
            for initial in (self._root, 0)
        )
        for step, word in enumerate(steps):
            lanes = np.flatnonzero(word != UNKNOWN)
            state = states[step, lanes]
            length = match_lengths[step, lanes]
            while len(lanes):
                next_states = self._goto(state, word[lanes])
                states[step + 1, lanes], match_lengths[step + 1, lanes] = (
                    next_states,
                    length + 1,
                )
                lanes = lanes[next_states < 0]
                state = self._failure[state[next_states < 0]].astype(np.int64)
                length = self._depth[state].astype(np.int64)
        return tuple(
            values[overlap + 1 :].T.ravel()[: len(words)]
            for values in (states, match_lengths)
        )

    def _goto(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, word) pair, or -1. The root has a transition for every known word."""
        return np.where(
            self._next_word[states] == words,
            states + 1,
            self._transitions.get(states << 32 | words),
        )
