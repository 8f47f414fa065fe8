"""Small NumPy routines used inside tasks. Ranges are half-open and come as an array of starts and one of ends."""

import numpy as np

# The odd multiplier of Fibonacci hashing, 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

Ranges = tuple[np.ndarray, np.ndarray]


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> Ranges:
    """The union of ranges as maximal runs, in order. Ranges that touch are joined."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return starts[np.append(True, gaps)], ends[np.append(gaps, True)]


def between(starts: np.ndarray, ends: np.ndarray, size: int) -> list[tuple[int, int]]:
    """What ordered, disjoint ranges leave of 0 to ``size``."""
    return [
        (start, end)
        for start, end in zip([0, *ends.tolist()], [*starts.tolist(), size])
        if start < end
    ]


def members(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Every number of every range."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def runs(*keys: np.ndarray) -> Ranges:
    """The ranges of consecutive rows that are equal in all keys."""
    edges = np.ones(len(keys[0]) + 1, bool)
    edges[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    edges = np.flatnonzero(edges)
    return edges[:-1], edges[1:]


def index_within_run(keys: np.ndarray) -> np.ndarray:
    """For each row, how many rows with the same key come directly before it."""
    starts, ends = runs(keys)
    return np.arange(len(keys)) - np.repeat(starts, ends - starts)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def eight_grams(data: bytes) -> np.ndarray:
    """The eight bytes at each position, as one number, without copying."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))
