"""Balanced-parentheses tree representation, with vectorised navigation using range-min trees over the excess.

See Navarro and Sadakane, "Fully functional static and dynamic succinct trees" (2014). Ranges are half-open.
"""

import numpy as np

BLOCK_SIZE = 16
BLOCK_OFFSETS = np.arange(BLOCK_SIZE)


class RangeMinTree:
    """A tree of fixed-size integer blocks, where each level stores the block minima of the level below."""

    def __init__(self, values: np.ndarray):
        self._largest = np.iinfo(values.dtype).max
        padding = np.full(
            BLOCK_SIZE - len(values) % BLOCK_SIZE, self._largest, values.dtype
        )
        self._blocks = np.append(values, padding).reshape(-1, BLOCK_SIZE)
        self._above = (
            RangeMinTree(self._blocks.min(axis=1)) if len(self._blocks) > 1 else None
        )

    def first_at_most(self, starts: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the first position at or after each start whose value is at most its limit. A match must exist."""
        block, offset = np.divmod(starts, BLOCK_SIZE)
        matches = (self._blocks[block] <= limits[:, None]) & (
            BLOCK_OFFSETS >= offset[:, None]
        )
        if (unmatched := ~matches.any(axis=1)).any():
            block[unmatched] = self._above.first_at_most(
                block[unmatched] + 1, limits[unmatched]
            )
            matches[unmatched] = (
                self._blocks[block[unmatched]] <= limits[unmatched, None]
            )
        return block * BLOCK_SIZE + matches.argmax(axis=1)

    def minimum(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return each range's minimum, scanning its two boundary blocks and querying the parent level for the rest."""

        def min_in_block(block):
            in_range = (BLOCK_OFFSETS >= (starts - block * BLOCK_SIZE)[:, None]) & (
                BLOCK_OFFSETS < (ends - block * BLOCK_SIZE)[:, None]
            )
            return np.where(in_range, self._blocks[block], self._largest).min(axis=1)

        first_block = starts // BLOCK_SIZE
        last_block = ends // BLOCK_SIZE
        minima = np.minimum(min_in_block(first_block), min_in_block(last_block))
        if (has_interior := first_block + 1 < last_block).any():
            minima[has_interior] = np.minimum(
                minima[has_interior],
                self._above.minimum(
                    first_block[has_interior] + 1, last_block[has_interior]
                ),
            )
        return minima


class BalancedParentheses:
    """An ordered tree encoded as bits: true where a depth-first traversal enters a node and false where it leaves.

    The *excess* before a position is the number of nodes still open. ``opens`` holds the opening positions in preorder.
    """

    def __init__(self, bits: np.ndarray):
        self.opens = np.flatnonzero(bits)
        self.excess = np.cumulative_sum(
            np.where(bits, 1, -1), dtype=np.int32, include_initial=True
        )
        self._leaves = np.cumulative_sum(
            bits[:-1] & ~bits[1:], dtype=np.int64, include_initial=True
        )
        self._minima, self._maxima = RangeMinTree(self.excess), RangeMinTree(
            -self.excess
        )
        self._minima_backwards = RangeMinTree(self.excess[::-1])

    def findclose(self, opens: np.ndarray) -> np.ndarray:
        """Return the position of the matching closing parenthesis for each of ``opens``."""
        return self._minima.first_at_most(opens + 1, self.excess[opens]) - 1

    def enclose(self, opens: np.ndarray) -> np.ndarray:
        """Return the opening position of each node's parent. Not defined for the root."""
        last = len(self.excess) - 1
        return last - self._minima_backwards.first_at_most(
            last - opens, self.excess[opens] - 1
        )

    def node_rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of nodes that open before each position."""
        return (positions + self.excess[positions]) // 2

    def leaf_rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of leaves, encoded as "()", that open before each position."""
        return self._leaves[positions]

    def height(self, opens: np.ndarray, closes: np.ndarray) -> np.ndarray:
        """Return the number of levels below each node."""
        return -self._maxima.minimum(opens, closes + 1) - self.excess[opens] - 1
