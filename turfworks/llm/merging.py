"""Apply byte-pair encoding (BPE) merges using segment trees over the ranks of adjacent pairs.

Each leaf stores ``rank * width + position`` and each internal node the minimum of its children, so the
root is the leftmost pair with the lowest rank. A merge updates three leaves, each in logarithmic time, so
a word of n bytes takes O(n log n), even for a megabyte of text with no spaces.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

_NO_MERGE = 1 << 62
_EMPTY = -1

# Minimum number of words in a batch for vectorized merging to outweigh NumPy's per-call overhead.
_MIN_FOREST_WORDS = 64
_FOREST_SLOTS = 1 << 16


class PairRankTree:
    """Min segment tree over one word's pair ranks. A rank of None marks a pair that cannot be merged."""

    def __init__(self, ranks: Sequence[int | None]):
        width = self._width = len(ranks)
        leaves = [
            _NO_MERGE if rank is None else rank * width + position
            for position, rank in enumerate(ranks)
        ]
        nodes = self._nodes = [_NO_MERGE] * width + leaves
        for node in range(width - 1, 0, -1):
            nodes[node] = min(nodes[2 * node], nodes[2 * node + 1])

    def best(self) -> tuple[int, int] | None:
        """Return the rank and position of the next merge, or None if no pair can be merged."""
        root = self._nodes[1]
        return None if root == _NO_MERGE else divmod(root, self._width)

    def update(self, position: int, rank: int | None) -> None:
        """Set a pair's rank and propagate the change upward, stopping at the first unchanged node."""
        nodes, node = self._nodes, self._width + position
        value = _NO_MERGE if rank is None else rank * self._width + position
        while node and nodes[node] != value:
            nodes[node] = value
            value = min(value, nodes[node ^ 1])
            node >>= 1


class BpeMerger:
    """Apply BPE merge rules, given in rank order as ``(left, right, result)`` symbol IDs."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._results = [result for _, _, result in merges]
        self._pair_index = pd.Index(
            [left << 32 | right for left, right in self._ranks], dtype=np.int64
        )
        self._pair_ranks = np.array([*self._ranks.values(), -1])

    def merge(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all possible merges to each word in a flat array; return the merged symbols and word sizes."""
        merged = symbols.astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        for width, word_indices in _batch_words_by_size(sizes):
            symbol_mask = np.arange(width) < sizes[word_indices, None]
            symbol_indices = (starts[word_indices, None] + np.arange(width))[
                symbol_mask
            ]
            slots = np.full(symbol_mask.shape, _EMPTY)
            slots[symbol_mask] = merged[symbol_indices]
            if len(word_indices) >= _MIN_FOREST_WORDS:
                self._merge_forest(slots.reshape(-1), width)
            else:
                slots[:] = [self._merge_word(row) for row in slots.tolist()]
            merged[symbol_indices] = slots[symbol_mask]
        nonempty = merged != _EMPTY
        return merged[nonempty], np.bincount(
            np.repeat(np.arange(len(sizes)), sizes)[nonempty], minlength=len(sizes)
        )

    def _merge_word(self, slots: list[int]) -> list[int]:
        """Merge one word in place, emptying each merged pair's right slot. Requires a trailing empty slot."""
        prev_slot = list(range(-1, len(slots)))
        next_slot = list(range(1, len(slots) + 1))
        get_rank = self._ranks.get
        tree = PairRankTree([get_rank(pair) for pair in pairwise(slots)])
        while best := tree.best():
            rank, left = best
            right = next_slot[left]
            slots[left], slots[right] = self._results[rank], _EMPTY
            next_slot[left], prev_slot[next_slot[right]] = next_slot[right], left
            tree.update(right, None)
            tree.update(left, get_rank((slots[left], slots[next_slot[left]])))
            if left:
                tree.update(
                    prev_slot[left], get_rank((slots[prev_slot[left]], slots[left]))
                )
        return slots

    def _merge_forest(self, slots: np.ndarray, width: int) -> None:
        """Merge words padded to ``width`` slots in place. Each vectorized step applies one merge per word."""
        prev_slot = np.arange(len(slots)) - 1
        next_slot = np.arange(len(slots)) + 1
        results = np.array(self._results)
        nodes = np.full(2 * len(slots), _NO_MERGE)
        trees = nodes.reshape(-1, 2 * width)
        levels = width.bit_length() - 1

        def set_leaves(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            ranks = self._pair_ranks[
                self._pair_index.get_indexer(
                    slots[indices] << 32 | slots[next_slot[indices]]
                )
            ]
            positions = indices & (width - 1)
            tree_offsets = 2 * (indices - positions)
            leaves = width + positions
            nodes[tree_offsets + leaves] = np.where(
                ranks < 0, _NO_MERGE, ranks * width + positions
            )
            return tree_offsets, leaves

        set_leaves(np.flatnonzero(slots != _EMPTY))
        for level_start in (1 << level for level in reversed(range(levels))):
            children = trees[:, 2 * level_start : 4 * level_start]
            trees[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        active = np.arange(len(trees))
        while len(active := active[trees[active, 1] != _NO_MERGE]):
            ranks, positions = np.divmod(trees[active, 1], width)
            left = active * width + positions
            right = next_slot[left]
            slots[left], slots[right] = results[ranks], _EMPTY
            next_slot[left], prev_slot[next_slot[right]] = next_slot[right], left
            tree_offsets, node = set_leaves(
                np.concatenate([right, left, prev_slot[left[positions > 0]]])
            )
            for _ in range(levels):
                min_values = np.minimum(
                    nodes[tree_offsets + node], nodes[tree_offsets + (node ^ 1)]
                )
                node >>= 1
                nodes[tree_offsets + node] = min_values


def _batch_words_by_size(sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Bucket words by the next power of two above their size, in batches sized to fit the CPU cache."""
    widths = 1 << np.frexp(sizes)[1].astype(np.int64)
    for width in np.unique(widths[sizes > 1]).tolist():
        word_indices = np.flatnonzero(widths == width)
        batch_size = max(_FOREST_SLOTS // width, 1)
        for start in range(0, len(word_indices), batch_size):
            yield width, word_indices[start : start + batch_size]
