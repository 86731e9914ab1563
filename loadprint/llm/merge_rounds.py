"""Vectorised byte-pair encoding (BPE) merges over batches of words in flat NumPy arrays."""

import heapq
from collections.abc import Mapping

import numpy as np

from loadprint.llm.text_batches import lengths_to_offsets

# Each round applies one merge per word, so a word of n symbols costs O(n^2). Words longer than this
# use a heap, which applies the same merges in the same order.
LONGEST_WORD_IN_ROUNDS = 512

_NO_RANK = np.iinfo(np.int32).max
_LOW_32_BITS_MASK = (1 << 32) - 1


class MergeTable:
    """Maps each mergeable symbol pair to its merge rank and merged symbol. Lower ranks merge first."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]) -> None:
        self._merges = merges
        rows = sorted(
            (left << 32 | right, rank, merged)
            for (left, right), (rank, merged) in merges.items()
        )
        sentinel = (np.iinfo(np.int64).max, _NO_RANK, 0)
        self._pairs, self._ranks, self._merged = np.array(
            [*rows, sentinel], np.int64
        ).T.copy()

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each non-empty word until no mergeable pair remains. Return the new symbols and offsets.

        Each round merges the lowest-ranked pair of every word, choosing the leftmost on ties. The arrays
        are then compacted to drop absorbed symbols and finished words.
        """
        symbols, lengths = self._merge_long_words(symbols.astype(np.int64), offsets)
        offsets = lengths_to_offsets(lengths)
        output = np.full(len(symbols), -1)
        source_indices = np.arange(len(symbols))
        # Merge table row for each symbol and its successor. A word's last symbol maps to the sentinel row.
        sentinel_row = len(self._pairs) - 1
        rows = self._rows_of(symbols, np.roll(symbols, -1))
        rows[offsets[1:] - 1] = sentinel_row

        while len(lengths):
            word_starts = lengths_to_offsets(lengths)[:-1]
            best_merges = np.minimum.reduceat(
                self._ranks[rows] << 32 | np.arange(len(symbols)), word_starts
            )
            has_merge = best_merges >> 32 != _NO_RANK
            keep_mask = np.repeat(has_merge, lengths)
            output[source_indices[~keep_mask]] = symbols[~keep_mask]

            merge_pos = best_merges[has_merge] & _LOW_32_BITS_MASK
            pos_in_word = merge_pos - word_starts[has_merge]
            lengths = lengths[has_merge] - 1
            symbols[merge_pos] = self._merged[rows[merge_pos]]
            rows[merge_pos] = sentinel_row
            keep_mask[merge_pos + 1] = False
            symbols = symbols[keep_mask]
            rows = rows[keep_mask]
            source_indices = source_indices[keep_mask]

            merge_pos = lengths_to_offsets(lengths)[:-1] + pos_in_word
            changed_pos = np.concatenate(
                [merge_pos[pos_in_word > 0] - 1, merge_pos[pos_in_word < lengths - 1]]
            )
            rows[changed_pos] = self._rows_of(
                symbols[changed_pos], symbols[changed_pos + 1]
            )
        return output[output >= 0], lengths_to_offsets(output >= 0)[offsets]

    def _rows_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        rows = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[rows] == pairs, rows, len(self._pairs) - 1)

    def _merge_long_words(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.diff(offsets)
        keep_mask = np.ones(len(symbols), bool)
        for word_idx in np.flatnonzero(lengths > LONGEST_WORD_IN_ROUNDS):
            start, end = offsets[word_idx : word_idx + 2]
            merged = self._merge_by_heap(symbols[start:end].tolist())
            lengths[word_idx] = len(merged)
            symbols[start : start + len(merged)] = merged
            keep_mask[start + len(merged) : end] = False
        return symbols[keep_mask], lengths

    def _merge_by_heap(self, word: list[int]) -> list[int]:
        # Doubly linked list, with None marking both ends and any absorbed symbols.
        symbols = [None, *word, None]
        prev_pos = list(range(-1, len(word) + 1))
        next_pos = list(range(1, len(word) + 3))
        heap: list[tuple[int, int, int]] = []

        def lookup_merge(pos: int) -> tuple[int, int] | None:
            return self._merges.get((symbols[pos], symbols[next_pos[pos]]))

        def push_candidates(*positions: int) -> None:
            for pos in positions:
                if candidate := lookup_merge(pos):
                    heapq.heappush(heap, (candidate[0], pos, candidate[1]))

        push_candidates(*range(1, len(word)))
        while heap:
            rank, pos, merged = heapq.heappop(heap)
            if lookup_merge(pos) == (rank, merged):
                right_pos = next_pos[pos]
                symbols[pos], symbols[right_pos] = merged, None
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidates(prev_pos[pos], pos)
        return [symbol for symbol in symbols if symbol is not None]
