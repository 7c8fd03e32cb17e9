"""SentencePiece BPE merging with seeded dropout (Provilkov, Emelianenko and Voita, 2020).

A priority queue (SentencePiece's "agenda") holds every pair of adjacent symbols that forms a piece. The pair
with the best score, leftmost on ties, is popped and merged unless a keyed hash of its position and piece drops it.

Merges never cross word boundaries, so each word has its own queue. The queues of short words in a batch are
vectorized as the columns of a matrix. Long words would slow that loop down, so each uses a heap instead.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

from quayside.llm.words import combine_hashes

# Word-length bucket boundaries. Each bucket is processed as one matrix.
_WIDTHS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 16, 24, 64)
_PLACE_BITS = 6
_NO_MERGE = np.int32(1 << 30)


class MergeRules:
    """BPE merge table that maps each pair of pieces to its merged piece and priority."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        splits = (
            (piece[:i], piece[i:], piece) for piece in ids for i in range(1, len(piece))
        )
        self.n_ids = len(scores)
        self.by_pair = {
            ids[a] * self.n_ids + ids[b]: ids[piece]
            for a, b, piece in splits
            if a in ids and b in ids
        }
        self.ranks = np.unique(-scores, return_inverse=True)[1]
        merged_ids = np.fromiter(self.by_pair.values(), np.int64)
        self._pairs = pd.Index(np.fromiter(self.by_pair, np.int64))
        # Unknown pairs get index -1, which selects the sentinel values appended here.
        self._pieces = np.append(merged_ids, -1)
        self._priorities = np.append(
            self.ranks[merged_ids] << _PLACE_BITS, _NO_MERGE
        ).astype(np.int32)

    def look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged piece id and merge priority for each pair."""
        indices = self._pairs.get_indexer(left * self.n_ids + right)
        return self._pieces[indices], self._priorities[indices]


class BpeMerger:
    """Applies BPE merges to a symbol array in place. A symbol merged into its predecessor is set to -1.

    ``keys`` holds the hash key for each position, and ``dropout`` is the fraction of merges to skip.
    """

    def __init__(
        self, rules: MergeRules, symbols: np.ndarray, keys: np.ndarray, dropout: float
    ):
        self._rules = rules
        self._symbols = symbols
        self._keys = keys
        self._skip_below = int(dropout * 2**32)
        positions = np.arange(len(symbols) + 1)
        self._next = positions + 1
        self._previous = positions - 1
        self._offers, self._first_priorities = rules.look_up(
            symbols, np.roll(symbols, -1)
        )

    def merge_words(self, starts: np.ndarray) -> None:
        """Apply merges to the words that begin at the offsets in ``starts``."""
        lengths = np.diff(starts, append=len(self._symbols))
        for prev_width, width in pairwise(_WIDTHS):
            in_bucket = (lengths > prev_width) & (lengths <= width)
            self._merge_together(starts[in_bucket], lengths[in_bucket], width)
        for word in np.flatnonzero(lengths > _WIDTHS[-1]):
            self.merge_alone(int(starts[word]), int(lengths[word]))

    def merge_alone(self, start: int, length: int) -> None:
        """Apply merges to a single word using a heap."""
        rules = self._rules
        symbols = self._symbols[start : start + length].tolist()
        next_pos = list(range(1, length + 1))
        prev_pos = list(range(-1, length))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if left >= 0 and right < length:
                piece = rules.by_pair.get(symbols[left] * rules.n_ids + symbols[right])
                if piece is not None:
                    heapq.heappush(
                        heap,
                        (
                            rules.ranks.item(piece),
                            left,
                            right,
                            symbols[left],
                            symbols[right],
                            piece,
                        ),
                    )

        for offset in range(length - 1):
            push_candidate(offset, offset + 1)
        while heap:
            _, left, right, *pair, piece = heapq.heappop(heap)
            if (
                pair == [symbols[left], symbols[right]]
                and self._allowed([start + left], np.array([piece]))[0]
            ):
                symbols[left], symbols[right] = piece, -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        self._symbols[start : start + length] = symbols

    def _merge_together(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Apply merges to many words at once, using one matrix column as each word's queue.

        Each entry is a priority with the offset in its low bits, so a column's minimum is the word's next merge.
        """
        symbols = self._symbols
        offsets = np.arange(width, dtype=np.int32)[:, None]
        entries = self._first_priorities.take(starts + offsets, mode="clip") | offsets
        queues = np.where(offsets < lengths - 1, entries, _NO_MERGE)
        ends = starts + lengths
        while len(words := np.flatnonzero((best := queues.min(axis=0)) < _NO_MERGE)):
            offset = best[words] & (1 << _PLACE_BITS) - 1
            queues[offset, words] = _NO_MERGE
            left = starts[words] + offset
            allowed = self._allowed(left, self._offers[left])
            words, left = words[allowed], left[allowed]
            start, right = starts[words], self._next[left]
            prev_pos = self._previous[left]
            next_pos = self._next[right]
            symbols[left], symbols[right] = self._offers[left], -1
            self._next[left], self._previous[next_pos] = next_pos, left
            queues[right - start, words] = _NO_MERGE
            for first, second, in_bounds in (
                (prev_pos, left, prev_pos >= start),
                (left, next_pos, next_pos < ends[words]),
            ):
                in_bounds = np.flatnonzero(in_bounds)
                first, offset = first[in_bounds], first[in_bounds] - start[in_bounds]
                self._offers[first], priority = self._rules.look_up(
                    symbols[first], symbols[second[in_bounds]]
                )
                queues[offset, words[in_bounds]] = priority | offset

    def _allowed(
        self, positions: np.ndarray | list[int], pieces: np.ndarray
    ) -> np.ndarray:
        return (
            combine_hashes(self._keys[positions], pieces.view(np.uint64)) >> 32
            >= self._skip_below
        )
