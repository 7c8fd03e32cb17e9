"""A BM25 inverted index that uses block-max WAND (Ding and Suel, 2011) to retrieve all items above a threshold."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from operator import attrgetter

import numpy as np
import pandas as pd

K1, B = 1.2, 0.75
BLOCK_POSTINGS = 32

# Scores are normalized by each item's threshold. The tolerance keeps rounding from dropping an item exactly at it.
THRESHOLD = 1 - 1e-6

_END = np.iinfo(np.int64).max


class Bm25Index:
    """An inverted index over items, each represented as an array of term hashes.

    An item's threshold is the sum of its ``min_terms`` lowest term weights, or of all its weights if it has
    fewer terms. A query sharing that many terms with the item always retrieves it, and fewer suffice if they
    are rare. Postings store BM25 weights divided by that threshold, so a single cutoff of 1 applies to all items.
    """

    def __init__(self, items: Sequence[np.ndarray], min_terms: int):
        term_counts = [
            np.unique(item_terms, return_counts=True) for item_terms in items
        ]
        n_distinct = [len(item_terms) for item_terms, _ in term_counts]
        item_ids = np.repeat(np.arange(len(items)), n_distinct)
        hashes, term_freqs = (
            np.concatenate(arrays) for arrays in zip(*term_counts, strict=True)
        )
        vocabulary, term_ids, doc_freqs = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        lengths = np.array([len(item) for item in items])
        idf = np.log1p((len(items) - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (1 - B + B * lengths / lengths.mean())
        weights = (
            idf[term_ids] * term_freqs * (K1 + 1) / (term_freqs + length_norm[item_ids])
        )
        weights_by_item = np.split(weights, np.cumsum(n_distinct)[:-1])
        self.thresholds = np.array(
            [
                np.sort(item_weights)[:min_terms].sum()
                for item_weights in weights_by_item
            ]
        )

        term_order = np.argsort(term_ids, kind="stable")
        self._vocabulary = pd.Index(vocabulary)
        self._starts = np.append(0, np.cumsum(doc_freqs))
        self._items, self._weights = (
            item_ids[term_order],
            (weights / self.thresholds[item_ids])[term_order],
        )
        # Out-of-vocabulary terms have ID -1, which indexes the zero upper bound appended here.
        self.upper_bounds = np.append(
            np.maximum.reduceat(self._weights, self._starts[:-1]), 0
        )
        posting_offsets = np.arange(len(term_ids)) - np.repeat(
            self._starts[:-1], doc_freqs
        )
        self._block_bounds = np.maximum.reduceat(
            self._weights, np.flatnonzero(posting_offsets % BLOCK_POSTINGS == 0)
        )
        self._first_blocks = np.append(0, np.cumsum(-(-doc_freqs // BLOCK_POSTINGS)))

    def terms_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map term hashes to term IDs, returning -1 for out-of-vocabulary terms."""
        return self._vocabulary.get_indexer(hashes)

    def search(self, term_ids: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield the ID and BM25 score of each item that meets its threshold for the given distinct query terms."""
        cursors = [self._cursor(term) for term in term_ids if term >= 0]
        while True:
            cursors.sort(key=attrgetter("item"))
            cumulative_bounds = zip(
                cursors,
                accumulate(cursor.upper_bound for cursor in cursors),
                strict=True,
            )
            pivot = next(
                (
                    cursor.item
                    for cursor, bound in cumulative_bounds
                    if bound >= THRESHOLD
                ),
                _END,
            )
            if pivot == _END:
                return
            active_cursors = [cursor for cursor in cursors if cursor.item <= pivot]
            block_bounds, block_ends = zip(
                *(cursor.block_at(pivot) for cursor in active_cursors), strict=True
            )
            if sum(block_bounds) < THRESHOLD:
                # No item can qualify until one of these blocks ends or the next cursor's item is reached.
                next_item = min(
                    *block_ends,
                    (
                        cursors[len(active_cursors)].item
                        if len(active_cursors) < len(cursors)
                        else _END
                    ),
                )
            elif active_cursors[0].item < pivot:
                next_item = pivot
            else:
                if (
                    score := sum(cursor.weight() for cursor in active_cursors)
                ) >= THRESHOLD:
                    yield pivot, score * self.thresholds.item(pivot)
                next_item = pivot + 1
            for cursor in active_cursors:
                cursor.advance(next_item)

    def _cursor(self, term: int) -> _PostingsCursor:
        postings = slice(*self._starts[term : term + 2])
        blocks = slice(*self._first_blocks[term : term + 2])
        arrays = (
            self._items[postings],
            self._weights[postings],
            self._block_bounds[blocks],
        )
        return _PostingsCursor(*map(memoryview, arrays), self.upper_bounds.item(term))


class _PostingsCursor:
    """A cursor over one term's postings list."""

    def __init__(
        self,
        items: memoryview,
        weights: memoryview,
        block_bounds: memoryview,
        upper_bound: float,
    ):
        self._items = items
        self._weights = weights
        self._block_bounds = block_bounds
        self._place = 0
        self.item = items[0]
        self.upper_bound = upper_bound

    def weight(self) -> float:
        return self._weights[self._place]

    def advance(self, item: int) -> None:
        self._place = bisect_left(self._items, item, self._place)
        self.item = self._items[self._place] if self._place < len(self._items) else _END

    def block_at(self, item: int) -> tuple[float, int]:
        """Return the maximum weight of the block that would contain ``item``, and the first item ID after that block."""
        position = bisect_left(self._items, item, self._place)
        if position == len(self._items):
            return 0.0, _END
        block = position // BLOCK_POSTINGS
        return (
            self._block_bounds[block],
            self._items[min((block + 1) * BLOCK_POSTINGS, len(self._items)) - 1] + 1,
        )
