"""Word-level suffix automaton over a set of passages (Blumer et al., 1985)."""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np

# Sentinel inserted between passages so that matches cannot cross passage boundaries.
_SEPARATOR = 0


class SuffixAutomaton:
    """Index of every contiguous word sequence in the passages, with the smallest document id that contains it.

    Passages are ``(doc_id, word_hashes)`` pairs and must be sorted by id. The finished automaton is stored
    in flat arrays that take about 60 bytes per word.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[int]]]):
        transitions = [{}]
        links = [-1]
        lengths = [0]
        min_doc_ids = [0]
        last = 0
        for doc_id, words in passages:
            for word in (*words, _SEPARATOR):
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                min_doc_ids.append(doc_id)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if lengths[target] == lengths[state] + 1:
                    links[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                min_doc_ids.append(min_doc_ids[target])
                links[target] = links[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word], state = clone, links[state]

        n_transitions = np.fromiter(map(len, transitions), np.int64)
        words = np.fromiter(chain.from_iterable(transitions), np.uint64)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        order = np.lexsort(
            (words, np.repeat(np.arange(len(transitions)), n_transitions))
        )
        self._first_move = array(
            "i", np.append(0, np.cumsum(n_transitions)).astype(np.int32).tobytes()
        )
        self._words = array("Q", words[order].tobytes())
        self._targets = array("i", targets[order].tobytes())
        self._links = array("i", links)
        self._lengths = array("i", lengths)
        self._holders = array("q", min_doc_ids)

    def matching_statistics(
        self, words: Iterable[int], before_doc_id: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among documents with id < ``before_doc_id``."""
        state = length = 0
        for word in words:
            while True:
                end = self._first_move[state + 1]
                index = bisect_left(self._words, word, self._first_move[state], end)
                if (
                    index < end
                    and self._words[index] == word
                    and self._holders[self._targets[index]] < before_doc_id
                ):
                    state, length = self._targets[index], length + 1
                    break
                if state == 0:
                    break
                state = self._links[state]
                length = self._lengths[state]
            yield length

    def maximal_spans(
        self, words: Iterable[int], before_doc_id: int, min_words: int
    ) -> list[tuple[int, int]]:
        """Return the merged ``[start, end)`` word spans covered by matches of at least ``min_words`` words."""
        match_lengths = enumerate(self.matching_statistics(words, before_doc_id), 1)
        return merge_spans(
            [
                (end - length, end)
                for end, length in match_lengths
                if length >= min_words
            ]
        )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
