"""Fuzzy matching of words against a lexicon by Levenshtein distance."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

MAX_REMEMBERED_STATES = 50_000


@dataclass(eq=False, slots=True)
class _TrieNode:
    """A prefix of one or more terms. ``budget`` is the maximum edit distance allowed by any of them."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    term: str | None = None
    budget: int = 0


@dataclass(slots=True)
class _AutomatonState:
    """The trie nodes reachable from the input read so far, each with its minimum edit distance."""

    edits: dict[_TrieNode, int]
    match: tuple[int, str] | None
    moves: dict[str, _AutomatonState] = field(default_factory=dict)


class LexiconTrie:
    """A trie of terms, intersected with the Levenshtein automaton of each query word.

    A state of the intersection consists of a position in the word, a trie node and an edit count. The states at
    a position depend only on the preceding letters, so they are cached and shared between words; a lookup then
    costs one transition per letter. The first letter is never edited: misspellings rarely change it, while
    many unrelated words differ from a term only in that letter.
    """

    def __init__(self, allowed_edits: Mapping[str, int]):
        self._allowed_edits = allowed_edits
        self._root = _TrieNode()
        for term, max_edits in allowed_edits.items():
            node = self._root
            for letter in term:
                node = node.children.setdefault(letter, _TrieNode())
                node.budget = max(node.budget, max_edits)
            node.term = term
        self._forget()

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Return ``(edits, term)`` for the closest term within its edit limit, or None. Ties break alphabetically."""
        state = self._start
        for letter in word:
            state = state.moves.get(letter) or self._move(state, letter)
            if not state.edits:
                return None
        return state.match

    def _forget(self) -> None:
        self._start, self._states = _AutomatonState({self._root: 0}, None), {}

    def _move(self, state: _AutomatonState, letter: str) -> _AutomatonState:
        stack = []
        for node, edits in state.edits.items():
            if letter in node.children:
                stack.append((node.children[letter], edits))
            if node is not self._root:
                # Insertion or substitution.
                stack += [
                    (target, edits + 1) for target in (node, *node.children.values())
                ]
        min_edits: dict[_TrieNode, int] = {}
        while stack:
            node, edits = stack.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                # Deletion of the term's next letter.
                stack += [(child, edits + 1) for child in node.children.values()]
        candidates = [
            (edits, node.term) for node, edits in min_edits.items() if node.term
        ]
        match = min(
            (
                candidate
                for candidate in candidates
                if candidate[0] <= self._allowed_edits[candidate[1]]
            ),
            default=None,
        )
        if len(self._states) >= MAX_REMEMBERED_STATES:
            self._forget()
        state.moves[letter] = self._states.setdefault(
            frozenset(min_edits.items()), _AutomatonState(min_edits, match)
        )
        return state.moves[letter]
