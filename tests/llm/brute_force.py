"""Brute-force reference implementations of the exact operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping
from fractions import Fraction
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs(sequence: list, n: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + n]) for start in range(len(sequence) - n + 1)
    ]


def remove_duplicate_ngrams(
    texts: Mapping[int, str | None], n: int
) -> dict[int, list[str]]:
    """Return each document's words, excluding those in an n-gram that also occurs in a document with a lower ID."""
    seen_ngrams, retained_words = set(), {}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        ngrams = [" ".join(ngram) for ngram in runs(tokens, n)]
        duplicate_positions = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for i in range(n)
        }
        retained_words[doc_id] = [
            word for pos, word in enumerate(tokens) if pos not in duplicate_positions
        ]
        seen_ngrams.update(ngrams)
    return retained_words


def similarity_groups(
    texts: Mapping[int, str | None], n: int, threshold: str
) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` per document, using all-pairs Jaccard similarity."""
    tokens_by_doc = {
        doc_id: words((text or "").encode().lower().decode())
        for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: set(runs(tokens, min(n, len(tokens)))) if tokens else set()
        for doc_id, tokens in tokens_by_doc.items()
    }
    components, n_links, ratio = (
        {doc_id: {doc_id} for doc_id in texts},
        Counter(),
        Fraction(threshold),
    )
    for a, b in combinations([doc_id for doc_id in texts if shingles[doc_id]], 2):
        if (
            min(len(shingles[a]), len(shingles[b])) * ratio.denominator
            >= max(len(shingles[a]), len(shingles[b])) * ratio.numerator
        ):
            n_common = len(shingles[a] & shingles[b])
            if (
                Fraction(n_common, len(shingles[a]) + len(shingles[b]) - n_common)
                >= ratio
            ):
                n_links.update((a, b))
                if components[a] is not components[b]:
                    merged = components[a] | components[b]
                    components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), n_links[doc_id])
        for doc_id in texts
    ]


def text_statistics(text: str | None) -> tuple:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)`` for a text."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(runs(tokens, 5))
    repeated_positions = {
        start + i
        for start, ngram in enumerate(runs(tokens, 5))
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]
