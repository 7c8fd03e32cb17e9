"""Text sanitization, word splitting and 64-bit hashing of words and n-grams.

Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multipliers from the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_TEXT_BATCH_SIZE = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def text_digest() -> Column:
    """Return the SHA-256 digest of the sanitized ``text`` column, truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(sanitize_text(), 256), 1, 32))


def split_words(text: Column) -> Column:
    """Split a text column into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, however often ``func`` references it, even inside array functions."""
    return F.transform(F.array(expr), lambda value: func(value))[0]


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two uint64 arrays element-wise into order-sensitive hashes."""
    mixed = left * _GOLDEN_RATIO + right
    mixed = (mixed ^ mixed >> 30) * _MIX_MULTIPLIER_1
    mixed = (mixed ^ mixed >> 27) * _MIX_MULTIPLIER_2
    return mixed ^ mixed >> 31


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute one hash per n-gram from word hashes, doubling the width at each step until it reaches ``n``."""
    width = 1
    while width < n:
        step = min(width, n - width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def hash_texts(
    texts: Iterable[bytes], n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word hashes and n-gram hashes of each text.

    Texts are hashed in vectorized batches to avoid a Python object per word. The hash values differ from
    those of :func:`hash_words`.
    """
    for batch in batched(texts, _TEXT_BATCH_SIZE):
        word_starts, word_hashes = _hash_words_in_buffer(b" ".join(batch))
        ngram_hashes = hash_ngrams(word_hashes, n)
        text_ends = np.cumsum([len(text) + 1 for text in batch])
        for start, end in pairwise(
            [0, *np.searchsorted(word_starts, text_ends).tolist()]
        ):
            yield word_hashes[start:end], ngram_hashes[start : max(start, end - n + 1)]


def _hash_words_in_buffer(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and hash of each word. Words of up to 16 bytes are read as two uint64 values."""
    byte_values = np.frombuffer(text, np.uint8)
    is_space = (byte_values == 0x20) | (byte_values >= 0x09) & (byte_values <= 0x0D)
    starts, ends = (
        np.flatnonzero(np.diff(is_space, prepend=True, append=True)).reshape(-1, 2).T
    )
    lengths = ends - starts
    uint64_view = np.ndarray(len(text) + 8, "<u8", text + bytes(16), strides=(1,))
    hashes = lengths.view(np.uint64)
    for offset in (0, 8):
        hashes = combine_hashes(
            hashes,
            uint64_view[starts + offset]
            & _LOW_BYTE_MASKS[np.clip(lengths - offset, 0, 8)],
        )
    long_idx = np.flatnonzero(lengths > 16)
    hashes[long_idx] = hash_words(
        [
            text[span]
            for span in map(slice, starts[long_idx].tolist(), ends[long_idx].tolist())
        ]
    )
    return starts, hashes
