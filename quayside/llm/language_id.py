"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a random bipolar vector of 2,048 dimensions. An n-gram vector binds its letters' vectors, each
rotated according to its position. A profile bundles (sums) n-gram vectors, and each document is assigned the
language whose profile has the highest cosine similarity to its own.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tasks import (
    prepare_workers,
    slice_batches,
    iter_tuples,
    with_row_results,
)
from quayside.llm.words import combine_hashes, sanitize_text

DIMENSIONS = 2048
UNDETERMINED = "und"
MAX_LANGUAGES = 8_000

_UINT64S_PER_VECTOR = DIMENSIONS // 64
_LETTER_BITS = 16
_NGRAM_BATCH_SIZE = 128

_PREDICTIONS_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit vector per language, sorted by language name and built from character ``n``-grams."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    n: int

    def identify(self, text: str) -> tuple[str, float]:
        """Return the closest language and its cosine similarity."""
        if not (self.languages and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0
        ngrams, counts = np.unique(encode_char_ngrams(text, self.n), return_counts=True)
        profile = bundle_ngram_vectors(
            ngrams, np.sqrt(counts, dtype=np.float32), self.n
        )
        similarities = self.prototypes @ profile / np.linalg.norm(profile)
        return self.languages[similarities.argmax()], float(
            np.clip(similarities.max(), 0, 1)
        )


def learn_profiles(docs: DataFrame, n: int = 3) -> LanguageProfiles:
    """Learn a profile for each ``lang`` value from all its untruncated texts, using n-grams of 1 to 4 letters.

    Bundling is linear, so Spark counts the n-grams first and each distinct one is bound only once. N-grams are
    weighted by the square root of their count so that the most frequent do not dominate. Rows with a null
    language or no letters are ignored, and duplicate rows are counted each time.
    """
    if not 1 <= n <= 64 // _LETTER_BITS:
        raise ValueError(f"n must be between 1 and {64 // _LETTER_BITS}, not {n}.")
    prepare_workers(docs.sparkSession)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _group_by_language(slice_batches(batches, 2 << 20), "text"):
            ngrams, counts = np.unique(
                np.concatenate([encode_char_ngrams(text, n) for text in texts]),
                return_counts=True,
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": ngrams.view(np.int64),
                    "count": counts,
                }
            )

    def build_partial_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lang, ngrams, counts in _group_by_language(batches, "gram", "count"):
            # Integer weights sum exactly, so the profiles do not depend on partitioning.
            partial_profile = bundle_ngram_vectors(
                np.array(ngrams).view(np.uint64), np.rint(16 * np.sqrt(counts)), n
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, DIMENSIONS),
                    "axis": np.arange(DIMENSIONS),
                    "part": partial_profile,
                }
            )

    labelled_docs = docs.select(
        sanitize_text().alias("text"), F.col("lang").cast("string")
    ).filter("lang IS NOT NULL")
    partial_counts = labelled_docs.mapInArrow(
        count_ngrams, "lang string, gram bigint, count bigint"
    )
    total_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    partial_profiles = total_counts.mapInArrow(
        build_partial_profiles, "lang string, axis bigint, part double"
    )
    axis_sums = partial_profiles.groupBy("lang", "axis").agg(
        F.sum("part").alias("part")
    )
    vector = F.sort_array(F.collect_list(F.struct("axis", "part")))["part"]
    profiles = (
        axis_sums.groupBy("lang")
        .agg(vector.alias("vector"))
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if profiles.num_rows > MAX_LANGUAGES:
        raise ValueError(
            f"The lang column has more than {MAX_LANGUAGES} values; it cannot be naming languages."
        )
    vectors = (
        profiles["vector"].combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS)
    )
    prototypes = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageProfiles(tuple(profiles["lang"].to_pylist()), prototypes, n)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, the language closest to each ``text``, and ``score``, its cosine similarity from 0 to 1.

    A text that is null or has no letters gets ``und`` and 0, as does every text if ``profiles`` has no languages.
    Ties are broken by language name. Texts are not truncated, rows are classified independently, and empty
    input returns no rows. Other columns pass through unchanged, including nulls; existing ``lang_pred`` and
    ``score`` columns are overwritten.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    return with_row_results(
        docs,
        [sanitize_text()],
        _PREDICTIONS_SCHEMA,
        lambda text: broadcast_profiles.value.identify(text),
    )


def encode_char_ngrams(text: str, n: int) -> np.ndarray:
    """Encode a text's character n-grams as integers, lower-casing it and collapsing non-letter runs to one space."""
    codes = _build_letter_codes()[
        np.frombuffer(
            f" {unicodedata.normalize('NFC', text).lower()} ".encode("utf-32-le"), "<u4"
        )
    ]
    codes = codes[np.append(True, (codes[1:] | codes[:-1]) > 0)].astype(np.uint64)
    if len(codes) == 1:
        return codes[:0]
    codes = np.append(codes, np.zeros(max(0, n - len(codes)), np.uint64))
    return sum(
        codes[offset : len(codes) - n + offset + 1] << _LETTER_BITS * offset
        for offset in range(n)
    )


def bundle_ngram_vectors(ngrams: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """Return the weighted sum of the n-gram vectors. Signs are stored as bits, so binding is an XOR."""
    ngram_vectors = np.zeros((len(ngrams), _UINT64S_PER_VECTOR), np.uint64)
    for offset in range(n):
        codes = (ngrams >> _LETTER_BITS * offset).astype(np.uint16)
        ngram_vectors = (
            np.roll(ngram_vectors, 1, axis=1) ^ _build_letter_vectors()[codes]
        )
    negative_weights = np.zeros(DIMENSIONS, weights.dtype)
    for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
        batch = slice(start, start + _NGRAM_BATCH_SIZE)
        negative_weights += weights[batch] @ np.unpackbits(
            ngram_vectors[batch].view(np.uint8), axis=1
        ).astype(weights.dtype)
    return weights.sum() - 2 * negative_weights


def _group_by_language(
    batches: Iterator[pa.RecordBatch], *columns: str
) -> Iterator[tuple]:
    """Group each batch by language, yielding the language and a list of values for each of ``columns``."""
    for batch in batches:
        grouped = (
            pa.table(batch)
            .group_by("lang", use_threads=False)
            .aggregate([(name, "list") for name in columns])
        )
        yield from iter_tuples(
            grouped.select(["lang", *(f"{name}_list" for name in columns)])
        )


@cache
def _build_letter_codes() -> np.ndarray:
    """Build a lookup table from code point to 16-bit code, with 0 for anything but letters and marks."""
    is_letter = np.fromiter(
        (
            unicodedata.category(chr(code))[0] in "LM"
            for code in range(sys.maxunicode + 1)
        ),
        bool,
    )
    return (
        (np.arange(len(is_letter)) % (2**_LETTER_BITS - 1) + 1) * is_letter
    ).astype(np.uint16)


@cache
def _build_letter_vectors() -> np.ndarray:
    """Build the pseudorandom letter vectors. They are derived from a hash, so they are identical across tasks."""
    codes = np.arange(1, 2**_LETTER_BITS + 1, dtype=np.uint64)
    return np.stack(
        [combine_hashes(codes, np.uint64(seed)) for seed in range(_UINT64S_PER_VECTOR)],
        axis=1,
    )
