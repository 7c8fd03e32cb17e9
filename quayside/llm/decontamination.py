"""Detect training documents contaminated with benchmark test items.

The items are indexed with BM25, using word trigrams as terms. Each passage of each document is run as a
query that retrieves all items scoring above their threshold. Each candidate is then verified by measuring
how much of its question and answer overlaps the text around the passage.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.bm25 import THRESHOLD, Bm25Index
from quayside.llm.tasks import temp_column_name, with_row_results
from quayside.llm.words import (
    hash_ngrams,
    evaluate_once,
    sanitize_text,
    hash_words,
    split_words,
)
from quayside.operators.aggregates import total
from quayside.operators.materialize import write_out

TERM_NGRAM_SIZE = 3

# Passages are sliding windows that are two strides long and advance by one stride.
STRIDE_WORDS = 64

# Words are split on non-alphanumeric characters, and each Chinese or Japanese character is a separate word.
_NON_WORD_PATTERN = re.compile(r"[^\w ]+|_")
_IDEOGRAPH_PATTERN = re.compile("[\u3040-\u30ff\u3400-\u9fff]")

_LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "bm25": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
    | {"longest_run": pa.int64(), "start": pa.int64(), "end": pa.int64()}
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a retrieved item as leaked. Meeting any one overlap or verbatim threshold is enough.

    An item's word counts as overlapping if it is part of an n-gram of ``run_words`` words that also occurs in the text.
    """

    min_question_overlap: float = 0.7
    min_item_overlap: float = 0.5
    min_verbatim_words: int = 13
    run_words: int = 4

    # Overlap ratios apply only if this many words, or the whole item, match, since short phrases recur by chance.
    min_words: int = 8


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    words: np.ndarray
    n_question_words: int


def split_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split each benchmark item's ``text`` and return ``(item_id, question, answer)``.

    The answer is the text after the last question mark or ``Answer:``, falling back to the last quarter of the words.
    """
    text = sanitize_text()
    question_prefix = F.regexp_extract(text, r"(?is)\A(.*(?:\?|\banswer:))\s+\S", 1)
    n_prefix_words = F.size(split_words(question_prefix))

    def split_item(words: Column) -> Column:
        split_at = (
            F.when(n_prefix_words > 0, n_prefix_words)
            .otherwise(F.ceil(F.size(words) * 0.75))
            .cast("int")
        )
        question = F.slice(words, 1, split_at)
        answer = F.slice(words, split_at + 1, F.size(words))
        return F.struct(
            F.array_join(question, " ").alias("question"),
            F.array_join(answer, " ").alias("answer"),
        )

    return benchmark.select(
        "item_id", evaluate_once(split_words(text), split_item).alias("parts")
    ).select("item_id", "parts.*")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    max_index_bytes: int = 8 << 20,
) -> DataFrame:
    """Add a ``leaks`` column listing the ``items`` (``item_id``, ``question``, ``answer``) found in each ``text``.

    Each leak contains the item ID, the BM25 score, the question and answer overlap ratios, the longest run
    of overlapping words, and the start and end word offsets. Matching ignores case, punctuation, whitespace
    and Unicode normalisation form. Items shorter than three words are indistinguishable from chance matches
    and are never reported.

    Each index holds at most roughly ``max_index_bytes`` of item text, which bounds the broadcast size. A larger
    benchmark is sharded, at the cost of one pass over the documents per shard.

    Null or empty text has no leaks, and long text is never truncated. A null question or answer is treated as
    empty and has a null overlap. Items are deduplicated. Rows are processed independently, and empty input gives
    empty output. Other columns pass through, including nulls; an existing ``leaks`` column is overwritten.
    """
    text_cols = [sanitize_text(name).alias(name) for name in ("question", "answer")]
    items = items.select(F.col("item_id").cast("bigint"), *text_cols).distinct()
    n_bytes = items.agg(
        total(F.octet_length(F.concat("question", "answer")) + 8)
    ).first()[0]
    n_shards = max(1, math.ceil(n_bytes / max_index_bytes))
    temp_col = temp_column_name()
    for shard in range(n_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_shards)) == shard
        ).collect()
        finder = docs.sparkSession.sparkContext.broadcast(LeakFinder(shard_items, rule))
        schema = pa.schema({temp_col: pa.list_(_LEAK_TYPE)})
        docs = with_row_results(
            docs,
            [sanitize_text()],
            schema,
            lambda text, finder=finder: (finder.value.leaks(text),),
        )
        docs = docs.withColumn(
            "leaks", F.sort_array(F.concat("leaks", temp_col) if shard else temp_col)
        ).drop(temp_col)
        if shard < n_shards - 1:
            docs = write_out(docs)
    return docs


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents that contain a test item and return the other rows unchanged. See :func:`find_leaks`."""
    annotated = find_leaks(docs.select("text", F.struct("*").alias("row")), items, rule)
    return annotated.filter(F.size("leaks") == 0).select("row.*")


def hash_normalized_words(text: str) -> np.ndarray:
    """Return the word hashes of a text after NFKC normalisation, case folding and punctuation removal."""
    normalized = _NON_WORD_PATTERN.sub(
        " ", unicodedata.normalize("NFKC", text).casefold()
    )
    return hash_words(
        (
            normalized
            if normalized.isascii()
            else _IDEOGRAPH_PATTERN.sub(r" \g<0> ", normalized)
        )
        .encode()
        .split()
    )


class LeakFinder:
    """Finds leaks using a BM25 index of ``(item_id, question, answer)`` test items."""

    def __init__(self, items: Iterable[tuple], rule: LeakRule):
        hashed = (
            (item_id, hash_normalized_words(question), hash_normalized_words(answer))
            for item_id, question, answer in items
        )
        combined = (
            _BenchmarkItem(item_id, np.append(question, answer), len(question))
            for item_id, question, answer in hashed
        )
        self._items = [item for item in combined if len(item.words) >= TERM_NGRAM_SIZE]
        self._rule = rule
        terms = [hash_ngrams(item.words, TERM_NGRAM_SIZE) for item in self._items]
        # In the worst case a leak consists of disjoint runs, each of which yields fewer terms than it has words.
        min_terms = (
            min(rule.min_words, rule.min_verbatim_words)
            * (rule.run_words - TERM_NGRAM_SIZE + 1)
            // rule.run_words
        )
        self._index = Bm25Index(terms, max(1, min_terms)) if terms else None

    def leaks(self, text: str) -> list[tuple]:
        """Return the items leaked in a text, keeping the match with the most overlap for each."""
        words = hash_normalized_words(text)
        best_matches = {}
        for item_idx, score, start in self._retrieved(words):
            if match := self._verify(self._items[item_idx], words, start, score):
                best_matches[item_idx] = max(
                    best_matches.get(item_idx, match), match, key=lambda m: m[0]
                )
        return [leak for _, leak in best_matches.values()]

    def _retrieved(self, words: np.ndarray) -> Iterator[tuple[int, float, int]]:
        """Yield ``(item index, BM25 score, passage start)`` for the candidates retrieved by each passage.

        WAND first looks for a pivot, where the upper bounds of the query terms add up to the threshold. Most
        passages have none, so this check is vectorised across all passages.
        """
        if self._index is None or len(words) < TERM_NGRAM_SIZE:
            return
        terms = self._index.terms_of(hash_ngrams(words, TERM_NGRAM_SIZE))
        stride_bounds = np.add.reduceat(
            self._index.upper_bounds[terms], np.arange(0, len(terms), STRIDE_WORDS)
        )
        passage_bounds = (
            stride_bounds[:-1] + stride_bounds[1:]
            if len(stride_bounds) > 1
            else stride_bounds
        )
        for start in (
            np.flatnonzero(passage_bounds >= THRESHOLD) * STRIDE_WORDS
        ).tolist():
            for item_idx, score in self._index.search(
                set(terms[start : start + 2 * STRIDE_WORDS].tolist())
            ):
                yield item_idx, score, start

    def _verify(
        self, item: _BenchmarkItem, words: np.ndarray, start: int, score: float
    ) -> tuple[tuple, tuple] | None:
        """Return ``(ranking key, leak)`` if the item is leaked around the passage at ``start``, otherwise None."""
        rule, n_words = self._rule, len(item.words)
        ngram_size = min(rule.run_words, n_words)
        context_start = max(0, start - 2 * n_words)
        context_ngrams = hash_ngrams(
            words[context_start : start + 2 * STRIDE_WORDS + 2 * n_words], ngram_size
        )
        item_ngrams = hash_ngrams(item.words, ngram_size)
        is_shared = np.isin(item_ngrams, context_ngrams)
        overlap_mask = np.convolve(is_shared, np.ones(ngram_size)) > 0
        max_consecutive = (
            np.diff(np.flatnonzero(np.concatenate([[True], ~is_shared, [True]]))).max()
            - 1
        )
        longest_run = int(max_consecutive and max_consecutive + ngram_size - 1)
        question_mask, answer_mask = np.split(overlap_mask, [item.n_question_words])
        min_words = min(rule.min_words, n_words)
        if not (
            question_mask.sum()
            >= max(min_words, rule.min_question_overlap * len(question_mask))
            or overlap_mask.sum() >= max(min_words, rule.min_item_overlap * n_words)
            or longest_run >= rule.min_verbatim_words
        ):
            return None
        ratios = [
            float(mask.mean()) if len(mask) else None
            for mask in (question_mask, answer_mask)
        ]
        offsets = (
            context_start + np.flatnonzero(np.isin(context_ngrams, item_ngrams))
        ).tolist()
        return (overlap_mask.sum(), score), (
            item.item_id,
            score,
            *ratios,
            longest_run,
            offsets[0],
            offsets[-1] + ngram_size,
        )
