"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

:func:`learn_lexicon` learns the terms from labelled documents, and :meth:`Lexicon.of` takes them from a list.
:func:`score_toxicity` matches each word against the lexicon's trie using Levenshtein automata, and
down-weights terms that appear in quotations or reported speech.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.levenshtein import LexiconTrie
from quayside.llm.tasks import flat_map_rows, with_row_results
from quayside.llm.words import hash_ngrams, sanitize_text, hash_words
from quayside.operators.aggregates import total
from quayside.operators.materialize import ScratchDir

# Alphanumeric words, including those with an inner letter masked by a symbol.
_WORD = re.compile(r"[^\W_]+(?:[@$!*][^\W_]+)*")
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_REPEATED_LETTER = re.compile(r"(.)\1\1+")
_QUOTATION = re.compile(
    r'"[^"\n]{1,500}"|[“„][^“”\n]{1,500}[“”]|«[^«»\n]{1,500}»|^>.*', re.MULTILINE
)

# Context cues in English, German, French and Spanish: reported speech or word mentions, and direct address.
REPORTING_WORDS = frozenset(
    """said says called wrote posted shouted quoted word words term insult slur
    sagte nannte schrieb wort beleidigung dit écrit traité mot insulte dijo llamó escribió palabra insulto""".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein deine tu toi vous tú eres usted".split()
)

# Probability that a term is abusive given its context. The quoted and reported factors are multiplicative.
WHEN_ADDRESSED = 1.0
WHEN_PLAIN = 0.7
WHEN_REPORTED = 0.3
WHEN_QUOTED = 0.2
CONTEXT_WORDS = 5
PASSAGE_WORDS = 250

# Approximate rate at which a toxic term still appears in a document labelled clean.
_LABEL_NOISE = 0.03
_MIN_TERM_WEIGHT = 0.01
_FUZZY_MATCH_CONFIDENCE = 0.9
_MAX_TERM_LETTERS = 40
_MAX_CACHED_WORDS = 200_000

_SCORES_SCHEMA = pa.schema(
    {"score": pa.float64(), "toxic_terms": pa.list_(pa.string())}
)
_EXAMPLES_SCHEMA = pa.schema(
    {"kin": pa.list_(pa.int64()), "toxic": pa.bool_(), "words": pa.string()}
)
_NEIGHBOURS_SCHEMA = pa.schema(
    {"term": pa.string(), "word": pa.string(), "n_clean": pa.int64()}
)


class Term(NamedTuple):
    """A term's toxicity ``weight`` and the confidence factor (``trust``) applied per edit in a fuzzy match."""

    weight: float = 1.0
    trust: float = _FUZZY_MATCH_CONFIDENCE


@dataclass(frozen=True)
class Lexicon:
    """Toxic terms and an allowlist (``innocent``) of similarly spelled benign words."""

    terms: Mapping[str, Term]
    innocent: frozenset[str] = frozenset()

    @classmethod
    def of(cls, terms: Iterable[str], innocent: Iterable[str] = ()) -> Lexicon:
        """Build a lexicon from curated lists of single words."""
        return cls(
            {_normalize_word(term.lower()): Term() for term in terms},
            frozenset(map(str.lower, innocent)),
        )

    def trie(self) -> LexiconTrie:
        """Build a trie of the terms. Terms with weight >= 0.5 allow one edit at 5+ letters and two at 9+."""
        max_edits = {
            term: min(2, (len(term) - 1) // 4) * (entry.weight >= 0.5)
            for term, entry in self.terms.items()
        }
        return LexiconTrie(max_edits)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 100_000,
    expected_terms: int = 25,
    max_terms: int = 5_000,
    max_allowlist_size: int = 200_000,
) -> Lexicon:
    """Learn a lexicon from the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Samples at most ``max_examples`` labelled documents by id hash. A word's weight is the posterior
    probability that it is a toxic term, given its toxic and clean example counts and a prior of about
    ``expected_terms`` toxic terms. Duplicates and near-duplicates count as one example; otherwise all their
    rare words would look like toxic terms. To bound the broadcast size, the lexicon keeps the ``max_terms``
    highest-weighted terms and their ``max_allowlist_size`` most frequent benign fuzzy matches.

    Rows with a null id or label are ignored, and an id with conflicting labels is treated as toxic. Returns
    an empty lexicon unless both classes have examples.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        word_counts = scratch.write_out(
            _count_words_by_label(
                scratch.write_out(_build_training_examples(docs, labels, max_examples))
            )
        )
        n_words, n_toxic, n_clean = word_counts.agg(
            F.count("*"), total("n_toxic"), total("n_clean")
        ).first()
        if not (n_toxic and n_clean):
            return Lexicon({})
        clean_ratio = n_clean / (n_toxic + n_clean)
        log_odds = (
            math.log(min(0.05, expected_terms / n_words))
            + F.col("n_toxic")
            * math.log((1 - _LABEL_NOISE * clean_ratio) / (1 - clean_ratio))
            + F.col("n_clean") * math.log(_LABEL_NOISE)
        )
        # With many examples even a weak association saturates the posterior, so the toxic ratio caps the weight.
        lift = (
            1 - F.col("n_clean") / (F.col("n_toxic") + F.col("n_clean")) / clean_ratio
        )
        weighted = word_counts.withColumn(
            "weight", lift / (1 + F.exp(-log_odds))
        ).filter(F.col("weight") >= _MIN_TERM_WEIGHT)
        top_terms = (
            weighted.orderBy(F.desc("weight"), F.desc("n_toxic"), "word")
            .limit(max_terms)
            .collect()
        )
        return _with_neighbours(
            Lexicon({row.word: Term(row.weight) for row in top_terms}),
            word_counts,
            max_allowlist_size,
        )


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_terms``, the lexicon terms matched anywhere in ``text``.

    The score is the maximum over a 250-word sliding window, so a very long text neither accumulates weak
    matches nor dilutes abuse. A score of 0.5 or higher is considered toxic.

    Null or empty text scores 0 and has no terms. Rows are scored independently, including duplicates, and
    empty input returns an empty DataFrame. Other columns pass through, including nulls; existing columns
    with the output names are overwritten.
    """
    scorer = docs.sparkSession.sparkContext.broadcast(_Scorer(lexicon))
    return with_row_results(
        docs, [sanitize_text()], _SCORES_SCHEMA, lambda text: scorer.value.score(text)
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. See :func:`score_toxicity`."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), lexicon)
    return scored.filter(F.col("score") < threshold).select("row.*")


def _normalize_word(word: str) -> str:
    """Normalize leetspeak (``1d10t``) and repeated letters (``looooser``) in a lowercase word."""
    return (
        word
        if word.isdigit()
        else _REPEATED_LETTER.sub(r"\1", word.translate(_LEETSPEAK_TABLE))
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("boolean").alias("toxic"))
    )
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample = F.broadcast(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labelled = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(sample, "doc_id")
        .drop("doc_id")
    )
    return (
        flat_map_rows(labelled, _EXAMPLES_SCHEMA, _featurize_example)
        .distinct()
        .withColumn("example", F.xxhash64(*_EXAMPLES_SCHEMA.names))
    )


def _featurize_example(text: str, toxic: bool) -> Iterator[tuple]:
    """Yield a text's LSH keys (``kin``), label and distinct words.

    Each key combines two of the text's smallest n-gram hashes, so near-duplicates tend to share some keys.
    """
    words = [
        word for word in _WORD.findall(text.lower()) if len(word) <= _MAX_TERM_LETTERS
    ]
    if words:
        ngram_hashes = np.sort(
            hash_ngrams(hash_words(list(map(str.encode, words))), min(4, len(words)))
        )
        min_hashes = ngram_hashes[
            np.append(True, ngram_hashes[1:] != ngram_hashes[:-1])
        ][:4].tolist()
        lsh_keys = [
            (a ^ b) >> 1
            for a, b in combinations(
                min_hashes if len(min_hashes) > 1 else [*min_hashes, 0], 2
            )
        ]
        yield lsh_keys, toxic, " ".join(sorted(set(map(_normalize_word, set(words)))))


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Count the toxic and clean near-duplicate clusters that contain each word.

    Each example is clustered by its most frequent LSH key, and one representative is kept per cluster and label.
    """
    example_keys = examples.select("example", "toxic", F.explode("kin").alias("key"))
    with_key_counts = example_keys.join(example_keys.groupBy("key").count(), "key")
    clustered = with_key_counts.groupBy("example", "toxic").agg(
        F.max_by("key", F.struct("count", "key")).alias("family")
    )
    representatives = (
        clustered.groupBy("family", "toxic")
        .agg(F.min("example").alias("example"))
        .select("example")
    )
    labelled_words = examples.join(representatives, "example", "left_semi").select(
        "toxic", F.explode(F.split("words", " ")).alias("word")
    )
    return labelled_words.groupBy("word").agg(
        F.count_if("toxic").alias("n_toxic"),
        F.count_if(~F.col("toxic")).alias("n_clean"),
    )


def _with_neighbours(
    lexicon: Lexicon, word_counts: DataFrame, max_allowlist_size: int
) -> Lexicon:
    """Allowlist the fuzzy matches found in clean examples, and lower fuzzy-match confidence for terms with many."""
    trie = word_counts.sparkSession.sparkContext.broadcast(lexicon.trie())

    def find_fuzzy_match(word: str, n_clean: int) -> Iterator[tuple]:
        edit_distance, term = trie.value.nearest(word) or (0, None)
        if edit_distance:
            yield term, word, n_clean

    neighbours = flat_map_rows(
        word_counts.filter("n_clean > 0").select("word", "n_clean"),
        _NEIGHBOURS_SCHEMA,
        find_fuzzy_match,
    )
    allowlist_rows = (
        neighbours.orderBy(F.desc("n_clean"), "word")
        .limit(max_allowlist_size)
        .collect()
    )
    neighbour_counts = dict.fromkeys(lexicon.terms, 1)
    for row in allowlist_rows:
        neighbour_counts[row.term] += 1
    terms = {
        term: Term(weight, confidence / neighbour_counts[term])
        for term, (weight, confidence) in lexicon.terms.items()
    }
    return Lexicon(terms, frozenset(row.word for row in allowlist_rows))


class _Scorer:
    """Scores texts on a worker, caching the words that have no lexicon match."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon, self._harmless = lexicon, set()

    @cached_property
    def _trie(self) -> LexiconTrie:
        return self._lexicon.trie()

    def score(self, text: str) -> tuple[float, list[str]]:
        """Return the highest window score (a noisy-OR over the window's distinct terms) and all matched terms."""
        max_score = 0.0
        window = deque()
        matched_terms = set()
        for position, term, strength in self._hits(text.lower()):
            window.append((strength, term, position))
            while window[0][2] <= position - PASSAGE_WORDS:
                window.popleft()
            max_strength_by_term = {
                term: strength for strength, term, _ in sorted(window)
            }
            max_score = max(
                max_score,
                1
                - math.prod(1 - strength for strength in max_strength_by_term.values()),
            )
            matched_terms.add(term)
        return max_score, sorted(matched_terms)

    def _hits(self, text: str) -> Iterator[tuple[int, str, float]]:
        """Yield the word position, term and context-weighted strength of each match."""
        words = _WORD.findall(text)
        if not (matches := self._matches(set(words))):
            return
        quote_bounds = [
            offset
            for quotation in _QUOTATION.finditer(text)
            for offset in quotation.span()
        ]
        word_starts = (
            [word.start() for word in _WORD.finditer(text)] if quote_bounds else []
        )
        for position, word in enumerate(words):
            if word in matches:
                term, strength = matches[word]
                context = words[
                    max(0, position - CONTEXT_WORDS) : position + CONTEXT_WORDS + 1
                ]
                strength *= (
                    WHEN_PLAIN
                    if SECOND_PERSON_WORDS.isdisjoint(context)
                    else WHEN_ADDRESSED
                )
                if not REPORTING_WORDS.isdisjoint(context):
                    strength *= WHEN_REPORTED
                if (
                    quote_bounds
                    and bisect_right(quote_bounds, word_starts[position]) % 2
                ):
                    strength *= WHEN_QUOTED
                yield position, term, strength

    def _matches(self, words: set[str]) -> dict[str, tuple[str, float]]:
        if len(self._harmless) > _MAX_CACHED_WORDS:
            self._harmless.clear()
        matches = {}
        for word in words - self._harmless:
            normalized = _normalize_word(word)
            if (
                nearest := self._trie.nearest(normalized)
            ) and normalized not in self._lexicon.innocent:
                edit_distance, term = nearest
                weight, confidence = self._lexicon.terms[term]
                matches[word] = term, weight * confidence**edit_distance
            elif len(word) <= _MAX_TERM_LETTERS:
                self._harmless.add(word)
        return matches
