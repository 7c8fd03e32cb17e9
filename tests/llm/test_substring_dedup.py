"""Test substring deduplication against a brute-force reference."""

import pytest

from quayside.llm import substring_dedup
from quayside.llm.substring_dedup import remove_repeated_spans
from quayside.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_edge_case_documents,
    make_documents,
    generate_prose,
)


def assert_dedup_matches_brute_force(docs_df, texts, min_words, **options) -> None:
    deduped_rows = remove_repeated_spans(docs_df, min_words, **options).collect()
    expected = brute_force.remove_duplicate_ngrams(texts, min_words)
    assert {
        row.doc_id: brute_force.words(row.kept_text) for row in deduped_rows
    } == expected
    assert all(
        row.n_words - row.n_removed == len(expected[row.doc_id]) for row in deduped_rows
    )


def test_matching_statistics_returns_longest_matches_in_earlier_documents(rng):
    passages = [
        (doc_id // 2, bytes(rng.choices([1, 2, 3], k=30))) for doc_id in range(8)
    ]
    automaton = SuffixAutomaton(passages)
    for cutoff_id in range(5):
        words, earlier_passages = bytes(rng.choices([1, 1, 2, 2, 3, 4], k=200)), [
            p for doc_id, p in passages if doc_id < cutoff_id
        ]
        substrings = {b""} | {
            passage[start:end]
            for passage in earlier_passages
            for start in range(30)
            for end in range(31)
        }
        expected_lengths = [
            max(n for n in range(end + 1) if words[end - n : end] in substrings)
            for end in range(1, 201)
        ]
        assert list(automaton.matching_statistics(words, cutoff_id)) == expected_lengths


@pytest.mark.parametrize(
    "max_broadcast_words", [0, 10**6], ids=["built in place", "broadcast"]
)
def test_removed_spans_match_brute_force(
    cluster, rng, monkeypatch, max_broadcast_words
):
    monkeypatch.setattr(substring_dedup, "_VISITS_PER_TASK", 10)
    random_texts = [
        " ".join(rng.choices("aAbc", k=rng.randrange(700))) for _ in range(25)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *random_texts[:3],
        *["x y " * 400] * 3,
        "x\ty\n" * 4,
        "x\xa0y " * 9,
    ]
    texts = dict(zip(rng.sample(range(-50, 50), len(texts)), texts, strict=True))
    options = {"shard_words": 3000, "max_broadcast_words": max_broadcast_words}
    assert_dedup_matches_brute_force(
        make_documents(cluster, texts).repartition(5), texts, 8, **options
    )


def test_min_words_threshold_applies_at_any_offset_in_long_text(spark, rng):
    source_words = generate_prose(rng, 60_000).split()
    excerpts = [
        " ".join(["start", *source_words[offset : offset + n], "end"])
        for offset, n in ((230, 50), (1000, 49), (59_900, 100))
    ]
    texts = dict(
        enumerate([" ".join(source_words), *excerpts, " ".join(source_words[1:])])
    )
    assert_dedup_matches_brute_force(make_documents(spark, texts), texts, 50)


def test_preserves_whitespace_outside_removed_spans(spark):
    row = (
        remove_repeated_spans(
            make_documents(spark, ["a b c", " é\n\na  b c\td\n a b c"]), 3
        )
        .filter("doc_id = 1")
        .first()
    )
    assert (row.kept_text, row.removed_spans) == (" é\n\nd\n ", [(1, 4), (5, 8)])


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark, "a b c")
    deduped_df = remove_repeated_spans(
        docs_df.union(docs_df.filter("doc_id = 2").replace("a b c", "x y z a b c")), 3
    )
    expected = [
        (1, "a b c"),
        (1, "a b c"),
        (2, ""),
        (2, "x y z "),
        (None, "a b c"),
        (3, ""),
        (4, ""),
    ]
    assert_same_rows(deduped_df.select("doc_id", "kept_text"), expected)
    assert_columns_preserved(
        deduped_df, "kept_text", "removed_spans", "n_words", "n_removed"
    )
    assert remove_repeated_spans(make_documents(spark, [])).collect() == []
