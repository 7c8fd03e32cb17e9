"""Tests for retrieving and verifying leaked benchmark items. The items defined here are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest

from quayside.llm import bm25, queries
from quayside.llm.datasets import BENCHMARK_SCHEMA, read_table
from quayside.llm.decontamination import (
    LeakFinder,
    LeakRule,
    drop_contaminated,
    find_leaks,
    split_benchmark_items,
)
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_edge_case_documents,
    make_documents,
    generate_prose,
)

QUESTION = "Which river runs through the old town of Velmora before it reaches the sea?"
ANSWER = "The Ansel, which rises in the hills."


def items(spark, *texts):
    return split_benchmark_items(
        make_df(
            spark,
            BENCHMARK_SCHEMA,
            *({"item_id": n, "text": text} for n, text in enumerate(texts)),
        )
    )


def test_block_max_wand_matches_exhaustive_scoring(rng, monkeypatch):
    monkeypatch.setattr(bm25, "BLOCK_POSTINGS", 4)
    term_freqs = [
        Counter(int(rng.paretovariate(0.7)) % 60 for _ in range(rng.randint(1, 40)))
        for _ in range(300)
    ]
    index = bm25.Bm25Index(
        [np.array(list(tf.elements()), np.uint64) for tf in term_freqs], 5
    )
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    mean_length = np.mean([tf.total() for tf in term_freqs])

    def bm25_weight(term: int, tf: Counter) -> float:
        idf = math.log(
            1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / mean_length))
        )

    thresholds = [
        sum(sorted(bm25_weight(term, tf) for term in tf)[:5]) for tf in term_freqs
    ]
    for query in (rng.sample(range(70), rng.randint(1, 12)) for _ in range(60)):
        scores = {
            i: sum(bm25_weight(term, tf) for term in query)
            for i, tf in enumerate(term_freqs)
        }
        expected = {
            i: score for i, score in scores.items() if score >= thresholds[i] - 1e-9
        }
        assert dict(
            index.search(index.terms_of(np.array(query, np.uint64)))
        ) == pytest.approx(expected)


def test_splits_item_at_question_mark_or_before_last_quarter(spark):
    split_df = items(
        spark,
        "Why? How? So.",
        "2 + 2\nAnswer: 4",
        "a b c d e f g h",
        "Only this?",
        None,
    ).drop("item_id")
    delimited_rows = [("Why? How?", "So."), ("2 + 2 Answer:", "4")]
    assert_same_rows(
        split_df,
        [*delimited_rows, ("a b c d e f", "g h"), ("Only this?", ""), ("", "")],
    )


def test_verifies_question_and_answer_separately(spark, rng):
    fragmented_question = " and ".join(
        " ".join(QUESTION.split()[start : start + 3]) for start in range(12)
    )
    item = f"{QUESTION} {ANSWER}"
    leaked_texts = [
        item.upper().replace(" ", " |\n"),
        QUESTION,
        item.replace("old", "new"),
    ]
    clean_texts = [fragmented_question, ANSWER, "the old town of Velmora"]
    texts = [
        f"{generate_prose(rng, 90)} {text} {generate_prose(rng, 90)}"
        for text in leaked_texts + clean_texts
    ]
    result_df = find_leaks(
        make_documents(spark, texts + EDGE_CASE_TEXTS),
        items(spark, f"{QUESTION} {ANSWER}", "a", None),
    )
    leaks_df = result_df.selectExpr("doc_id", "inline(leaks)").drop(
        "item_id", "bm25", "longest_run"
    )
    assert_same_rows(
        leaks_df,
        [(0, 1.0, 1.0, 90, 111), (1, 1.0, 0.0, 90, 104), (2, 13 / 14, 1.0, 90, 111)],
    )


def test_finds_leak_regardless_of_offset_and_text_or_item_length(rng):
    long_item = generate_prose(rng, 500)
    filler = generate_prose(rng, 200_000).split()
    finder = LeakFinder(
        [(1, QUESTION, ""), (2, long_item, "yes"), (3, "哪条河流经维尔莫拉老城", "")],
        LeakRule(),
    )
    for offset in (*range(140), len(filler)):
        assert [
            leak[0] for leak in finder.leaks(" ".join([*filler[:offset], QUESTION]))
        ] == [1]
    excerpts = [" ".join(long_item.split()[100 : 100 + n]) for n in (12, 13)]
    assert [
        len(finder.leaks(text)) for text in (*excerpts, "请问哪条河流经维尔莫拉老城呢")
    ] == [0, 1, 1]


def test_sharded_benchmark_index_finds_all_leaks(spark, rng):
    texts = [generate_prose(rng, 20) for _ in range(8)]
    result_df = find_leaks(
        make_documents(spark, [" ".join(texts), "clean"]),
        items(spark, *texts),
        max_index_bytes=400,
    )
    assert dict(result_df.select("doc_id", "leaks.item_id").collect()) == {
        0: list(range(8)),
        1: [],
    }


def test_finds_contaminated_documents_in_sample_corpus(spark, corpus_dir):
    docs, benchmark = (
        read_table(spark, corpus_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = {
        doc.doc_id: [
            item_id for item_id, item in benchmark if item.upper() in doc.text.upper()
        ]
        for doc in docs
    }
    assert (
        dict(
            queries.benchmark_leaks(spark, corpus_dir)
            .select("doc_id", "item_ids")
            .collect()
        )
        == expected
    )


def test_handles_nulls_duplicates_column_conflicts_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark, QUESTION)
    duplicate_items_df = items(spark, QUESTION).union(items(spark, QUESTION))
    result_df = find_leaks(docs_df, duplicate_items_df)
    assert_same_rows(
        result_df.selectExpr("doc_id", "size(leaks)"),
        [(1, 1), (1, 1), (2, 1), (None, 1), (3, 0), (4, 0)],
    )
    assert_columns_preserved(result_df, "leaks")
    assert_same_rows(
        drop_contaminated(docs_df, duplicate_items_df), docs_df.filter("doc_id > 2")
    )
    assert_same_rows(drop_contaminated(docs_df, items(spark)), docs_df)
    assert find_leaks(make_documents(spark, []), duplicate_items_df).collect() == []
