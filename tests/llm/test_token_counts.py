"""Test token counts against the Hugging Face tokenizers library."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import queries, token_counts
from quayside.llm.datasets import read_table, get_tokenizer_path
from quayside.llm.settings import BYTE_LEVEL_TOKENIZER
from quayside.llm.token_counts import TokenCounter, count_tokens, find_whole_tokens
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_edge_case_documents,
    make_documents,
    generate_prose,
)

TOKENIZER_PATH = get_tokenizer_path(BYTE_LEVEL_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def library_count(text: str | None) -> int:
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(REFERENCE_TOKENIZER.to_str())


def test_corpus_token_counts_match_reference(spark, supplied_dir):
    rows = (
        read_table(spark, supplied_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (doc_id, len(text.encode()), library_count(text), library_count(text) > 512)
        for doc_id, text in rows
    ]
    assert_same_rows(queries.token_counts(spark, supplied_dir), expected)


def test_counts_edge_case_and_long_texts_without_truncation(spark, rng):
    special_token_texts = [
        "<|endoftext|>",
        "a <|endoftext|><|endoftext|> b",
        "<|endoftext",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *special_token_texts,
        "a\u088fb \ua7ce's",
        "x" * 50_000,
        generate_prose(rng, 200_000),
    ]
    counts_df = count_tokens(make_documents(spark, texts), TOKENIZER_PATH).select(
        "doc_id", "n_tokens"
    )
    assert_same_rows(counts_df, enumerate(map(library_count, texts)))


@given(st.text() | st.text(" \n'sat1é!"))
@settings(database=None, deadline=None, max_examples=300)
def test_count_matches_reference_for_arbitrary_text(counter, text):
    assert counter.count(text) == library_count(text)


def test_vocab_entry_unreachable_by_merges_is_not_counted_as_one_token():
    tokenizer_config = json.loads(REFERENCE_TOKENIZER.to_str()) | {"added_tokens": []}
    tokenizer_config["model"]["vocab"] = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer_config["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    assert find_whole_tokens(Tokenizer.from_str(json.dumps(tokenizer_config))) == {
        "a",
        "b",
        "c",
        "ab",
        "bc",
    }
    assert TokenCounter(json.dumps(tokenizer_config)).count("abc") == 2


def test_pre_token_cache_eviction_does_not_change_counts(counter, rng, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_REMEMBERED_PRE_TOKENS", 20)
    text = generate_prose(rng, 100) * 2
    assert counter.count(text) == library_count(text)


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    counts_df = count_tokens(
        make_edge_case_documents(spark, "Hello world"), TOKENIZER_PATH
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(1, 2), (1, 2), (2, 2), (None, 2), (3, 0), (4, 0)],
    )
    assert_columns_preserved(counts_df, "n_tokens")
    assert count_tokens(make_documents(spark, []), TOKENIZER_PATH).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_documents(spark, []), get_tokenizer_path("word_bpe_49k.json"))
