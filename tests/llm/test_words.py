"""Test batched word and n-gram hashing against splitting each text individually."""

import pytest

from quayside.llm.words import hash_texts
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose


@pytest.mark.parametrize("n", [1, 3, 50])
def test_ngram_hashes_are_consistent_and_collision_free(rng, n):
    similar_words = [
        f"{'a' * prefix_len}{char}{'a' * suffix_len}"
        for prefix_len in range(20)
        for char in "ab\x00é"
        for suffix_len in range(20)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(similar_words),
        "x" * 100_000,
        *(generate_prose(rng, rng.randrange(60), "ab") for _ in range(150)),
    ] * 2
    pairs = set()
    for text, (word_hashes, ngram_hashes) in zip(
        texts, hash_texts([(text or "").encode() for text in texts], n), strict=True
    ):
        assert len(word_hashes) == len(brute_force.words(text))
        pairs.update(
            zip(
                brute_force.runs(brute_force.words(text), n),
                ngram_hashes.tolist(),
                strict=True,
            )
        )
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({ngram_hash for _, ngram_hash in pairs})
    )


@pytest.mark.parametrize("texts", [[], [b""], [b" ", b"\n"]])
def test_blank_texts_have_no_hashes(texts):
    assert [
        (len(word_hashes), len(ngram_hashes))
        for word_hashes, ngram_hashes in hash_texts(texts, 3)
    ] == [(0, 0)] * len(texts)
