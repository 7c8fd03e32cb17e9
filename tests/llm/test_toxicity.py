"""Test toxic term matching, scoring and lexicon learning. The insults are made-up test data."""

import pytest

from quayside.llm import queries
from quayside.llm.datasets import LABELS_SCHEMA
from quayside.llm.levenshtein import LexiconTrie
from quayside.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, score_toxicity
from tests.helpers import assert_same_rows, make_df
from tests.llm.brute_force import edit_distance
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_edge_case_documents,
    make_documents,
    generate_prose,
)

LEXICON = Lexicon.of(["idiot", "nincompoop", "oaf"], innocent=["idiom"])


def collect_toxicity_scores(spark, texts, lexicon=LEXICON) -> list[float]:
    return [
        row.score
        for row in score_toxicity(make_documents(spark, texts), lexicon)
        .orderBy("doc_id")
        .collect()
    ]


def test_levenshtein_automaton_matches_brute_force(rng, monkeypatch):
    def generate_word() -> str:
        return "".join(rng.choices("abc", k=rng.randint(1, 7)))

    monkeypatch.setattr("quayside.llm.levenshtein.MAX_REMEMBERED_STATES", 100)
    max_edits = {generate_word(): rng.randrange(3) for _ in range(25)}
    trie = LexiconTrie(max_edits)
    for query in (generate_word() for _ in range(2000)):
        candidates = [
            (edit_distance(query[1:], term[1:]), term)
            for term in max_edits
            if term[0] == query[0]
        ]
        assert trie.nearest(query) == min(
            (pair for pair in candidates if pair[0] <= max_edits[pair[1]]), default=None
        )


def test_flags_misspelled_and_obfuscated_terms_but_not_similar_benign_words(spark):
    toxic_texts = [
        "IDIOT!!",
        "what an idiiot",
        "idot",
        "1d10t",
        "id*ot",
        "idiooooot",
        "nincompup",
        "you oaf$$$",
    ]
    benign_texts = ["an idiom", "an oak", "idiosyncrasy", *EDGE_CASE_TEXTS]
    scores = collect_toxicity_scores(spark, toxic_texts + benign_texts)
    assert min(scores[: len(toxic_texts)]) >= 0.5 and set(
        scores[len(toxic_texts) :]
    ) == {0.0}


def test_quoted_or_reported_terms_score_below_threshold(spark):
    mentions = [
        'The sign read "idiot" in red.',
        "> you idiot\nPlease be kind.",
        "Someone called the mayor an idiot.",
    ]
    targeted_score, plain_score, after_quote_score, *mention_scores = (
        collect_toxicity_scores(
            spark, ["You idiot.", "An idiot.", '"Hi." Idiot.', *mentions]
        )
    )
    assert (
        targeted_score
        > plain_score
        == after_quote_score
        >= 0.5
        > max(mention_scores)
        > 0
    )


def test_long_text_does_not_dilute_strong_match_or_accumulate_weak_matches(spark):
    filler = "all is well here " * 100
    strong_score, weak_score = collect_toxicity_scores(
        spark,
        [
            filler * 500 + "you idiot",
            f'{filler} "idiot" {filler} "oaf" {filler} "nincompoop" ' * 50,
        ],
    )
    assert strong_score == 1 and weak_score < 0.2


def test_learns_toxic_terms_but_not_rare_words_from_near_duplicates(spark, rng):
    texts = [
        generate_prose(rng, 30, "abcd")
        + (" zorblat" if n % 10 == 0 else " zorblot" * (n % 7 == 0))
        for n in range(300)
    ]
    texts += [f"{generate_prose(rng, 1)} {texts[0]} bystander" for _ in range(40)]
    labels = [
        {"doc_id": n, "toxic": int("zorblat" in text)} for n, text in enumerate(texts)
    ]
    lexicon = learn_lexicon(
        make_documents(spark, texts),
        make_df(spark, LABELS_SCHEMA, *labels, {"doc_id": 1}, {"toxic": 1}),
    )
    toxic_score, similar_word_score, rare_word_score = collect_toxicity_scores(
        spark, ["zorblat", "zorblot", "bystander"], lexicon
    )
    assert toxic_score >= 0.5 > rare_word_score and similar_word_score == 0


def test_classifies_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labelled_df = queries.toxicity_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    flag_rate_by_label = dict(
        labelled_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert flag_rate_by_label[1] >= 0.9 and flag_rate_by_label[0] <= 0.03


@pytest.mark.parametrize(
    "labels", [[], [{"doc_id": 1, "toxic": 1}], [{"doc_id": 3, "toxic": 0}]]
)
def test_learned_lexicon_is_empty_without_both_classes(spark, labels):
    assert learn_lexicon(
        make_edge_case_documents(spark, "you oaf"),
        make_df(spark, LABELS_SCHEMA, *labels),
    ) == Lexicon({})


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark, "you oaf")
    scored_df = score_toxicity(docs_df, LEXICON)
    non_toxic_df = drop_toxic(docs_df, LEXICON)
    assert_same_rows(
        scored_df.select("doc_id", "score"),
        [(1, 1), (1, 1), (2, 1), (None, 1), (3, 0), (4, 0)],
    )
    assert_columns_preserved(scored_df, "score", "toxic_terms")
    assert_same_rows(non_toxic_df, docs_df.filter("doc_id > 2"))
    assert score_toxicity(make_documents(spark, []), Lexicon({})).collect() == []
