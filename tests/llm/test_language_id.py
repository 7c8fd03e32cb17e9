"""Tests for language identification with hyperdimensional n-gram profiles."""

import numpy as np
import pytest

from quayside.llm import queries
from quayside.llm.language_id import (
    DIMENSIONS,
    bundle_ngram_vectors,
    identify_languages,
    learn_profiles,
    encode_char_ngrams,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_edge_case_documents,
    make_documents,
)

SAMPLES = {
    "en": "the weather is fine and the children are playing in the garden with their friends",
    "de": "das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten",
    "ru": "погода хорошая и дети играют в саду со своими друзьями",
    "zh": "天气很好，孩子们在花园里和朋友们一起玩",
}


@pytest.fixture(scope="module")
def samples(spark):
    return spark.createDataFrame(SAMPLES.items(), "lang string, text string")


def encode_text(text: str) -> np.ndarray:
    return bundle_ngram_vectors(encode_char_ngrams(text, 3)[1:2], np.ones(1), 3)


def test_distinct_ngrams_encode_to_near_orthogonal_bipolar_vectors():
    assert (
        set(encode_text("abc")) == {-1, 1}
        and (encode_text("abc") == encode_text("ABC!")).all()
    )
    assert all(
        abs(encode_text("abc") @ encode_text(other)) < DIMENSIONS / 10
        for other in ("acb", "cba", "abd")
    )


@pytest.mark.parametrize("n", [2, 4])
def test_identifies_unseen_texts_across_scripts_and_lengths(spark, samples, n):
    long_text = "garden " + "die Kinder " * 100_000
    texts = [
        "They are in there",
        "DIE KINDER SIND SCHÖN",
        "хорошие друзья",
        "孩子们很好",
        long_text,
    ]
    predictions = (
        identify_languages(make_documents(spark, texts), learn_profiles(samples, n))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [*SAMPLES, "de"]
    assert all(0 < row.score <= 1 for row in predictions)


def test_profiles_are_independent_of_partitioning_and_break_ties_by_name(
    spark, samples
):
    assert (
        learn_profiles(samples).prototypes
        == learn_profiles(samples.repartition(4)).prototypes
    ).all()
    tied_df = make_documents(spark, ["same"], lang="b").union(
        make_documents(spark, ["same"], lang="a")
    )
    assert learn_profiles(tied_df).identify("same") == ("a", pytest.approx(1))


def test_only_texts_without_letters_are_undetermined(samples):
    profiles = learn_profiles(samples, 4)
    assert {profiles.identify(text) for text in ("", " 12 ½ !?", "😀", "\u0301")} == {
        ("und", 0)
    }
    assert all(
        profiles.identify(text)[0] in SAMPLES for text in ("x", "1 ª", "\U00013000")
    )


def test_held_out_accuracy_meets_threshold(spark, corpus_dir):
    predictions_df = queries.language_predictions(spark, corpus_dir).filter("held_out")
    labeled_df = predictions_df.join(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), "doc_id"
    )
    assert labeled_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98


def test_handles_nulls_duplicates_column_conflicts_and_empty_input(spark, samples):
    docs_df = make_edge_case_documents(spark, "the garden")
    predictions_df = identify_languages(docs_df, learn_profiles(samples))
    expected = [(1, "en"), (1, "en"), (2, "en"), (None, "en"), (3, "und"), (4, "und")]
    assert_same_rows(predictions_df.select("doc_id", "lang_pred"), expected)
    assert_columns_preserved(predictions_df, "lang_pred", "score")
    assert_same_rows(
        identify_languages(docs_df, learn_profiles(docs_df)).select(
            "lang_pred", "score"
        ),
        [("und", 0)] * 6,
    )
    assert (
        identify_languages(
            make_documents(spark, []), learn_profiles(make_documents(spark, []))
        ).collect()
        == []
    )
