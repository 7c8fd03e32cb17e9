"""Test SentencePiece encoding against the reference library, and round trips with BPE dropout."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from quayside.llm import merge_dropout, queries
from quayside.llm.datasets import read_table, get_tokenizer_path
from quayside.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from quayside.llm.settings import PIECE_MODEL
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_edge_case_documents,
    make_documents,
    generate_prose,
)

MODEL_PATH = get_tokenizer_path(PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(REFERENCE_TOKENIZER.serialized_model_proto())


def encode(model: PieceModel, texts: list[str], dropout: float) -> list[list[int]]:
    return model.encode(
        texts, np.arange(len(texts), dtype=np.uint64) << 40, dropout
    ).to_pylist()


def collect_piece_ids(encoded_df) -> dict[int, list[int]]:
    return dict(encoded_df.select("doc_id", "piece_ids").collect())


def test_encoding_without_dropout_matches_reference(spark, supplied_dir, rng):
    corpus_texts = [
        row.text for row in read_table(spark, supplied_dir, "documents").collect()
    ]
    texts = [
        *corpus_texts,
        *EDGE_CASE_TEXTS,
        " " * 200 + "x",
        "ab" * 20_000,
        generate_prose(rng, 200_000),
    ]
    encoded_df = encode_pieces(make_documents(spark, texts), MODEL_PATH, dropout=0)
    assert collect_piece_ids(encoded_df) == {
        doc_id: REFERENCE_TOKENIZER.encode(text or "")
        for doc_id, text in enumerate(texts)
    }


@given(
    st.lists(st.text() | st.text(" ▁\nthean"), min_size=1, max_size=4),
    st.sampled_from([0, 0.3, 1]),
)
@settings(database=None, deadline=None, max_examples=200)
def test_any_segmentation_round_trips_with_model_and_reference_decoders(
    model, texts, dropout
):
    encoded = model.encode(texts, np.arange(len(texts), dtype=np.uint64), dropout)
    assert (
        model.decode(encoded)
        == [REFERENCE_TOKENIZER.decode(ids) for ids in encoded.to_pylist()]
        == texts
    )


def test_batched_merge_matches_per_word_heap_merge(model, rng, monkeypatch):
    texts = [
        generate_prose(rng, 300),
        "internationalization   of  the    banana bandanas " * 20,
    ]
    batched_ids = encode(model, texts, 0.3)
    monkeypatch.setattr(merge_dropout, "_WIDTHS", (1,))
    assert encode(model, texts, 0.3) == batched_ids


def test_dropout_skips_expected_fraction_of_merges(model):
    (piece_ids,) = encode(model, [" ".join("a" * 10_000)], 0.25)
    assert len(piece_ids) == pytest.approx(12_500, abs=200)
    assert [len(ids) for ids in encode(model, ["the"], 1)] == [4]


def test_encoding_is_deterministic_per_seed_and_varies_across_seeds(spark, rng):
    docs_df = make_documents(spark, [generate_prose(rng, 100)] * 5)
    seed_1_df, seed_2_df = (
        encode_pieces(docs_df, MODEL_PATH, seed=seed) for seed in (1, 2)
    )
    repartitioned_df = encode_pieces(docs_df.repartition(4), MODEL_PATH, seed=1)
    assert collect_piece_ids(seed_1_df) == collect_piece_ids(repartitioned_df)
    assert seed_1_df.union(seed_2_df).select("piece_ids").distinct().count() == 10


def test_all_corpus_documents_round_trip(spark, corpus_dir):
    assert_same_rows(
        queries.piece_encodings(spark, corpus_dir).groupBy("round_trip").count(),
        [(True, 1000)],
    )


def test_decode_handles_null_special_and_invalid_ids(spark):
    ids = [
        None,
        [],
        [
            REFERENCE_TOKENIZER.bos_id(),
            *REFERENCE_TOKENIZER.encode("Hi"),
            REFERENCE_TOKENIZER.eos_id(),
        ],
        [None, -1, 10**6, 0, 3 + 0xFF],
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame([(row,) for row in ids], "piece_ids array<int>"),
        MODEL_PATH,
    )
    assert [row.decoded_text for row in decoded_df.collect()] == [
        None,
        "",
        "Hi",
        "\ufffd" * 5,
    ]


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark, rng):
    text = generate_prose(rng, 50)
    decoded_df = decode_pieces(
        encode_pieces(make_edge_case_documents(spark, text), MODEL_PATH), MODEL_PATH
    )
    distinct_df = (
        decoded_df.select("doc_id", "decoded_text", "piece_ids")
        .distinct()
        .drop("piece_ids")
    )
    assert_same_rows(
        distinct_df, [(1, text), (2, text), (None, text), (3, ""), (4, "")]
    )
    assert_columns_preserved(decoded_df, "piece_ids", "n_pieces", "decoded_text")
    assert (
        decode_pieces(
            encode_pieces(make_documents(spark, []), MODEL_PATH), MODEL_PATH
        ).collect()
        == []
    )
