"""End-to-end and per-stage edge-case tests for the corpus pipeline. The toxic term and email address are synthetic."""

import pytest

import corpus_pipeline
from quayside.llm.datasets import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    get_tokenizer_path,
)
from quayside.llm.sentence_pieces import decode_pieces
from quayside.llm.settings import PIECE_MODEL
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import make_edge_case_documents, make_documents, generate_prose

BENCHMARK_ITEM = "Which river runs through the old town of Velmora before it reaches the sea? The Ansel."


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = ({"doc_id": n, "toxic": int(n < 20)} for n in range(1, 200))
    make_df(spark, LABELS_SCHEMA, *labels).write.parquet(f"{tmp_path}/labels.parquet")
    make_df(
        spark, BENCHMARK_SCHEMA, {"item_id": 1, "text": BENCHMARK_ITEM}
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, folder, rng):
    texts = {n: generate_prose(rng, 120) + " zorblat" * (n < 20) for n in range(200)}
    texts |= {
        200: texts[30],
        201: texts[31] + " more",
        202: f"{generate_prose(rng, 50)} {BENCHMARK_ITEM}",
        203: "Ask jo@example.org",
    }
    # The original of this near-duplicate is dropped as toxic, so 204 is the first of its group to reach the Jaccard join.
    texts |= {204: texts[0].removesuffix(" zorblat"), 205: None}
    make_documents(spark, texts, lang="en").write.parquet(f"{folder}/documents.parquet")

    encoded_df = corpus_pipeline.run(spark, folder)
    decoded_texts = dict(
        decode_pieces(encoded_df, get_tokenizer_path(PIECE_MODEL))
        .select("doc_id", "decoded_text")
        .collect()
    )
    assert encoded_df.columns == [*DOCUMENTS_SCHEMA, "piece_ids", "n_pieces"]
    assert (
        len(pseudonymized := decoded_texts.pop(203)) == len(texts[203])
        and pseudonymized != texts[203]
    )
    assert decoded_texts == {n: texts[n] or "" for n in (*range(20, 200), 204, 205)}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_long_texts_column_conflicts_and_empty_input(
    spark, folder, rng, name, stage
):
    result_df = stage(
        spark, make_edge_case_documents(spark, generate_prose(rng, 30_000)), folder
    )
    expected_ids = [1, 3, 4] if name == "jaccard_join" else [1, 1, 2, None, 3, 4]
    assert result_df.columns == [
        *DOCUMENTS_SCHEMA,
        *["piece_ids", "n_pieces"] * (name == "sentencepiece"),
    ]
    assert_same_rows(
        [row[:1] for row in result_df.collect()], [(doc_id,) for doc_id in expected_ids]
    )
    assert stage(spark, make_documents(spark, []), folder).collect() == []
