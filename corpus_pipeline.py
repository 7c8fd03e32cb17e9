"""Preprocess raw documents into token ids for training.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage reads the previous stage's output back from Parquet. Every stage except the last returns exactly the
``documents`` columns. Null and empty texts pass every filter and encode to zero tokens, long texts are never
truncated, nulls in other columns are preserved, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import settings
from quayside.llm.datasets import (
    DOCUMENTS_SCHEMA,
    read_table,
    ensure_min_partitions,
    get_tokenizer_path,
)
from quayside.llm.decontamination import drop_contaminated, split_benchmark_items
from quayside.llm.jaccard_join import drop_near_duplicates
from quayside.llm.pii import pseudonymize_pii
from quayside.llm.sentence_pieces import encode_pieces
from quayside.llm.toxicity import drop_toxic, learn_lexicon
from quayside.operators.materialize import ScratchDir, write_out
from quayside.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn a toxicity lexicon from the labelled documents and drop every row scored as toxic, including duplicates."""
    docs = _prepare_documents(docs)
    labels = read_table(spark, sf_dir, "labels")
    return drop_toxic(
        docs, learn_lexicon(docs, labels.filter(~settings.label_is_held_out()))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs.select(*DOCUMENTS_SCHEMA), n=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark test item, including duplicates."""
    return drop_contaminated(
        _prepare_documents(docs),
        split_benchmark_items(read_table(spark, sf_dir, "benchmark")),
    )


def replace_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for modified texts. No rows are dropped."""
    pseudonymized = pseudonymize_pii(
        _prepare_documents(docs), settings.surrogate_key(spark)
    )
    n_chars = F.when(F.size("surrogates") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return pseudonymized.withColumn("n_chars", n_chars).select(*DOCUMENTS_SCHEMA)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text with BPE dropout, adding ``piece_ids`` and ``n_pieces``. No rows are dropped."""
    return encode_pieces(
        _prepare_documents(docs), get_tokenizer_path(settings.PIECE_MODEL)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", replace_pii),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels`` and ``benchmark``."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchDir(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.write_out(stage(spark, docs, sf_dir))
        return write_out(final_stage(spark, docs, sf_dir))


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return ensure_min_partitions(docs.select(*DOCUMENTS_SCHEMA))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, scrub and encode a corpus."
    )
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.output
    )
