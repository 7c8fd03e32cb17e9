"""Predefined queries that run each operator with its production settings on a full table in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import settings
from quayside.llm.datasets import (
    fold_id,
    read_table,
    ensure_min_partitions,
    get_tokenizer_path,
)
from quayside.llm.decontamination import find_leaks, split_benchmark_items
from quayside.llm.html_extraction import extract_articles
from quayside.llm.jaccard_join import find_similarity_groups
from quayside.llm.language_id import identify_languages, learn_profiles
from quayside.llm.pii import pseudonymize_pii
from quayside.llm.quality import evaluate_quality
from quayside.llm.sentence_pieces import decode_pieces, encode_pieces
from quayside.llm.substring_dedup import remove_repeated_spans
from quayside.llm.token_counts import count_tokens
from quayside.llm.toxicity import learn_lexicon, score_toxicity
from quayside.llm.words import sanitize_text, split_words

CONTEXT_TOKENS = 512


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 512-token context window."""
    with_counts = count_tokens(
        _read_documents(spark, folder),
        get_tokenizer_path(settings.BYTE_LEVEL_TOKENIZER),
    )
    n_bytes = F.octet_length(sanitize_text()).cast("bigint").alias("n_bytes")
    return with_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained with one fifth of the labels held out."""
    docs = _read_documents(spark, folder)
    held_out = settings.label_is_held_out()
    scored = score_toxicity(
        docs, learn_lexicon(docs, read_table(spark, folder, "labels").filter(~held_out))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, along with the path where it was found."""
    articles = extract_articles(
        ensure_min_partitions(read_table(spark, folder, "pages"))
    )
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids with BPE dropout, and check that they decode to the original text."""
    model_path = get_tokenizer_path(settings.PIECE_MODEL)
    decoded = decode_pieces(
        encode_pieces(_read_documents(spark, folder), model_path), model_path
    )
    round_trip = (F.col("decoded_text") == sanitize_text()).alias("round_trip")
    return decoded.select("doc_id", "piece_ids", "n_pieces", round_trip)


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document, and return word counts and a hash of what remains."""
    deduplicated = remove_repeated_spans(_read_documents(spark, folder), min_words=50)
    kept_sha256 = F.sha2(F.array_join(split_words(F.col("kept_text")), " "), 256).alias(
        "kept_sha256"
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's component and link count, linking at Jaccard similarity >= 0.9 on 3-word shingles."""
    groups = find_similarity_groups(
        read_table(spark, folder, "documents"), n=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def pii_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in each document with surrogates."""
    pseudonymized = pseudonymize_pii(
        _read_documents(spark, folder), settings.surrogate_key(spark)
    )
    return pseudonymized.select(
        "doc_id", "text", F.size("surrogates").cast("bigint").alias("n_replaced")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents contaminated with benchmark test items, and report the item ids and maximum overlaps."""
    with_leaks = find_leaks(
        _read_documents(spark, folder),
        split_benchmark_items(read_table(spark, folder, "benchmark")),
    )
    overlap_columns = ("question_overlap", "answer_overlap")
    return with_leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.col("leaks.item_id").alias("item_ids"),
        *(
            F.coalesce(F.array_max(f"leaks.{name}"), F.lit(0.0)).alias(name)
            for name in overlap_columns
        ),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(_read_documents(spark, folder)).select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles trained with one third of the documents held out."""
    docs = _read_documents(spark, folder)
    held_out = fold_id(3) == 1
    predictions = identify_languages(docs, learn_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, folder, "documents"))
