"""Test text statistics against a brute-force reference and robust estimators against known distributions."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.datasets import read_table
from quayside.llm.quality import evaluate_quality, compute_text_statistics
from quayside.llm.robust_covariance import chi2_quantile, fit_mcd
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    generate_prose,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_text_statistics_match_brute_force(spark, rng):
    fragments = ["a ", "a ", "b ", "\n", "\r\n", "#|<", "😀"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(200)
    ]
    boundary_texts = [
        f"a b c d e {generate_prose(rng, n_words)} a b c d e" for n_words in (39, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *boundary_texts,
        "a " * 5,
        "a " * 6,
        "x\n \nx\n \nx ",
        f"{generate_prose(rng, 50_000)}\n" * 2,
    ]
    stats_df = compute_text_statistics(make_documents(spark, texts))
    expected = [
        (doc_id, *brute_force.text_statistics(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(stats_df.select("doc_id", *METRIC_COLUMNS), expected)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(stats_df))


def test_chi2_quantile_matches_reference_values():
    quantiles = [
        chi2_quantile(0.975, 1),
        chi2_quantile(0.5, 4),
        chi2_quantile(0.999, 7),
    ]
    assert quantiles == pytest.approx([5.024, 3.357, 24.322], abs=1e-3)


def test_fit_mcd_is_robust_to_25_percent_outliers_per_group(cluster):
    np_rng = np.random.default_rng(3)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0], [0, 0, 4]])
    means = {"near": np.zeros(3), "far": np.array([50, -20, 5])}
    outliers = np_rng.normal([4, -4, 0], 0.3, (1000, 3))
    rows = [
        (group, point.tolist())
        for group, mean in means.items()
        for point in mean
        + [*np_rng.multivariate_normal([0] * 3, covariance, 3000), *outliers]
    ]
    points_df = cluster.createDataFrame(rows, "group string, point array<double>")
    for estimate in fit_mcd(points_df, [0.01] * 3, 0.6).collect():
        assert estimate.mean == pytest.approx(means[estimate.group], abs=0.15)
        assert np.linalg.inv(np.reshape(estimate.precision, (3, 3))) == pytest.approx(
            covariance, rel=0.15, abs=0.1
        )


def test_quality_is_evaluated_per_source_with_fallback_to_broader_group(spark, rng):
    def generate_uppercase_text() -> str:
        return generate_prose(rng, 100).upper().replace(" ", "!! ")

    def generate_normal_texts(n_texts: int) -> list[str]:
        return [generate_prose(rng, rng.randint(50, 300)) for _ in range(n_texts)]

    news_df = make_documents(
        spark,
        [generate_uppercase_text() for _ in range(30)] + generate_normal_texts(200),
        lang="en",
        source="news",
    )
    uppercase_df = make_documents(
        spark, [generate_uppercase_text() for _ in range(60)], lang="en"
    )
    rare_source_df = make_documents(
        spark, [generate_uppercase_text(), *generate_normal_texts(2)], source="rare"
    )
    quality_df = evaluate_quality(news_df.union(uppercase_df).union(rare_source_df))
    counts_df = quality_df.groupBy("source", F.col("n_capitals") > 100, "kept").count()
    expected = [
        ("news", True, False, 30),
        ("news", False, True, 200),
        (None, True, True, 60),
    ]
    assert_same_rows(
        counts_df, [*expected, ("rare", True, False, 1), ("rare", False, True, 2)]
    )


def test_quality_filter_agrees_with_corpus_labels(spark, corpus_dir):
    quality_df = queries.quality_verdicts(spark, corpus_dir)
    labelled_df = quality_df.where("NOT base_failed").join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] >= 0.98 and keep_rate_by_label[0] <= 0.05
    assert quality_df.where("base_failed AND kept").isEmpty()


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark, rng):
    docs_df = make_edge_case_documents(spark, generate_prose(rng, 20))
    for min_group_rows, distance in ((50, None), (1, 0.0)):
        quality_df = evaluate_quality(docs_df, min_group_rows=min_group_rows).select(
            "doc_id", "kept", "distance"
        )
        assert_same_rows(
            quality_df,
            [
                *((doc_id, True, distance) for doc_id in (1, 1, 2, None)),
                (3, False, None),
                (4, False, None),
            ],
        )
    assert evaluate_quality(make_documents(spark, [])).collect() == []
