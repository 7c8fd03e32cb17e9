"""Quality filtering that rejects documents that are statistical outliers for their language and source.

Two fixed rules are applied first. Documents that pass are represented by a feature vector of transformed text
statistics. A robust mean and covariance are estimated per language and source, and outliers are rejected by
Mahalanobis distance. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.robust_covariance import (
    chi2_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from quayside.llm.words import WORD_PATTERN, evaluate_once, sanitize_text, split_words
from quayside.operators.joins import lookup
from quayside.operators.materialize import ScratchDir, write_out

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "[#*$%&|<>]"

# Maps each feature expression to its resolution, the smallest meaningful difference. The transforms are
# variance-stabilizing; proportions use the arcsine square root.
FEATURES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.04,
    "asin(sqrt(n_non_letters / word_chars))": 0.06,
    "asin(sqrt(n_repeat_words / n_words))": 0.1,
    "asin(sqrt(n_dup_lines / n_lines))": 0.12,
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and counts computed over each document's full ``text``.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts lines that contain a word and duplicate
    an earlier line. ``n_repeat_words`` counts words covered by 5-grams that occur more than once. ``base_failed``
    is true if the text has fewer than 10 words or more than 20% of them are in repeated 5-grams.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN[:-1]))
    sanitized = docs.select("doc_id", "lang", "source", sanitize_text().alias("text"))
    stats = sanitized.withColumns({"words": split_words(text), "lines": lines}).select(
        "doc_id",
        "lang",
        "source",
        *(
            count.cast("bigint").alias(name)
            for name, count in {
                "n_words": F.size("words"),
                "word_chars": F.length(F.array_join("words", "")),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
                "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
                "n_repeat_words": evaluate_once(F.col("words"), _count_repeated_words),
                "n_lines": F.size("lines"),
                "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
                "n_non_letters": F.regexp_count(
                    text, F.lit(r"[^\p{L}\x20\p{M}\x09-\x0D]")
                ),
            }.items()
        ),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return stats.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def evaluate_quality(
    docs: DataFrame,
    *,
    support: float = 0.6,
    tail: float = 1e-4,
    min_group_rows: int = 50,
) -> DataFrame:
    """Return the :func:`compute_text_statistics` columns plus a Mahalanobis ``distance`` and a ``kept`` flag.

    Estimates are fitted on the most concentrated ``support`` fraction of each language and source, so the rest
    may be arbitrary outliers. A document is rejected if its distance exceeds the cutoff whose tail probability
    is ``tail`` for normally distributed vectors. A source with fewer than ``min_group_rows`` documents in a
    language falls back to the language-level estimate, and a language below that size falls back to the
    corpus-level estimate. If the corpus is also below it, only the fixed rules apply and distances are null.

    Null text is treated as empty and fails the fixed rules; rows that fail them are not kept and have a null
    distance. Texts are never truncated. A null language or source forms its own group. Each input row produces
    one output row and counts once, regardless of duplicates or its id, and rows with equal distances get the
    same result. Empty input produces empty output. No other columns are read.
    """
    if not (0.5 <= support < 1 and 0 < tail < 1):
        raise ValueError(
            f"support must be in [0.5, 1) and tail in (0, 1), not {support} and {tail}."
        )
    stats = write_out(compute_text_statistics(docs))
    feature_vector = F.when(~F.col("base_failed"), F.array(*map(F.expr, FEATURES)))
    group_keys = F.array(*map(_group_key, (["lang", "source"], ["lang"], [])))
    features = stats.withColumns(
        {"point": feature_vector, "levels": group_keys, "own_group": group_keys[0]}
    )
    with ScratchDir(docs.sparkSession) as scratch:
        exploded_levels = F.posexplode("levels").alias("level", "group")
        members = features.filter("NOT base_failed").select(
            "own_group", "point", exploded_levels
        )
        reference_groups = scratch.write_out(
            _select_reference_groups(members, min_group_rows)
        )
        reference_members = lookup(
            members, reference_groups.select("group").distinct(), ["group"], "left_semi"
        )
        estimates = fit_mcd(
            scratch.write_out(reference_members.select("group", "point")),
            list(FEATURES.values()),
            support,
        )
        with_estimates = lookup(
            features, lookup(reference_groups, estimates, ["group"]), ["own_group"]
        )
    # Round away floating-point noise in the sums, which depends on task completion order.
    distance = F.round(F.sqrt(squared_mahalanobis_distance(len(FEATURES))), 6)
    is_inlier = F.coalesce(
        F.col("distance") ** 2 <= chi2_quantile(1 - tail, len(FEATURES)), F.lit(True)
    )
    scored = with_estimates.select(*stats.columns, distance.alias("distance"))
    return scored.withColumn("kept", ~F.col("base_failed") & is_inlier)


def _group_key(columns: Sequence[str]) -> Column:
    return F.to_json(
        F.array(*(F.col(name).cast("string") for name in columns)).cast("array<string>")
    )


def _select_reference_groups(members: DataFrame, min_group_rows: int) -> DataFrame:
    """For each language and source, select the most specific enclosing ``group`` that has enough documents."""
    counts = members.groupBy("own_group", "level", "group").count()
    large_groups = (
        counts.groupBy("group")
        .agg(F.sum("count").alias("n_rows"))
        .filter(F.col("n_rows") >= min_group_rows)
    )
    candidates = lookup(counts, large_groups, ["group"], "left_semi")
    return candidates.groupBy("own_group").agg(
        F.min_by("group", "level").alias("group")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated windows. A hash check rules out most texts; the rest sort their windows."""
    n_windows = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(1), n_windows)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def build_window(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start, REPEAT_WINDOW), " ").alias("words"),
            start.alias("start"),
        )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["words"].isin(
                F.get(sorted_windows, index - 1)["words"],
                F.get(sorted_windows, index + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        increments = F.transform(
            repeated_starts,
            lambda start, i: F.least(
                F.lit(REPEAT_WINDOW), start - F.get(repeated_starts, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    exact_count = evaluate_once(
        evaluate_once(
            F.sort_array(F.transform(starts, build_window)), find_repeated_starts
        ),
        count_covered_words,
    )
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_windows, 0)
        .otherwise(exact_count)
    )
