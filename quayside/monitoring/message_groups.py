"""Group free-text failure messages by log template.

Templates are extracted in two steps. First, regular expressions strip stack traces and mask quoted
values, qualified names and numbers. Then, among messages with the same signature, token positions
with many distinct values are replaced by a wildcard. Both steps feed aggregations, so no pairwise
comparison of messages is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.monitoring.failures import (
    ERROR_PATTERNS,
    summary_rollup_aggregates,
    summarize_messages,
    with_error_codes,
)
from quayside.operators.joins import lookup
from quayside.operators.materialize import checkpoint_rows

WILDCARD = "<*>"

# (pattern, replacement) pairs, applied in order: the stack trace, the header before the message
# body, quoted values, tokens containing a digit or an inner separator, and consecutive whitespace.
_MASKING_RULES = (
    (r"(?s)Stack Trace:.*", ""),
    (r"(?s)\A.*?Message: ", ""),
    (
        r"""(?s)(?<![\p{L}\p{N}])['"`‘“„«].*?(?:['"`’“”»](?![\p{L}\p{N}])|\z)""",
        WILDCARD,
    ),
    (r"(?<!\S)(?=\S*(?:[0-9]|[^\s.][./\\@][^\s.]))\S*[^\s.,;:]", WILDCARD),
    (r"\s+", " "),
)

_SIGNATURE_COLUMNS = (*ERROR_PATTERNS, "n_words", "first_word")


def failure_message_groups(messages: DataFrame, *, min_variants: int = 3) -> DataFrame:
    """Return one row per template, error code and state, with its message count, date range and an example.

    A position becomes a wildcard if it has at least ``min_variants`` distinct tokens, unless that would
    mask half or more of the message. Null and empty messages share the empty template.
    """
    variants = checkpoint_rows(
        summarize_messages(
            _tokenize_messages(with_error_codes(messages)), *_SIGNATURE_COLUMNS, "words"
        )
    )
    wildcard_positions = (
        variants.select(
            *_SIGNATURE_COLUMNS, F.posexplode("words").alias("place", "word")
        )
        .groupBy(*_SIGNATURE_COLUMNS, "place")
        .agg(F.count_distinct("word").alias("n_variants"))
        .filter(F.col("n_variants") >= min_variants)
        .groupBy(*_SIGNATURE_COLUMNS)
        .agg(F.collect_list("place").alias("places"))
        .filter("2 * size(places) < n_words")
    )

    def mask_variable_token(token: Column, position: Column) -> Column:
        return F.when(F.array_contains("places", position), WILDCARD).otherwise(token)

    return (
        lookup(variants, wildcard_positions, _SIGNATURE_COLUMNS, nulls_match=True)
        .groupBy(
            F.array_join(F.transform("words", mask_variable_token), " ").alias(
                "template"
            ),
            *ERROR_PATTERNS,
        )
        .agg(
            *summary_rollup_aggregates(),
            F.max("latest")["message_log_key"].alias("example_message_log_key"),
            F.max("latest")["message"].alias("example_message"),
        )
    )


def _tokenize_messages(messages: DataFrame) -> DataFrame:
    masked_text = F.coalesce("message", F.lit(""))
    for pattern, replacement in _MASKING_RULES:
        masked_text = F.regexp_replace(masked_text, pattern, replacement)
    tokenized = messages.withColumn("words", F.split(F.trim(masked_text), " "))
    return tokenized.withColumns(
        {"n_words": F.size("words"), "first_word": F.get("words", 0)}
    )
