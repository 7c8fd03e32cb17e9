"""PII pseudonymization with realistic surrogates, so that texts read naturally without identifying real people.

Detects e-mail addresses, phone, card, account and social security numbers, IP addresses, secrets and names.
Each distinct entity in the corpus gets a surrogate derived from a secret key, and colliding surrogates are
regenerated. Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.pii_detection import GIVEN_NAMES, build_mention_pattern, parse_mention
from quayside.llm.pii_surrogates import (
    generate_surrogate,
    build_given_name_mapping,
    normalize_identity,
    apply_original_format,
)
from quayside.llm.screens import split_by_bitmap_filter
from quayside.llm.tasks import temp_column_name
from quayside.llm.words import text_digest, sanitize_text
from quayside.operators.joins import LookupTable, lookup
from quayside.operators.materialize import ScratchDir
from quayside.sources.datasets import create_local_dataframe

_ENTITY_KEY = ["kind", "identity"]
_MAX_ATTEMPTS = 100


def pseudonymize_pii(
    docs: DataFrame, key: str, given_names: Mapping[str, Sequence[str]] = GIVEN_NAMES
) -> DataFrame:
    """Replace the PII in ``text`` and add ``surrogates``, the kind and replacement text of each mention.

    * **Coreference.** An entity gets the same surrogate across documents and spellings, formatted with the
      punctuation and case of each mention. "Anna Weber", "Ms Weber" and "Anna" remain the same person.
    * **Uniqueness.** No two entities share a surrogate, and a generated one never matches an entity in the corpus.
    * **Format preservation.** A listed given name maps to another from its pool in ``given_names``, preserving
      gender and script. Other values keep their script, length and layout. Surnames keep their gendered suffix,
      phone numbers their country, and card numbers their network and Luhn check result.

    The same ``key`` produces the same surrogates, even in another corpus, unless they collide there. The key
    appears in query plans, so protect Spark's event logs as you would the key itself.

    Null, empty and PII-free texts are unchanged, and long texts are searched in full. Rows with identical texts
    get identical results regardless of id, and empty input returns no rows. Other columns pass through
    unchanged, including nulls; an existing ``surrogates`` column is overwritten.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    digest_col = temp_column_name()
    pattern_col = temp_column_name()
    replacements_col = temp_column_name()
    with ScratchDir(docs.sparkSession) as scratch:
        texts = scratch.write_out(_find_texts_with_mentions(docs, given_names))
        mentions = scratch.write_out(_extract_mentions(texts))
        surrogates = assign_surrogates(
            mentions.select(_ENTITY_KEY).distinct(), key, given_names, scratch
        )
        formatted = F.concat(
            "label",
            apply_original_format(F.col("kind"), F.col("surrogate"), F.col("value")),
            "ending",
        )
        replacements = lookup(mentions, surrogates, _ENTITY_KEY).withColumn(
            "new", F.struct("kind", formatted.alias("text"))
        )
        ordered_replacements = F.sort_array(F.collect_list(F.struct("place", "new")))[
            "new"
        ]
        replacements_by_text = (
            replacements.groupBy("digest")
            .agg(ordered_replacements)
            .join(texts.select("digest", "pattern"), "digest")
        )
        replacement_lookup = LookupTable(
            replacements_by_text.toDF(digest_col, replacements_col, pattern_col),
            [digest_col],
        )

    candidate_docs, clean_docs = split_by_bitmap_filter(
        docs, text_digest(), replacement_lookup.pinned.select(digest_col)
    )
    # Nest the input columns in a struct to avoid name collisions with the join's columns.
    joined = replacement_lookup.join(
        candidate_docs.select(
            F.struct("*").alias("row"), text_digest().alias(digest_col)
        )
    )
    segments = F.split(sanitize_text(), F.col(pattern_col))
    pieces = F.zip_with(
        segments,
        F.col(replacements_col)["text"],
        lambda segment, replacement: F.concat_ws("", segment, replacement),
    )
    text = F.when(F.isnull(replacements_col), F.col("text")).otherwise(
        F.array_join(pieces, "")
    )
    output_columns = {
        "text": text,
        "surrogates": F.coalesce(replacements_col, F.array()),
    }
    rewritten = (
        joined.select("row.*", pattern_col, replacements_col)
        .withColumns(output_columns)
        .drop(pattern_col, replacements_col)
    )
    return rewritten.union(clean_docs.withColumn("surrogates", F.array()))


def assign_surrogates(
    entities: DataFrame,
    key: str,
    given_names: Mapping[str, Sequence[str]],
    scratch: ScratchDir,
) -> DataFrame:
    """Assign a unique ``surrogate`` identity to each distinct ``(kind, identity)``.

    A generated candidate is rejected if it matches an existing entity or an assigned surrogate. If several
    entities generate the same candidate, the smallest identity gets it. Rejected entities try again in the next
    round, so the result does not depend on partitioning or task retries.
    """
    name_pairs = build_given_name_mapping(given_names, key).items()
    name_rows = (
        {"kind": "name", "identity": name, "surrogate": surrogate}
        for name, surrogate in name_pairs
    )
    assigned = create_local_dataframe(
        entities.sparkSession,
        name_rows,
        dict.fromkeys((*_ENTITY_KEY, "surrogate"), "string"),
    )
    entities = scratch.write_out(entities)
    unassigned = entities.join(F.broadcast(assigned), _ENTITY_KEY, "left_anti")
    surrogate_expr = generate_surrogate(
        F.col("kind"), F.col("identity"), F.col("attempt"), key
    )
    for attempt in count():
        if unassigned.isEmpty():
            return assigned
        if attempt == _MAX_ATTEMPTS:
            raise RuntimeError(
                f"No unused surrogates are left for entities of the kind {unassigned.first().kind!r}."
            )
        reserved = entities.toDF("kind", "surrogate").union(
            assigned.select("kind", "surrogate")
        )
        candidates = scratch.write_out(
            unassigned.withColumn("attempt", F.lit(attempt)).withColumn(
                "surrogate", surrogate_expr
            )
        )
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        accepted = scratch.write_out(
            available.groupBy("kind", "surrogate").agg(
                F.min("identity").alias("identity")
            )
        )
        assigned = assigned.unionByName(accepted)
        unassigned = candidates.select(_ENTITY_KEY).join(
            accepted, _ENTITY_KEY, "left_anti"
        )


def _find_texts_with_mentions(
    docs: DataFrame, given_names: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the ``digest``, ``pattern`` and ``mentions`` of each distinct text that contains PII."""
    texts = docs.select(sanitize_text().alias("text")).withColumn(
        "pattern", build_mention_pattern(F.col("text"), given_names)
    )
    # Unlike a filter, exploding an empty array drops the row without evaluating the regex a second time.
    non_empty_matches = F.filter(
        F.array(F.regexp_extract_all("text", F.col("pattern"), 0)),
        lambda matches: F.size(matches) > 0,
    )
    matched_texts = texts.select(
        "text", "pattern", F.explode(non_empty_matches).alias("mentions")
    )
    return matched_texts.select(
        text_digest().alias("digest"), "pattern", "mentions"
    ).distinct()


def _extract_mentions(texts: DataFrame) -> DataFrame:
    mentions = texts.select(
        "digest", F.posexplode("mentions").alias("place", "mention")
    )
    parsed = mentions.select(
        "digest", "place", F.inline(F.array(parse_mention(F.col("mention"))))
    )
    return parsed.withColumn(
        "identity", normalize_identity(F.col("kind"), F.col("value"))
    )
