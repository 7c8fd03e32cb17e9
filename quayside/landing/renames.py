"""Detect fields of an entity that are aliases of the same field.

Fields are bucketed by normalized name and by MinHashes of their values. Each is compared only with
the most frequent field in each of its buckets, so comparisons scale linearly with the number of fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.rows import explode_with_null_sentinel
from quayside.operators.aggregates import latest_per_key
from quayside.operators.joins import lookup
from quayside.operators.materialize import checkpoint_rows

N_HASHES = 16

# Mutual exclusivity is only meaningful if two fields would co-occur at least this often by chance.
MIN_EXPECTED_COOCCURRENCES = 5

# Stripped from lowercased field names: an "is" or "has" prefix, punctuation, and a plural suffix.
_NAME_NORMALIZATION_PATTERN = r"\A(is|has)[_ .-]|[^\p{L}\p{N}]|(?<=[^s])s\z"

_FIELD_KEYS = ["entity", "field"]


def suggest_field_renames(
    records: DataFrame, *, min_confidence: float = 0.5
) -> DataFrame:
    """Suggest a merge target for each field that is likely an alias of a more frequent one.

    Both fields must have the same dominant value type. ``evidence`` is ``name`` if their normalized
    names match, or ``values`` if their values overlap but the fields rarely co-occur.
    ``n_conflicts`` counts the records where the two hold different values, which a merge would have to
    resolve; conflicts lower the ``confidence``, which ranges from 0 to 1.
    """
    # The records are read twice, and checkpointing is much cheaper than parsing them again.
    records = checkpoint_rows(records.select("entity", "fields"))
    candidates = checkpoint_rows(_generate_candidate_pairs(records))
    field_name = explode_with_null_sentinel(F.map_keys("fields")).alias("field")
    paired = lookup(
        records.select("entity", "fields", field_name),
        candidates.select(*_FIELD_KEYS, "merge_into"),
        _FIELD_KEYS,
    )
    fields = F.col("fields")
    conflict_counts = checkpoint_rows(
        paired.groupBy(*_FIELD_KEYS, "merge_into").agg(
            F.count("*").alias("n_records"),
            F.count_if(fields[F.col("merge_into")] != fields[F.col("field")]).alias(
                "n_conflicts"
            ),
        )
    )
    scored = (
        candidates.join(conflict_counts.drop("n_records"), [*_FIELD_KEYS, "merge_into"])
        .join(
            conflict_counts.filter("field IS NULL").select("entity", "n_records"),
            "entity",
        )
        .select(
            *_FIELD_KEYS,
            "merge_into",
            F.when(F.col("same_name"), "name").otherwise("values").alias("evidence"),
            "n_values",
            "n_values_of_target",
            "n_conflicts",
            "value_overlap",
            _confidence().alias("confidence"),
        )
    )
    suggestions = scored.filter(F.col("confidence") >= min_confidence)
    return latest_per_key(
        suggestions, _FIELD_KEYS, ["confidence", "n_values_of_target", "merge_into"]
    )


def _generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Pair each field with the most frequent field in each of its buckets."""
    field_texts = records.select(
        "entity", F.explode("fields").alias("field", "text")
    ).filter("text IS NOT NULL")
    hashed_values = field_texts.withColumns(
        {"kind": _infer_value_type(F.col("text")), "digest": F.xxhash64("text")}
    )
    profiles = hashed_values.groupBy(*_FIELD_KEYS).agg(
        F.count("*").alias("n_values"),
        F.mode("kind", deterministic=True).alias("kind"),
        F.array(
            *(F.min(F.xxhash64(F.lit(seed), "digest")) for seed in range(N_HASHES))
        ).alias("signature"),
    )
    name_hash = F.xxhash64(
        F.regexp_replace(F.lower("field"), _NAME_NORMALIZATION_PATTERN, "")
    )
    bucket_keys = ["entity", "kind", "slot", "hash"]
    bucketed = checkpoint_rows(profiles).select(
        "entity",
        "kind",
        F.struct("n_values", "field", "signature").alias("own"),
        F.posexplode(F.concat(F.array(name_hash), "signature")).alias("slot", "hash"),
    )
    with_top_field = bucketed.join(
        bucketed.groupBy(*bucket_keys).agg(F.max("own").alias("leader")), bucket_keys
    )
    pairs = with_top_field.filter("own.field <> leader.field").groupBy(
        "entity", "own", "leader"
    )
    return pairs.agg((F.min("slot") == 0).alias("same_name")).select(
        "entity",
        "own.field",
        F.col("leader.field").alias("merge_into"),
        "own.n_values",
        F.col("leader.n_values").alias("n_values_of_target"),
        "same_name",
        (
            F.size(F.array_intersect("own.signature", "leader.signature")) / N_HASHES
        ).alias("value_overlap"),
    )


def _infer_value_type(text: Column) -> Column:
    """Infer a value's type from its text. The merged columns are strings, so ``"5"`` and ``5`` are equivalent."""
    return (
        F.when(text.isin("true", "false"), "boolean")
        .when(text.rlike(r"\A-?[0-9.]+\z"), "number")
        .when(F.substring(text, 1, 1).isin("{", "["), "nested")
        .otherwise("string")
    )


def _confidence() -> Column:
    """Score a candidate pair. Name matches tolerate some conflicts; value matches need far fewer than expected by chance."""
    overlap = F.col("value_overlap")
    n_conflicts = F.col("n_conflicts")
    expected_cooccurrences = F.col("n_values") * (
        F.col("n_values_of_target") / F.col("n_records")
    )
    name_score = (0.9 + 0.1 * overlap) * (1 - n_conflicts / F.col("n_values"))
    value_score = 0.9 * overlap * (1 - 4 * n_conflicts / expected_cooccurrences)
    return F.when(F.col("same_name"), name_score).when(
        expected_cooccurrences >= MIN_EXPECTED_COOCCURRENCES, value_score
    )
