"""Detect renamed fields by comparing versions of the same record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.joins import lookup
from quayside.operators.materialize import checkpoint_rows

_RECORD_KEYS = ["entity", "record_key"]
_FIELD_PAIR_KEYS = ["entity", "old_field", "new_field"]


def find_field_successors(
    records: DataFrame, *, min_records: int = 3, min_agreement: float = 0.8
) -> DataFrame:
    """Find field pairs where values moved from an old field to a new one, regardless of name similarity.

    ``n_records`` counts the records that dropped the old field and added the new one over time, and ``n_agreeing``
    those where the new field's first value equals the old field's last value. An unrelated replacement field
    matches only by chance, and a field added alongside another is not a successor because the old one remains.
    """
    version = F.struct("landed_at", "source_file").alias("sent")
    cells = records.select(
        *_RECORD_KEYS, version, F.explode("fields").alias("field", "value")
    ).filter("value IS NOT NULL")
    versioned_hash = F.struct("sent", F.xxhash64("value").alias("value"))
    field_spans = cells.groupBy(*_RECORD_KEYS, "field").agg(
        F.min(versioned_hash).alias("first"), F.max(versioned_hash).alias("last")
    )
    record_window = Window.partitionBy(_RECORD_KEYS)
    is_removed = F.col("last.sent") < F.max("last.sent").over(record_window)
    is_added = F.col("first.sent") > F.min("first.sent").over(record_window)
    changed = checkpoint_rows(
        field_spans.withColumns({"is_gone": is_removed, "is_new": is_added}).filter(
            "is_gone OR is_new"
        )
    )
    removed = (
        changed.filter("is_gone")
        .select(*_RECORD_KEYS, "field", "last")
        .toDF(*_RECORD_KEYS, "old_field", "last")
    )
    added = changed.filter("is_new").select(
        *_RECORD_KEYS, "field", "first.value", "last.sent"
    )
    added = added.toDF(*_RECORD_KEYS, "new_field", "value", "until")
    new_ends_later = F.col("until") > F.col("last.sent")

    # Only field pairs with a matching value in at least one record are compared across all records.
    value_matches = (
        removed.withColumn("value", F.col("last.value"))
        .join(added, [*_RECORD_KEYS, "value"])
        .filter(new_ends_later)
    )
    candidates = lookup(
        removed,
        value_matches.select(_FIELD_PAIR_KEYS).distinct(),
        _FIELD_PAIR_KEYS[:2],
        "inner",
    )
    grouped_pairs = (
        candidates.join(added, [*_RECORD_KEYS, "new_field"])
        .filter(new_ends_later)
        .groupBy(_FIELD_PAIR_KEYS)
    )
    pair_counts = grouped_pairs.agg(
        F.count("*").alias("n_records"),
        F.expr("count_if(value = last.value) AS n_agreeing"),
    )
    return pair_counts.filter(
        F.col("n_agreeing")
        >= F.greatest(F.lit(min_records), min_agreement * F.col("n_records"))
    )
