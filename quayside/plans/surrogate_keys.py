"""Assign unique, gapless and immutable surrogate keys to source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.ordered import assign_sequential_keys, get_max_key
from quayside.schemas import SOURCE_COLUMNS
from quayside.sources.tables import Namespace

_NATURAL_KEY = [*SOURCE_COLUMNS, "user_id"]
_KEY_TABLE_SCHEMA = {
    **dict.fromkeys(SOURCE_COLUMNS, "string"),
    "user_id": "bigint",
    "first_arrived_at": "timestamp_ntz",
    "load_round": "int",
    "surrogate_key": "bigint",
}


def get_distinct_source_rows(changes: DataFrame) -> DataFrame:
    """Return each natural key with its earliest arrival time and lowest change ID, ignoring null user IDs."""
    return (
        changes.filter("user_id IS NOT NULL")
        .groupBy(*_NATURAL_KEY)
        .agg(
            F.min("arrived_at").alias("first_arrived_at"),
            F.min("change_id").alias("first_change_id"),
        )
    )


class SurrogateKeyTable:
    """A persistent mapping from natural keys to their assigned surrogate keys."""

    def __init__(self, namespace: Namespace, name: str = "surrogate_keys"):
        self.table = namespace.table(name).create(_KEY_TABLE_SCHEMA)

    def assign(self, source_df: DataFrame, load_number: int) -> None:
        """Assign sequential keys to new source rows in arrival order, starting after the highest existing key."""
        existing_df = self.table.read()
        new_df = source_df.join(existing_df, _NATURAL_KEY, "left_anti")
        max_key = get_max_key(existing_df, "surrogate_key")
        keyed_df = assign_sequential_keys(
            new_df,
            ["first_arrived_at", "first_change_id"],
            "surrogate_key",
            after=max_key,
        )
        self.table.append(keyed_df.withColumn("load_round", F.lit(load_number)))
