"""Slowly changing dimension (SCD) Type 2 history: every version of each source row, with its validity interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import LookupTable
from quayside.operators.materialize import checkpoint_rows
from quayside.operators.ordered import (
    with_running_aggregates,
    running_count,
    running_max,
    running_min,
)
from quayside.schemas import CHANGE_ORDER_COLUMNS, SOURCE_COLUMNS
from quayside.sources.tables import DEFAULT_PARTITIONS, Namespace, Partitioning

_ROW_KEY_SCHEMA = {**dict.fromkeys(SOURCE_COLUMNS, "string"), "user_id": "bigint"}
_STATE_SCHEMA = {"user_name": "string", "email": "string", "is_deleted": "boolean"}
_CHANGES_SCHEMA = {
    **_ROW_KEY_SCHEMA,
    **dict.fromkeys(CHANGE_ORDER_COLUMNS, "bigint"),
    **_STATE_SCHEMA,
    "arrived_at": "timestamp_ntz",
}
_VALIDITY_SCHEMA = {"valid_from": "timestamp_ntz", "valid_to": "timestamp_ntz"}
_VERSIONS_SCHEMA = {
    **_ROW_KEY_SCHEMA,
    "version_no": "bigint",
    "change_id": "bigint",
    **_STATE_SCHEMA,
    **_VALIDITY_SCHEMA,
}


class RowHistory:
    """Maintains the version table ``name`` and a companion table of the deduplicated changes it is built from.

    A late-arriving change can fall between two stored changes and turn a former no-op into a new version. All
    changes are therefore retained, and versions are recomputed for every row key that a batch affects.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str = "row_history",
        *,
        n_partitions: int = DEFAULT_PARTITIONS,
    ):
        self._by_row = Partitioning.hashed(list(_ROW_KEY_SCHEMA), n_partitions)
        self.versions = namespace.table(name).create(
            _VERSIONS_SCHEMA, partitioning=self._by_row
        )
        self._changes = namespace.table(f"{name}_changes").create(
            _CHANGES_SCHEMA, partitioning=self._by_row
        )

    def merge(self, changes: DataFrame) -> None:
        """Merge a batch of changes. Splitting or replaying a batch, even after an interruption, gives the same history."""
        flagged_df = changes.filter("user_id IS NOT NULL").withColumn(
            "is_deleted", F.col("operation") == "D"
        )
        incoming_df = checkpoint_rows(flagged_df.select(*_CHANGES_SCHEMA).distinct())
        affected_keys = LookupTable(
            incoming_df.select(*_ROW_KEY_SCHEMA).distinct(),
            list(_ROW_KEY_SCHEMA),
            partitions=F.collect_set(self._by_row.value),
        )
        partitions = sorted(affected_keys.measured["partitions"])

        def read_affected_changes() -> DataFrame:
            return affected_keys.join(self._changes.read(partitions), "left_semi")

        self._changes.append(
            incoming_df.join(read_affected_changes(), "change_id", "left_anti")
        )
        rebuilt_versions = build_row_versions(checkpoint_rows(read_affected_changes()))
        self.versions.rewrite(
            lambda stored_df: affected_keys.join(stored_df, "left_anti").unionByName(
                rebuilt_versions
            ),
            partitions,
        )


def build_row_versions(changes: DataFrame) -> DataFrame:
    """Build one version for each distinct change whose state differs from the previous change to the same row.

    A version is valid from the latest arrival time of its change and all preceding changes, until the next version starts.
    """
    key_columns = list(_ROW_KEY_SCHEMA)
    state = F.struct(*_STATE_SCHEMA)
    previous_change = running_max(F.struct(*CHANGE_ORDER_COLUMNS, state.alias("state")))
    preceding_aggregates = {
        "previous": previous_change,
        "known": running_max("arrived_at"),
    }
    versions_df = with_running_aggregates(
        changes, key_columns, CHANGE_ORDER_COLUMNS, **preceding_aggregates
    ).filter(~state.eqNullSafe(F.col("previous.state")))
    versions_df = checkpoint_rows(
        versions_df.select(
            *key_columns,
            *CHANGE_ORDER_COLUMNS,
            *_STATE_SCHEMA,
            F.greatest("known", "arrived_at").alias("valid_from"),
        )
    )
    numbered_df = with_running_aggregates(
        versions_df,
        key_columns,
        CHANGE_ORDER_COLUMNS,
        n_earlier=running_count(F.lit(True)),
    )
    end_dated_df = with_running_aggregates(
        numbered_df,
        key_columns,
        CHANGE_ORDER_COLUMNS,
        descending=True,
        valid_to=running_min("valid_from"),
    )
    return end_dated_df.withColumn("version_no", F.col("n_earlier") + 1).select(
        *_VERSIONS_SCHEMA
    )
