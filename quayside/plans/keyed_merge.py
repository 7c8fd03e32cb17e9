"""Merge staged rows into many destinations at once, each on the key columns specified in its request."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.audit.requests import get_first_request_per_destination
from quayside.functions.text import quote
from quayside.operators.aggregates import latest_per_key
from quayside.operators.joins import LookupTable, null_safe_join, lookup
from quayside.operators.materialize import checkpoint_rows
from quayside.operators.merge import split_by_keys
from quayside.plans.named_keys import MergeKeyMasks
from quayside.schemas import (
    CHANGE_ORDER_COLUMNS,
    DESTINATION_COLUMNS,
    PERSON_SCHEMA,
    SOURCE_COLUMNS,
)
from quayside.session import run_concurrently
from quayside.sources.destinations import DestinationTable
from quayside.sources.tables import DEFAULT_PARTITIONS, Namespace

_DESTINATION_SCHEMA = dict.fromkeys(DESTINATION_COLUMNS, "string")
_SKIPPED_SCHEMA = {**_DESTINATION_SCHEMA, "request_id": "bigint", "reason": "string"}


class KeyedMerge:
    """Manages a target that records each row's latest merge action, a staging table, and a table of skipped requests."""

    def __init__(
        self,
        namespace: Namespace,
        name: str = "merged_rows",
        *,
        columns: Mapping[str, str] = PERSON_SCHEMA,
        n_partitions: int = DEFAULT_PARTITIONS,
    ):
        self._columns = list(columns)
        self._named = MergeKeyMasks(columns)
        self.target = DestinationTable(
            namespace,
            name,
            {**_DESTINATION_SCHEMA, **columns, "action": "string"},
            n_partitions,
        )
        self.stage = namespace.table(f"{name}_stage").create(
            {**_DESTINATION_SCHEMA, **columns, "key_mask": "bigint"}
        )
        self.skipped = namespace.table(f"{name}_skipped").create(_SKIPPED_SCHEMA)

    def merge(self, requests: DataFrame, changes: DataFrame) -> DataFrame:
        """Upsert each destination from its source, and return all rows of the merged destinations.

        Deletes are not staged. The latest change per key replaces all matching rows (``updated``) or is
        added (``inserted``); other rows are ``kept``. A destination whose earliest valid request
        specifies no key or an unknown column is left unchanged and listed in ``skipped``.
        """
        validation_columns = self._named.requested_mask().alias(
            "key_mask"
        ), self._named.fault().alias("reason")
        checked_requests = checkpoint_rows(
            get_first_request_per_destination(requests).select(
                "request_id", *SOURCE_COLUMNS, *DESTINATION_COLUMNS, *validation_columns
            )
        )
        valid_requests = checked_requests.filter("reason IS NULL").select(
            *SOURCE_COLUMNS, *DESTINATION_COLUMNS, "key_mask"
        )
        key_masks, scope, *_ = run_concurrently(
            requests.sparkSession,
            lambda: LookupTable(
                valid_requests.drop(*SOURCE_COLUMNS), DESTINATION_COLUMNS
            ),
            lambda: self.target.scope(valid_requests),
            lambda: self.skipped.replace(checked_requests.filter("reason IS NOT NULL")),
            lambda: self.stage.replace(self._latest_changes(changes, valid_requests)),
        )
        self.target.rewrite(
            lambda df: self._merged(key_masks.join(df), self.stage.read()), scope
        )
        return self.target.read(self.target.scope(valid_requests))

    def _latest_changes(
        self, changes: DataFrame, valid_requests: DataFrame
    ) -> DataFrame:
        """Deduplicate each source once per set of merge keys, before fanning it out to its destinations."""
        group_columns = [*SOURCE_COLUMNS, "key_mask"]
        upserts = changes.filter("operation <> 'D'").select(
            *SOURCE_COLUMNS, *map(quote, self._columns), *CHANGE_ORDER_COLUMNS
        )
        upserts_with_keys = self._named.with_match_columns(
            lookup(
                upserts,
                valid_requests.select(*group_columns).distinct(),
                SOURCE_COLUMNS,
                "inner",
            )
        )
        return lookup(
            latest_per_key(
                upserts_with_keys,
                [*self._named.matched_on, *group_columns],
                CHANGE_ORDER_COLUMNS,
            ),
            valid_requests,
            group_columns,
            "inner",
        )

    def _merged(self, existing: DataFrame, staged: DataFrame) -> DataFrame:
        keys = [*self._named.matched_on, *DESTINATION_COLUMNS]
        output_columns = [*DESTINATION_COLUMNS, *map(quote, self._columns)]
        staged = self._named.with_match_columns(staged)
        unmatched, replaced = split_by_keys(
            self._named.with_match_columns(existing), staged, keys
        )
        upserted = null_safe_join(
            staged,
            replaced.select(*keys, F.lit(True).alias("existed")).distinct(),
            keys,
        )
        return unmatched.select(*output_columns, F.lit("kept").alias("action")).union(
            upserted.select(
                *output_columns,
                F.when(F.col("existed"), "updated").otherwise("inserted"),
            )
        )
