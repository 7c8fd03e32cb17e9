"""Load landed files into each entity's stage and target table.

Tables are created and their schemas evolve as batches introduce new entities and fields. Files that
cannot be parsed and records that do not match the schema are quarantined instead of failing the load.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import quote
from quayside.functions.times import timestamp_ntz_literal
from quayside.landing.ddl import DEFAULT_LAYERS, Layers
from quayside.landing.delivery import LandingBatch
from quayside.landing.quarantine import Quarantine
from quayside.landing.records import require_valid_documents
from quayside.landing.schema import KEY_COLUMN
from quayside.landing.tables import STAGE, TARGET, EntityTables
from quayside.operators.aggregates import latest_per_key
from quayside.operators.joins import LookupTable
from quayside.operators.materialize import ScratchDir
from quayside.session import run_concurrently
from quayside.sources.files import list_files, read_files
from quayside.sources.tables import DEFAULT_PARTITIONS, Partitioning, Table, Warehouse

_KEY_COLUMNS = ["record_key", "entity"]
_VERSION_COLUMNS = ["landed_at", "source_file"]
_LANDING_TIMES_SCHEMA = {"source_file": "string", "landed_at": "timestamp_ntz"}
_STORED_KEYS_SCHEMA = dict.fromkeys((*_KEY_COLUMNS, "stored_file"), "string")


class LandingLoader:
    """Loads batches of ``(source_file, landed_at, payload)``. If ``skip_bad_files`` is false, a bad file fails the load.

    A target first populated by a merge is hash-partitioned on ``ID`` into ``n_partitions``. File landing
    times are stored in a separate table, so targets hold only the discovered columns.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layers: Layers = DEFAULT_LAYERS,
        *,
        skip_bad_files: bool = True,
        n_partitions: int = DEFAULT_PARTITIONS,
    ):
        self.spark, self.layers = warehouse.spark, layers
        self.tables = EntityTables(warehouse, layers, n_partitions)
        self.quarantine = Quarantine(warehouse, layers)
        self._times = (
            warehouse.namespace(layers.control_namespace)
            .table("landing_times")
            .create(_LANDING_TIMES_SCHEMA)
        )
        self._skip_bad_files = skip_bad_files
        self._partition = Partitioning.hashed(["record_key"], n_partitions).value

    def stage(self, files: DataFrame) -> None:
        """Overwrite every stage table with one row per record in the files."""
        with self.receive(files) as (batch,):
            self._stage(batch)

    def append(self, files: DataFrame) -> None:
        """Append one row per record to the targets. Existing rows are null in newly added columns."""

        def append_entity(entity: str) -> None:
            target = self.tables.ensure(TARGET, entity)
            if entity in batch.filled_entities:
                target.append(
                    _add_missing_audit_columns(self._flattened(batch, entity), target)
                )

        with self.receive(files) as (batch,):
            self.tables.for_each(append_entity, batch.entities)

    def merge(self, *file_sets: DataFrame) -> None:
        """Stage and upsert each set of files in order, so that the targets hold each record's latest version.

        The schema is resolved across all sets first. Versions are ordered by landing time and then by
        file name, so batches may be split, replayed or loaded out of order.
        """
        with self.receive(*file_sets) as batches:
            for batch in batches:
                upsert_keys, _ = run_concurrently(
                    self.spark,
                    partial(self._winners, batch),
                    partial(self._stage, batch),
                )
                self._merge(
                    upsert_keys, lambda entity: self.tables.table(STAGE, entity).read()
                )

    def merge_folder(
        self,
        root: str,
        *,
        inventory: DataFrame | None = None,
        split_at: Sequence[datetime] = (),
    ) -> None:
        """Merge the files under a landing folder, starting a new batch at each timestamp in ``split_at``.

        A storage ``inventory`` avoids listing the folder, and its landing times stay valid if the files are copied.
        """
        listings = [list_files(self.spark, root) if inventory is None else inventory]
        for split_time in sorted(split_at):
            remaining = listings.pop()
            is_before_split = F.col("landed_at") < timestamp_ntz_literal(split_time)
            listings += [
                remaining.filter(is_before_split),
                remaining.filter(~is_before_split),
            ]
        self.merge(*(read_files(root, listing) for listing in listings))

    def merge_stamped(self, batch: LandingBatch, task_keys: Mapping[str, int]) -> None:
        """Upsert a parsed batch directly into the targets, setting each entity's audit column to its run's task key."""

        def flatten_with_task_key(entity: str) -> DataFrame:
            task_key_col = F.lit(str(task_keys[entity])).alias(
                self.tables.stamp_column(entity)
            )
            return self._flattened(batch, entity).select("*", task_key_col)

        self._merge(self._winners(batch, stamped=True), flatten_with_task_key)

    @contextmanager
    def receive(self, *file_sets: DataFrame) -> Iterator[list[LandingBatch]]:
        """Parse each set of files, register new fields, quarantine rejects, and yield batches valid within the context."""
        with ScratchDir(self.spark) as scratch:
            parse_tasks = (
                partial(LandingBatch, files, scratch.new_folder())
                for files in file_sets
            )
            batches = run_concurrently(self.spark, *parse_tasks)

            def union_batches(get_df: Callable[[LandingBatch], DataFrame]) -> DataFrame:
                return reduce(DataFrame.union, map(get_df, batches))

            if not self._skip_bad_files:
                require_valid_documents(union_batches(LandingBatch.bad_files))
            run_concurrently(
                self.spark,
                lambda: self.tables.register(union_batches(LandingBatch.fields)),
                lambda: self.quarantine.add(union_batches(LandingBatch.rejects)),
                lambda: self._times.append(
                    union_batches(LandingBatch.records)
                    .select(*_LANDING_TIMES_SCHEMA)
                    .distinct()
                ),
            )
            yield batches

    def stored_versions(self) -> DataFrame:
        """Return ``(entity, record_key, source_file, etl_task_key)`` for every row in the targets of audited loads."""

        def read_entity_versions(entity: str) -> DataFrame:
            task_key_col = F.col(quote(self.tables.stamp_column(entity))).cast("bigint")
            target_df = self.tables.ensure(
                TARGET, entity, keyed=True, stamped=True
            ).read()
            return target_df.select(
                F.lit(entity), KEY_COLUMN, "source_file", task_key_col
            )

        schema = {
            **dict.fromkeys(("entity", "record_key", "source_file"), "string"),
            "etl_task_key": "bigint",
        }
        return self.tables.stack(read_entity_versions, schema)

    def _flattened(self, batch: LandingBatch, entity: str) -> DataFrame:
        return self.tables.flatten(entity, batch.records(entity))

    def _stage(self, batch: LandingBatch) -> None:
        def overwrite_stage(entity: str) -> None:
            self.tables.ensure(STAGE, entity).replace(self._flattened(batch, entity))

        self.tables.for_each(overwrite_stage)

    def _winners(self, batch: LandingBatch, *, stamped: bool = False) -> _DeliveredKeys:
        """Return the keys to upsert with their latest source file, excluding keys whose stored version is newer.

        Conflicts are resolved for all entities at once, using only keys. The scan is pruned to the partitions
        of the incoming keys, and outputs only the stored keys that also appear in the batch.
        """

        def has_rows(entity: str) -> bool:
            return bool(
                self.tables.ensure(TARGET, entity, keyed=True, stamped=stamped)
                .read()
                .inputFiles()
            )

        def read_stored_keys(entity: str) -> DataFrame:
            target = self.tables.table(TARGET, entity)
            return target.read(incoming_keys.partitions(target, entity)).select(
                KEY_COLUMN, F.lit(entity), "source_file"
            )

        latest_df = latest_per_key(
            batch.records().select(*_KEY_COLUMNS, *_VERSION_COLUMNS),
            _KEY_COLUMNS,
            _VERSION_COLUMNS,
        )
        incoming_keys, target_has_rows = run_concurrently(
            self.spark,
            lambda: _DeliveredKeys(
                latest_df.withColumns(
                    {"partition": self._partition, "replaces": F.lit(False)}
                )
            ),
            lambda: dict(
                zip(
                    batch.entities,
                    self.tables.for_each(has_rows, batch.entities),
                    strict=True,
                )
            ),
        )
        if not (
            populated_entities := [
                entity for entity in incoming_keys.entities if target_has_rows[entity]
            ]
        ):
            return incoming_keys
        matched_df = incoming_keys.lookup.join(
            self.tables.stack(
                read_stored_keys, _STORED_KEYS_SCHEMA, populated_entities
            ),
            "inner",
        )
        timestamped_df = matched_df.join(
            self._times.read().toDF("stored_file", "stored_at"), "stored_file", "left"
        )
        is_stored_newer = F.expr(
            "(stored_at AS at, stored_file AS file) > (landed_at AS at, source_file AS file)"
        )
        resolved_df = incoming_keys.lookup.pinned.join(
            timestamped_df.groupBy(_KEY_COLUMNS).agg(
                F.bool_or(is_stored_newer).alias("lost")
            ),
            _KEY_COLUMNS,
            "left",
        )
        return _DeliveredKeys(
            resolved_df.filter("lost IS NOT TRUE")
            .withColumn("replaces", F.isnotnull("lost"))
            .drop("lost")
        )

    def _merge(
        self, upsert_keys: _DeliveredKeys, get_new_rows: Callable[[str], DataFrame]
    ) -> None:
        """Append an entity's rows if all their keys are new; otherwise rewrite the affected partitions."""
        is_latest_version = F.col("row.source_file") == F.col("source_file")

        def merge_entity(entity: str) -> None:
            def nest_with_join_keys(df: DataFrame) -> DataFrame:
                """Nest each row in a struct so that source column names cannot collide with the join columns."""
                return df.select(F.struct("*"), KEY_COLUMN, F.lit(entity)).toDF(
                    "row", *_KEY_COLUMNS
                )

            target = self.tables.table(TARGET, entity)
            upsert_df = _add_missing_audit_columns(
                upsert_keys.lookup.join(
                    nest_with_join_keys(get_new_rows(entity)),
                    "inner",
                    where=is_latest_version,
                ).select("row.*"),
                target,
            )
            if entity in upsert_keys.replacing:
                target.rewrite(
                    lambda stored_df: upsert_keys.lookup.join(
                        nest_with_join_keys(stored_df), "left_anti"
                    )
                    .select("row.*")
                    .unionByName(upsert_df),
                    upsert_keys.partitions(target, entity),
                )
            else:
                target.append(upsert_df)

        self.tables.for_each(merge_entity, upsert_keys.entities)


class _DeliveredKeys:
    """A ``lookup`` of incoming keys and their ``entities``. ``replacing`` holds the entities that update a stored row."""

    def __init__(self, keys: DataFrame):
        entity_partitions = F.collect_set(
            F.to_json(F.struct("entity", "partition", "replaces"))
        )
        self.lookup = LookupTable(keys, _KEY_COLUMNS, places=entity_partitions)
        self._partitions = defaultdict(set)
        self.replacing = set()
        for entry in map(json.loads, self.lookup.measured["places"]):
            self._partitions[entry["entity"]].add(entry["partition"])
            if entry["replaces"]:
                self.replacing.add(entry["entity"])
        self.entities = sorted(self._partitions)

    def partitions(self, target: Table, entity: str) -> list[int] | None:
        """Return the target partitions for an entity's keys, or ``None`` if the target is unpartitioned."""
        return sorted(self._partitions[entity]) if target.is_partitioned else None


def _add_missing_audit_columns(df: DataFrame, target: Table) -> DataFrame:
    """Add a null column for each of the target's audit columns that is missing from ``df``."""
    return df.select(
        "*",
        *(
            F.lit(None).alias(name)
            for name in set(target.read().columns) - set(df.columns)
        ),
    )
