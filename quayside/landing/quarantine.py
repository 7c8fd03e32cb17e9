"""Quarantine table for files and records that failed to load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.landing.ddl import DEFAULT_LAYERS, Layers
from quayside.operators.joins import null_safe_join
from quayside.sources.tables import Warehouse

_QUARANTINE_SCHEMA = {
    "entity": "string",
    "source_file": "string",
    "landed_at": "timestamp_ntz",
    "record_key": "string",
    "reason": "string",
    "payload": "string",
}


class Quarantine:
    """Stores rejects with their payload and reason; ``record_key`` is null when a whole file is rejected."""

    def __init__(self, warehouse: Warehouse, layers: Layers = DEFAULT_LAYERS):
        self._table = (
            warehouse.namespace(layers.control_namespace)
            .table("quarantine")
            .create(_QUARANTINE_SCHEMA)
        )

    def read(self) -> DataFrame:
        """Return all quarantined files and records."""
        return self._table.read()

    def add(self, rejects: DataFrame) -> None:
        """Append rejects that are not already quarantined, so rerunning a load creates no duplicates."""
        join_keys = ["source_file", "landed_at", "record_key"]
        self._table.append(
            null_safe_join(
                rejects.select(*_QUARANTINE_SCHEMA).distinct(),
                self.read(),
                join_keys,
                "left_anti",
            )
        )
