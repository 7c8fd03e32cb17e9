"""Checkpoint, trigger and state store options for streaming queries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside.session import settings_applied, get_shuffle_partitions

# Use RocksDB for state that grows with the data, to keep it off the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class StreamOptions:
    """The checkpoint location and trigger for a streaming query.

    With an ``interval`` such as ``"1 minute"`` the query keeps running; without one, it processes the available
    data and stops. ``state_partitions`` is fixed at the first start and defaults to the shuffle partition count.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a streaming query. The query gets a copy of the settings, so the session config is left unchanged."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(
                self.state_partitions or get_shuffle_partitions(spark)
            )
        }
        with settings_applied(spark, {**shuffle_settings, **(settings or {})}):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint)
                .start()
            )
