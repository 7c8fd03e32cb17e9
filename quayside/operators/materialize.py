"""Materialization of DataFrames to shared storage, where they survive executor loss."""

from __future__ import annotations

import uuid
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from quayside.session import settings_applied, get_shared_folder, new_work_folder
from quayside.sources.locations import Location

_SHUFFLE_CLEANUP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Materialize the rows as a reliable checkpoint.

    Later reads return the same rows in the same partitions, even if the inputs change.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the rows and compute aggregate metrics over them in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return checkpoint_rows(observed), observation.get


def write_out(rows: DataFrame) -> DataFrame:
    """Write the rows to a new Parquet directory and read them back.

    Unlike a checkpoint, the result inherits neither the partitioning nor the size estimate of the
    original plan.
    """
    return _write_and_reload(rows, new_work_folder(rows.sparkSession, "rows"))


class ScratchDir:
    """Context manager for a temporary directory that holds a job's intermediate tables and is deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_work_folder(spark, "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        Location(self._spark, self._folder).remove()

    def new_folder(self) -> str:
        """Return a unique subdirectory path."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def write_out(self, rows: DataFrame) -> DataFrame:
        """Write the rows to a new Parquet subdirectory and read them back.

        Shuffle files are cleaned up immediately, so a multi-step job needs only as much disk space
        as its largest step.
        """
        with settings_applied(rows.sparkSession, _SHUFFLE_CLEANUP_OPTIONS):
            return _write_and_reload(rows, self.new_folder())


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
