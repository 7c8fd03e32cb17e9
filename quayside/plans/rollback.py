"""Roll back the rows inserted by failed runs, so that a retry does not create duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import LookupTable, KeyFilter
from quayside.schemas import DESTINATION_COLUMNS
from quayside.sources.destinations import DestinationTable
from quayside.sources.tables import Table

_TASK_KEY_COLUMNS = ("insert_task_key", "etl_task_key")


class Rollback:
    """Removes rows that were both inserted and last written by the given failed runs.

    A row that a failed run only updated is kept and reported as suspect, since its previous values are lost.
    """

    def __init__(self, failed_runs: DataFrame):
        failed_keys = failed_runs.select("task_key", F.lit(True).alias("failed"))
        self._failed = LookupTable(
            failed_keys, ["task_key"], first_key=F.min("task_key")
        )

    def apply(self, target: Table | DestinationTable, quarantine: Table) -> DataFrame:
        """Move the failed runs' rows from the target to the quarantine table, and return them.

        Only the affected partitions or destinations are rewritten. The operation is idempotent: rerunning it,
        even after an interruption, never moves a row twice.
        """
        if self._failed.is_empty:
            return target.read().filter(F.lit(False))
        # Task keys increase over time, so this filter lets the scan skip files written before the first failure.
        is_recent = F.isnotnull("insert_task_key") & (
            F.col("insert_task_key") >= self._failed.measured["first_key"]
        )
        recent_df = target.read().filter(is_recent)
        quarantined_df = quarantine.read().filter(is_recent)
        # Many rows share a task key pair. Classifying the distinct pairs means the rows need one join instead of two.
        failed_key_pairs = (
            self._judged(recent_df.select(*_TASK_KEY_COLUMNS).distinct())
            .filter("verdict = 'removed'")
            .drop("verdict")
        )
        rollback_filter = KeyFilter(
            recent_df,
            _TASK_KEY_COLUMNS,
            LookupTable(failed_key_pairs, _TASK_KEY_COLUMNS),
        )

        def drop_failed_rows(df: DataFrame) -> DataFrame:
            return df.filter(~is_recent).unionByName(
                rollback_filter.drop(df.filter(is_recent))
            )

        removed_df, partitions = target.place(rollback_filter.keep(recent_df))
        to_quarantine_df = removed_df.select(*quarantine.columns())
        quarantine.append(
            to_quarantine_df
            if quarantined_df.isEmpty()
            else to_quarantine_df.exceptAll(quarantined_df)
        )
        target.rewrite(drop_failed_rows, partitions)
        return removed_df

    def report(self, remaining_df: DataFrame, removed_df: DataFrame) -> DataFrame:
        """Return each destination's row counts before and after the rollback, with removed and suspect counts."""
        status = F.col("verdict")
        return (
            self._judged(remaining_df.unionByName(removed_df))
            .groupBy(*DESTINATION_COLUMNS)
            .agg(
                F.count("*").alias("n_before"),
                F.count_if(status == "removed").alias("n_removed"),
                F.count_if(status != "removed").alias("n_after"),
                F.count_if(status == "suspect").alias("n_suspect"),
            )
        )

    def _judged(self, df: DataFrame) -> DataFrame:
        insert_flagged_df = self._failed.join(
            df, on=["insert_task_key"]
        ).withColumnRenamed("failed", "insert_failed")
        last_write_failed = F.col("failed")
        status = (
            F.when(last_write_failed & F.col("insert_failed"), "removed")
            .when(last_write_failed, "suspect")
            .otherwise("sound")
        )
        flagged_df = self._failed.join(insert_flagged_df, on=["etl_task_key"])
        return flagged_df.withColumn("verdict", status).drop("failed", "insert_failed")
