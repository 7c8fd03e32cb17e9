"""Archive old runs and messages, retaining those that loads and reports still depend on."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.audit.checkpoints import get_last_successful_runs
from quayside.audit.ledger import Ledger
from quayside.audit.runs import parse_task_key
from quayside.functions.rows import union_all
from quayside.functions.times import timestamp_ntz_literal
from quayside.operators.graphs import with_ancestors
from quayside.operators.joins import lookup
from quayside.operators.materialize import checkpoint_rows
from quayside.operators.ordered import get_max_key
from quayside.schemas import ETL_MESSAGE_LOG_SCHEMA, ETL_TASK_SCHEMA, SOURCE_COLUMNS
from quayside.session import run_concurrently
from quayside.sources.tables import Namespace, Table

# Reasons for retaining a run, in priority order. The first one that applies is reported.
RUN_RETENTION_REASONS = ("recent", "checkpoint", "newest", "stamped", "ancestor")


class AuditArchive:
    """Archive tables for a ledger's ``runs`` and ``messages``, with the same columns as the live tables."""

    def __init__(self, ledger: Ledger, namespace: Namespace):
        self._ledger = ledger
        self.runs = namespace.table("etl_task_archive").create(ETL_TASK_SCHEMA)
        self.messages = namespace.table("etl_message_log_archive").create(
            ETL_MESSAGE_LOG_SCHEMA
        )

    def move_older_than(self, cutoff: datetime, target_rows: DataFrame) -> DataFrame:
        """Archive expired rows and report each row's ``archived`` flag and retention reason (``kept_as``).

        A run is retained if it started at or after the cutoff, is its source's checkpoint or latest run, is
        referenced by ``target_rows``, or is an ancestor of such a run. A message is retained if it was logged at
        or after the cutoff, has the highest key, or belongs to a retained run. Rows are copied before they are
        deleted, so an interruption loses no data, and a rerun does not archive duplicates.
        """
        ledger = self._ledger
        log_table = self._ledger.log.table
        retained_runs = checkpoint_rows(
            _select_retained_runs(ledger.runs(), target_rows, cutoff)
        )
        retained_messages = checkpoint_rows(
            _select_retained_messages(log_table.read(), retained_runs, cutoff)
        )
        run_concurrently(
            ledger.spark,
            lambda: _archive_expired_rows(
                ledger.etl_task, retained_runs, self.runs, "task_key"
            ),
            lambda: _archive_expired_rows(
                log_table, retained_messages, self.messages, "message_log_key"
            ),
        )
        run_concurrently(
            ledger.spark,
            lambda: ledger.keep_only(retained_runs),
            lambda: log_table.rewrite(
                lambda df: df.join(retained_messages, "message_log_key", "left_semi")
            ),
        )
        run_report = _build_archive_report(
            "run", ledger.etl_task, self.runs, retained_runs
        )
        return run_report.union(
            _build_archive_report(
                "message", log_table, self.messages, retained_messages
            )
        )


def _select_retained_runs(
    runs: DataFrame, target_rows: DataFrame, cutoff: datetime
) -> DataFrame:
    runs_by_reason = [
        runs.filter(F.col("execution_start_date") >= timestamp_ntz_literal(cutoff)),
        get_last_successful_runs(runs, SOURCE_COLUMNS),
        runs.groupBy(*SOURCE_COLUMNS).agg(F.max("task_key").alias("task_key")),
        target_rows.select(
            F.explode(F.array("insert_task_key", "etl_task_key")).alias("task_key")
        ),
    ]
    ranked = union_all(
        [
            df.select("task_key", F.lit(rank).alias("rank"))
            for rank, df in enumerate(runs_by_reason)
        ]
    )
    reason_ranks = checkpoint_rows(
        ranked.groupBy("task_key").agg(F.min("rank").alias("rank"))
    )
    parent_edges = runs.select("task_key", parse_task_key("parent_task_key")).toDF(
        "node", "parent"
    )
    retained_keys = with_ancestors(
        reason_ranks.select(F.col("task_key").alias("node")), parent_edges
    ).toDF("task_key")
    retention_reason = F.coalesce(
        F.get(F.lit(list(RUN_RETENTION_REASONS)), "rank"),
        F.lit(RUN_RETENTION_REASONS[-1]),
    ).alias("kept_as")
    return retained_keys.join(reason_ranks, "task_key", "left").select(
        "task_key", retention_reason
    )


def _select_retained_messages(
    messages: DataFrame, retained_runs: DataFrame, cutoff: datetime
) -> DataFrame:
    retention_reason = (
        F.when(F.col("message_date") >= timestamp_ntz_literal(cutoff), "recent")
        .when(
            F.col("message_log_key") == get_max_key(messages, "message_log_key"),
            "newest",
        )
        .when(F.isnotnull("kept_as"), "run")
    )
    return (
        lookup(messages, retained_runs, ["task_key"])
        .select("message_log_key", retention_reason.alias("kept_as"))
        .dropna()
    )


def _archive_expired_rows(
    live: Table, retained: DataFrame, archive: Table, key: str
) -> None:
    archive.append(
        live.read()
        .join(retained, key, "left_anti")
        .join(archive.read(), key, "left_anti")
    )


def _build_archive_report(
    kind: str, live: Table, archive: Table, retained: DataFrame
) -> DataFrame:
    key = retained.columns[0]
    all_keys = union_all(
        [
            table.read().select(key, F.lit(table is archive).alias("archived"))
            for table in (live, archive)
        ]
    )
    report = all_keys.join(retained, key, "left").withColumnRenamed(key, "row_key")
    return report.select(F.lit(kind).alias("kind"), "row_key", "archived", "kept_as")
