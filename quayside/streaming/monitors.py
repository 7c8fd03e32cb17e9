"""Streaming monitors for the run ledger and the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.audit.messages import FAILURE_TYPE
from quayside.audit.runs import parse_task_key
from quayside.functions.times import seconds_between, start_of_hour
from quayside.operators.merge import merge_latest
from quayside.schemas import to_schema_ddl
from quayside.sources.tables import Partitioning, Table
from quayside.streaming.options import ROCKSDB_STATE_SETTINGS, StreamOptions

_COMPLETIONS_SCHEMA = {
    "call_id": "bigint",
    "task_key": "bigint",
    "task_name": "string",
    "execution_start_date": "timestamp_ntz",
    "called_at": "timestamp_ntz",
    "seconds": "double",
}


def stream_run_completions(
    starts_df: DataFrame,
    calls_df: DataFrame,
    folder: str,
    options: StreamOptions,
    *,
    max_hours: int = 24,
    n_salts: int = 1024,
) -> StreamingQuery:
    """Append to ``folder`` each distinct close call made within ``max_hours`` of its run's start.

    Either side of the stream-stream join may arrive first, with any delay, so both are kept in state.
    Calls are salted across ``n_salts`` keys to avoid skew if a caller keeps retrying with new IDs. Like
    the number of state partitions, ``n_salts`` must not change across restarts. A run's start is
    replicated only to the salts its calls use, so a large ``n_salts`` adds no overhead.
    """
    salt = F.pmod(F.hash("call_id"), n_salts).alias("salt")
    salted_calls_df = calls_df.select(
        "call_id", parse_task_key("task_key").alias("task_key"), "called_at", salt
    )
    salted_calls_df = salted_calls_df.filter("task_key IS NOT NULL")
    used_salts_df = salted_calls_df.select("task_key", "salt").distinct()
    salted_starts_df = starts_df.select(
        "task_key", "task_name", "execution_start_date"
    ).join(used_salts_df, "task_key")
    elapsed_seconds = seconds_between(F.col("execution_start_date"), F.col("called_at"))
    completions_df = (
        salted_starts_df.join(salted_calls_df.distinct(), ["task_key", "salt"])
        .filter(elapsed_seconds.between(0, 3600 * max_hours))
        .withColumn("seconds", elapsed_seconds.cast("double"))
        .select(*_COMPLETIONS_SCHEMA)
    )
    writer = completions_df.writeStream.format("parquet").option("path", folder)
    return options.start(starts_df.sparkSession, writer, ROCKSDB_STATE_SETTINGS)


def read_completed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the run completions written by :func:`stream_run_completions`."""
    return spark.read.schema(to_schema_ddl(_COMPLETIONS_SCHEMA)).parquet(folder)


def stream_failure_counts(
    messages_df: DataFrame, counts_table: Table, options: StreamOptions
) -> StreamingQuery:
    """Upsert failure counts per clock hour and task name into ``counts_table``, partitioned by month.

    Each batch emits the updated totals for the affected hours, so replaying it is idempotent.
    """
    keys = ["hour_start", "task_name"]
    totals_df = (
        messages_df.filter(F.col("message_type") == FAILURE_TYPE)
        .withColumn("hour_start", start_of_hour(F.col("message_date")))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_messages"),
            F.max("message_date").alias("last_message_date"),
        )
    )
    month_partitioning = Partitioning(
        "month", F.year("hour_start") * 100 + F.month("hour_start")
    )
    counts_table.create(dict(totals_df.dtypes), partitioning=month_partitioning)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df, months = counts_table.place(batch_df)
        counts_table.rewrite(
            lambda existing_df: merge_latest(
                existing_df, updates_df, keys, ["n_messages"]
            ),
            months,
        )

    writer = totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return options.start(messages_df.sparkSession, writer, ROCKSDB_STATE_SETTINGS)
