"""Streaming ingestion of landed files, read as ``(source_file, landed_at, payload)`` rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.landing.records import FILE_COLUMNS, parse_documents, unwrap_records
from quayside.landing.schema import get_distinct_fields
from quayside.operators.materialize import checkpoint_with_metrics
from quayside.schemas import FILE_LISTING_SCHEMA, to_schema_ddl
from quayside.session import new_work_folder
from quayside.sources.datasets import read_parquet_stream
from quayside.sources.files import list_files, read_files
from quayside.sources.locations import Location
from quayside.streaming.options import StreamOptions

# Landed files are mostly small, so pack many into each task.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}

_UNWRAPPED_SCHEMA = {
    "entity": "string",
    "source_file": "string",
    "landed_at": "timestamp_ntz",
    "record_key": "string",
    "fields": "map<string,string>",
    "reason": "string",
    "payload": "string",
    "outcome": "string",
}


def read_notified_files_stream(
    spark: SparkSession, root: str, notification_folder: str
) -> DataFrame:
    """Stream the landed files named in the listings that arrive in ``notification_folder``.

    The landing folder is never listed, so the cost of a batch does not grow with the number of earlier files.
    """
    return read_files(
        root, read_parquet_stream(spark, notification_folder, FILE_LISTING_SCHEMA)
    )


def read_landing_stream(
    spark: SparkSession, root: str, options: StreamOptions
) -> DataFrame:
    """Stream new files from a landing folder, reading each in full exactly once, regardless of name, size or age.

    No external notifications are needed: this lists the whole folder and writes its own notifications next to
    the checkpoint. It lists once immediately and, if ``options`` has an interval, keeps polling in a separate
    query until that is stopped through ``spark.streams``. Producers should stage files elsewhere and move them
    in once complete.
    """
    notification_folder = f"{options.checkpoint.rstrip('/')}-announced"
    Location(spark, notification_folder).make_folder()

    def notify_new_files(*_: object) -> None:
        notified_df = spark.read.schema(to_schema_ddl(FILE_LISTING_SCHEMA)).parquet(
            notification_folder
        )
        unseen_df = list_files(spark, root).join(
            notified_df, "source_file", "left_anti"
        )
        new_files_df, metrics = checkpoint_with_metrics(unseen_df, n=F.count("*"))
        if metrics["n"]:
            new_files_df.hint("rebalance").write.mode("append").parquet(
                notification_folder
            )

    notify_new_files()
    if options.interval:
        timer_df = (
            spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .option("numPartitions", 1)
            .load()
        )
        polling_options = StreamOptions(
            new_work_folder(spark, "listing"), options.interval
        )
        polling_options.start(
            spark, timer_df.writeStream.foreachBatch(notify_new_files)
        )
    return read_notified_files_stream(spark, root, notification_folder)


def stream_discover_fields(
    files_df: DataFrame, folder: str, options: StreamOptions
) -> StreamingQuery:
    """Append each ``(entity, field)`` to ``folder`` the first time it is seen. The state is one row per pair."""
    fields_df = get_distinct_fields(
        unwrap_records(parse_documents(files_df, names_only=True))
    ).filter("field IS NOT NULL")
    return options.start(
        files_df.sparkSession,
        fields_df.writeStream.format("parquet").option("path", folder),
        _SMALL_FILE_SETTINGS,
    )


def read_discovered_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``(entity, field)`` pairs written by :func:`stream_discover_fields`."""
    return spark.read.schema("entity string, field string").parquet(folder)


def stream_landing_records(
    files_df: DataFrame, folder: str, options: StreamOptions
) -> StreamingQuery:
    """Append parsed records to ``folder`` and quarantine invalid files with their rejection reason.

    Records and quarantined files are two partitions of one sink, so each batch commits both atomically.
    """
    outcome = F.when(F.isnotnull("reason"), "quarantine").when(
        F.isnotnull("record_key"), "record"
    )
    parsed_df = unwrap_records(parse_documents(files_df), keep_files=True).withColumn(
        "outcome", outcome
    )
    writer = (
        parsed_df.filter("outcome IS NOT NULL")
        .select(*_UNWRAPPED_SCHEMA)
        .writeStream.format("parquet")
        .partitionBy("outcome")
    )
    return options.start(
        files_df.sparkSession, writer.option("path", folder), _SMALL_FILE_SETTINGS
    )


def read_landed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by :func:`stream_landing_records`."""
    return _stored(spark, folder, "record").select(
        *FILE_COLUMNS, "record_key", "fields", F.size("fields").alias("n_fields")
    )


def read_quarantined_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the invalid files quarantined by :func:`stream_landing_records`."""
    return _stored(spark, folder, "quarantine").select(
        *FILE_COLUMNS, "reason", "payload"
    )


def _stored(spark: SparkSession, folder: str, outcome: str) -> DataFrame:
    return (
        spark.read.schema(to_schema_ddl(_UNWRAPPED_SCHEMA))
        .parquet(folder)
        .filter(F.col("outcome") == outcome)
    )
