"""CLI commands that run the Structured Streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.cli import arguments as shared
from quayside.cli.arguments import (
    Arguments,
    Commands,
    Parser,
    add_command,
    add_group,
    table_name,
)
from quayside.schemas import (
    CLOSE_CALLS_SCHEMA,
    ETL_MESSAGE_LOG_SCHEMA,
    ETL_TASK_SCHEMA,
    SOURCE_CHANGES_SCHEMA,
)
from quayside.sources.datasets import read_parquet_stream
from quayside.streaming import landing, monitors
from quayside.streaming.audited import AuditedAppendSink
from quayside.streaming.latest import LatestStateSink
from quayside.streaming.options import StreamOptions


def add_commands(commands: Commands) -> None:
    """Register the ``stream`` command group."""
    jobs = add_group(commands, "stream", "Follow a folder as files arrive in it.")
    add_command(
        jobs,
        "fields",
        _stream_fields,
        _add_stream_arguments,
        _add_folder_argument,
        _add_notifications_option,
    )
    add_command(
        jobs,
        "records",
        _stream_records,
        _add_stream_arguments,
        _add_folder_argument,
        _add_notifications_option,
    )
    append_parser = add_command(
        jobs,
        "append",
        _append,
        _add_stream_arguments,
        _add_table_argument,
        shared.with_ledger,
    )
    append_parser.add_argument(
        "--source",
        type=table_name,
        required=True,
        help="what the ledger calls the feed",
    )
    add_command(
        jobs,
        "upsert",
        _stream_upserts,
        _add_stream_arguments,
        _add_table_argument,
        shared.with_warehouse,
        shared.with_partitions,
    )
    completions_parser = add_command(
        jobs,
        "completions",
        _stream_completions,
        _add_stream_arguments,
        _add_folder_argument,
    )
    completions_parser.add_argument(
        "--calls", required=True, metavar="FOLDER", help="where close calls arrive"
    )
    add_command(
        jobs,
        "failure-counts",
        _stream_failure_counts,
        _add_stream_arguments,
        _add_table_argument,
        shared.with_warehouse,
    )


def _add_stream_arguments(parser: Parser) -> None:
    parser.add_argument("inbox", help="the folder that input files arrive in")
    parser.add_argument(
        "--checkpoint", required=True, metavar="FOLDER", help="where progress is saved"
    )
    parser.add_argument(
        "--interval",
        help="keep running at this pace, such as '1 minute'; else stop when caught up",
    )


def _add_folder_argument(parser: Parser) -> None:
    parser.add_argument("folder", help="the Parquet folder to append to")


def _add_notifications_option(parser: Parser) -> None:
    parser.add_argument(
        "--notifications",
        metavar="FOLDER",
        help="where listings of new files arrive, if anywhere",
    )


def _add_table_argument(parser: Parser) -> None:
    parser.add_argument(
        "table", type=table_name, help="the table to keep, as DATABASE.SCHEMA.TABLE"
    )


def _stream_fields(spark: SparkSession, arguments: Arguments) -> StreamingQuery:
    """Discover each entity's fields as JSON files land, emitting each field once."""
    return landing.stream_discover_fields(
        _read_landing_stream(spark, arguments),
        arguments.folder,
        _get_stream_options(arguments),
    )


def _stream_records(spark: SparkSession, arguments: Arguments) -> StreamingQuery:
    """Parse landed JSON files into records and quarantine invalid files."""
    return landing.stream_landing_records(
        _read_landing_stream(spark, arguments),
        arguments.folder,
        _get_stream_options(arguments),
    )


def _append(spark: SparkSession, arguments: Arguments) -> StreamingQuery:
    """Append incoming changes to a table with audit columns, recording one ledger run per micro-batch."""
    ledger = shared.get_ledger(spark, arguments)
    warehouse = shared.get_warehouse(spark, arguments)
    sink = AuditedAppendSink(
        ledger, warehouse, arguments.source, arguments.table, SOURCE_CHANGES_SCHEMA
    )
    return sink.start(
        read_parquet_stream(spark, arguments.inbox, SOURCE_CHANGES_SCHEMA),
        _get_stream_options(arguments),
    )


def _stream_upserts(spark: SparkSession, arguments: Arguments) -> StreamingQuery:
    """Upsert incoming changes to maintain the latest state of each source row."""
    sink = LatestStateSink(
        *shared.resolve_table(spark, arguments), n_partitions=arguments.partitions
    )
    return sink.start(
        read_parquet_stream(spark, arguments.inbox, SOURCE_CHANGES_SCHEMA),
        _get_stream_options(arguments),
    )


def _stream_completions(spark: SparkSession, arguments: Arguments) -> StreamingQuery:
    """Join the stream of run starts to the stream of close calls."""
    starts_df = read_parquet_stream(spark, arguments.inbox, ETL_TASK_SCHEMA)
    calls_df = read_parquet_stream(spark, arguments.calls, CLOSE_CALLS_SCHEMA)
    return monitors.stream_run_completions(
        starts_df, calls_df, arguments.folder, _get_stream_options(arguments)
    )


def _stream_failure_counts(spark: SparkSession, arguments: Arguments) -> StreamingQuery:
    """Maintain hourly failure counts from incoming log messages."""
    messages_df = read_parquet_stream(spark, arguments.inbox, ETL_MESSAGE_LOG_SCHEMA)
    counts_table = shared.get_warehouse(spark, arguments).table(*arguments.table)
    return monitors.stream_failure_counts(
        messages_df, counts_table, _get_stream_options(arguments)
    )


def _read_landing_stream(spark: SparkSession, arguments: Arguments) -> DataFrame:
    if arguments.notifications:
        return landing.read_notified_files_stream(
            spark, arguments.inbox, arguments.notifications
        )
    return landing.read_landing_stream(
        spark, arguments.inbox, _get_stream_options(arguments)
    )


def _get_stream_options(arguments: Arguments) -> StreamOptions:
    return StreamOptions(arguments.checkpoint, arguments.interval)
