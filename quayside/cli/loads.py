"""CLI commands that load and maintain warehouse tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.audit.archive import AuditArchive
from quayside.audit.runs import filter_failed_runs
from quayside.calendars.dimension import DEFAULT_CALENDAR, Calendar
from quayside.cli import arguments as shared
from quayside.cli.arguments import (
    Arguments,
    Commands,
    Parser,
    add_command,
    add_group,
    assignment,
)
from quayside.operators.merge import update_where
from quayside.plans.audited import ChangeLoader
from quayside.plans.batches import run_batches
from quayside.plans.downstream import load_downstream
from quayside.plans.export import export_target
from quayside.plans.keyed_merge import KeyedMerge
from quayside.plans.rollback import Rollback
from quayside.plans.row_history import RowHistory
from quayside.plans.statement_queue import run_statement_queue
from quayside.plans.surrogate_keys import SurrogateKeyTable, get_distinct_source_rows
from quayside.sources.datasets import read_dataset

_DEFAULT_TARGET = "dw.core.target_rows"

_MODES = {
    "append": ChangeLoader.append,
    "resume": ChangeLoader.resume,
    "upsert": ChangeLoader.upsert,
    "on-named-keys": ChangeLoader.upsert_on_named_keys,
    "by-version": ChangeLoader.upsert_by_version,
    "reload": ChangeLoader.reload,
    "batches": run_batches,
}


def add_commands(commands: Commands) -> None:
    """Register the change feed load, table maintenance and date dimension commands."""
    load_parser = add_command(
        commands,
        "load",
        _load,
        _add_target_options,
        shared.with_data,
        shared.with_time,
        shared.with_output,
    )
    load_parser.add_argument("mode", choices=_MODES, help="how the changes are applied")
    for name, handler in (
        ("load-downstream", _load_downstream),
        ("load-statements", _load_statements),
    ):
        add_command(
            commands,
            name,
            handler,
            _add_target_options,
            shared.with_data,
            shared.with_time,
            shared.with_output,
        )

    jobs = add_group(
        commands, "target", "Maintain the stamped target that the audited loads fill."
    )
    add_command(
        jobs, "import", _import_target_rows, _add_target_options, shared.with_data
    )
    add_command(jobs, "rollback", _rollback, _add_target_options, shared.with_output)
    add_command(jobs, "export", _export, _add_target_options).add_argument(
        "folder", help="a new folder for the files"
    )
    add_command(jobs, "compact", _compact, _add_target_options)
    archive_parser = add_command(
        jobs, "archive-audit", _archive_audit, _add_target_options, shared.with_output
    )
    archive_parser.add_argument(
        "cutoff", type=datetime.fromisoformat, help="everything from this time on stays"
    )
    update_parser = add_command(jobs, "update", _update, _add_target_options)
    update_parser.add_argument(
        "--where",
        required=True,
        metavar="SQL",
        help="the condition that rows must meet",
    )
    update_parser.add_argument(
        "assignments",
        type=assignment,
        nargs="+",
        metavar="COLUMN=SQL",
        help="the new values",
    )

    feed_options = (shared.with_warehouse, shared.with_data)
    merge_parser = add_command(
        commands,
        "keyed-merge",
        _merge_by_key,
        *feed_options,
        shared.with_partitions,
        shared.with_output,
    )
    shared.add_table_option(merge_parser, "dw.core.merged_rows")
    history_parser = add_command(
        commands, "history", _merge_history, *feed_options, shared.with_partitions
    )
    shared.add_table_option(history_parser, "dw.core.row_history")
    keys_parser = add_command(
        commands, "surrogate-keys", _assign_surrogate_keys, *feed_options
    )
    keys_parser.add_argument("load_number", type=int, help="recorded with each new key")
    shared.add_table_option(keys_parser, "dw.core.surrogate_keys")

    calendar_parser = add_command(
        commands, "calendar", _write_date_dimension, shared.with_warehouse
    )
    shared.add_table_option(calendar_parser, "dw.core.dim_date")
    calendar_parser.add_argument(
        "--start",
        type=date.fromisoformat,
        default=DEFAULT_CALENDAR.start,
        help="the first day",
    )
    calendar_parser.add_argument(
        "--end",
        type=date.fromisoformat,
        default=DEFAULT_CALENDAR.end,
        help="the day after the last",
    )
    calendar_parser.add_argument(
        "--literal-holidays",
        action="store_true",
        help="let no holiday move from year to year",
    )

    superseded_parser = add_command(
        commands, "superseded", _list_superseded_snapshots, shared.with_warehouse
    )
    shared.add_table_option(superseded_parser, f"{_DEFAULT_TARGET}_stored")


def _add_target_options(parser: Parser) -> None:
    shared.with_ledger(parser)
    shared.with_partitions(parser)
    shared.add_table_option(parser, _DEFAULT_TARGET)


def _load(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run the audited loads in run_requests against source_changes."""
    loader, (requests_df, changes_df) = _create_loader(
        spark, arguments
    ), _read_requests_and_changes(spark, arguments)
    loader.ledger.set_aside_invalid(requests_df, arguments.at)
    return _MODES[arguments.mode](loader, requests_df, changes_df, arguments.at)


def _load_downstream(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run the warehouse-to-warehouse loads in run_requests, layer by layer."""
    return load_downstream(
        _create_loader(spark, arguments),
        read_dataset(spark, arguments.data, "run_requests"),
        arguments.at,
    )


def _load_statements(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Execute the statement in sql_files for each request in run_requests; rerun with the same --at to retry failures."""
    loader, (requests_df, changes_df) = _create_loader(
        spark, arguments
    ), _read_requests_and_changes(spark, arguments)
    inputs = {"source_changes": changes_df, "target_rows": loader.target.read()}
    return run_statement_queue(
        loader,
        requests_df,
        read_dataset(spark, arguments.data, "sql_files"),
        inputs,
        arguments.at,
    )


def _merge_history(spark: SparkSession, arguments: Arguments) -> None:
    """Merge source_changes into the row version history table."""
    history = RowHistory(
        *shared.resolve_table(spark, arguments), n_partitions=arguments.partitions
    )
    history.merge(read_dataset(spark, arguments.data, "source_changes"))


def _merge_by_key(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Merge source_changes into each destination using the merge keys specified in its request."""
    keyed_merge = KeyedMerge(
        *shared.resolve_table(spark, arguments), n_partitions=arguments.partitions
    )
    return keyed_merge.merge(*_read_requests_and_changes(spark, arguments))


def _assign_surrogate_keys(spark: SparkSession, arguments: Arguments) -> None:
    """Assign surrogate keys to the rows in source_changes that do not have one yet."""
    source_rows_df = get_distinct_source_rows(
        read_dataset(spark, arguments.data, "source_changes")
    )
    SurrogateKeyTable(*shared.resolve_table(spark, arguments)).assign(
        source_rows_df, arguments.load_number
    )


def _import_target_rows(spark: SparkSession, arguments: Arguments) -> None:
    """Overwrite the target table with target_rows."""
    _create_loader(spark, arguments).target.replace(
        read_dataset(spark, arguments.data, "target_rows")
    )


def _rollback(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Quarantine the rows inserted by runs with a logged failure."""
    loader = _create_loader(spark, arguments)
    rollback = Rollback(
        filter_failed_runs(loader.ledger.runs(), loader.ledger.log.read())
    )
    removed_df = rollback.apply(loader.target, loader.quarantine)
    return rollback.report(loader.target.read(), removed_df)


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact small files and purge stale rows from rewritten destinations."""
    _create_loader(spark, arguments).target.compact()


def _archive_audit(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Archive old runs and messages not needed by future loads or by this target's audit columns."""
    loader = _create_loader(spark, arguments)
    namespace = f"{arguments.audit_db}__audit"
    archive = AuditArchive(
        loader.ledger, shared.get_warehouse(spark, arguments).namespace(namespace)
    )
    return archive.move_older_than(arguments.cutoff, loader.target.read())


def _export(spark: SparkSession, arguments: Arguments) -> None:
    """Export all target rows to globally sorted files."""
    export_target(_create_loader(spark, arguments).target.read(), arguments.folder)


def _update(spark: SparkSession, arguments: Arguments) -> None:
    """Update column values in the rows that match a condition."""
    assignments = {
        column: F.expr(sql_expr) for column, sql_expr in arguments.assignments
    }
    _create_loader(spark, arguments).target.rewrite(
        lambda df: update_where(df, F.expr(arguments.where), assignments)
    )


def _write_date_dimension(spark: SparkSession, arguments: Arguments) -> None:
    """Write the date dimension, overwriting any existing table."""
    calendar = Calendar(arguments.start, arguments.end, arguments.literal_holidays)
    calendar.publish(shared.get_warehouse(spark, arguments).table(*arguments.table))


def _list_superseded_snapshots(spark: SparkSession, arguments: Arguments) -> None:
    """Print the snapshot folders that a table no longer references."""
    for folder in (
        shared.get_warehouse(spark, arguments)
        .table(*arguments.table)
        .superseded_folders()
    ):
        print(folder)


def _create_loader(spark: SparkSession, arguments: Arguments) -> ChangeLoader:
    ledger = shared.get_ledger(spark, arguments)
    return ChangeLoader(
        ledger,
        *shared.resolve_table(spark, arguments),
        n_partitions=arguments.partitions,
    )


def _read_requests_and_changes(
    spark: SparkSession, arguments: Arguments
) -> list[DataFrame]:
    return [
        read_dataset(spark, arguments.data, name)
        for name in ("run_requests", "source_changes")
    ]
