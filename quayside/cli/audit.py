"""CLI commands that maintain the audit ledger, from queued calls or one scheduler step at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.audit.requests import build_run_contexts
from quayside.audit.stamps import count_rows_by_task
from quayside.cli import arguments as shared
from quayside.cli.arguments import (
    Arguments,
    Commands,
    Parser,
    add_command,
    add_group,
    assignment,
)
from quayside.plans.steps import StepResult, LoadSteps, run_sql_step
from quayside.sources.datasets import read_dataset


def add_commands(commands: Commands) -> None:
    """Register the ``audit`` and ``step`` command groups."""
    jobs = add_group(
        commands, "audit", "Set up the ledger, and work off queues of calls to it."
    )
    add_command(jobs, "setup", _setup, shared.with_ledger).add_argument(
        "--replace", action="store_true", help="start again with empty tables"
    )
    add_command(jobs, "import", _import_history, shared.with_ledger, shared.with_data)
    queue_options = (shared.with_ledger, shared.with_data, shared.with_output)
    add_command(jobs, "start", _start_queued_runs, *queue_options, shared.with_time)
    add_command(jobs, "end", _end_queued_runs, *queue_options)
    add_command(jobs, "log", _log_queued_failures, *queue_options)
    add_command(jobs, "compact", _compact, shared.with_ledger)
    add_command(jobs, "runs", _runs, shared.with_ledger, shared.with_output)
    add_command(
        jobs, "messages", _read_messages, shared.with_ledger, shared.with_output
    )

    steps = add_group(commands, "step", "Run one step of one load, and answer in JSON.")
    step_options = (shared.with_ledger, shared.with_time, _add_values_argument)
    add_command(steps, "start", _start_run, *step_options)
    add_command(steps, "sql", _run_sql, _add_statement_argument, _add_values_argument)
    end_parser = add_command(steps, "end", _end_run, *step_options)
    end_parser.add_argument(
        "--end-version",
        type=int,
        default=0,
        help="the change version that the run reached",
    )
    add_command(steps, "fail", _log_failure, *step_options)
    load_parser = add_command(steps, "load", _run_load, *step_options)
    load_parser.add_argument(
        "--statements",
        required=True,
        metavar="FOLDER",
        help="where the statement file is looked for",
    )
    load_parser.add_argument(
        "--version-column",
        help="the destination's change version, for a load by version",
    )


def _add_statement_argument(parser: Parser) -> None:
    parser.add_argument("statement", help="the file that holds the statement")


def _add_values_argument(parser: Parser) -> None:
    parser.add_argument(
        "values",
        type=assignment,
        nargs="*",
        metavar="NAME=VALUE",
        help="the step's arguments",
    )


def _setup(spark: SparkSession, arguments: Arguments) -> None:
    """Create the ledger and message log, preserving existing history unless --replace is set."""
    shared.get_ledger(spark, arguments).create(replace=arguments.replace)


def _import_history(spark: SparkSession, arguments: Arguments) -> None:
    """Import audit history from etl_task and etl_message_log."""
    ledger = shared.get_ledger(spark, arguments)
    ledger.import_history(read_dataset(spark, arguments.data, "etl_task"))
    ledger.log.import_history(read_dataset(spark, arguments.data, "etl_message_log"))


def _start_queued_runs(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Start a run for each valid row in run_requests and return the run contexts."""
    requests_df = read_dataset(spark, arguments.data, "run_requests")
    counts_df = _read_target_counts(spark, arguments)
    return build_run_contexts(
        shared.get_ledger(spark, arguments).start_runs(
            requests_df, counts_df, arguments.at
        )
    )


def _end_queued_runs(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """End the runs in close_calls using row counts from target_rows, and return a result per call."""
    calls_df = read_dataset(spark, arguments.data, "close_calls")
    return shared.get_ledger(spark, arguments).end_runs(
        calls_df, _read_target_counts(spark, arguments)
    )


def _log_queued_failures(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Append failure_calls to the message log and return a result per call."""
    return shared.get_ledger(spark, arguments).log.log_failures(
        read_dataset(spark, arguments.data, "failure_calls")
    )


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact small files in the audit tables."""
    shared.get_ledger(spark, arguments).compact()


def _runs(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Read the runs recorded in the ledger."""
    return shared.get_ledger(spark, arguments).etl_task.read()


def _read_messages(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Read the message log."""
    return shared.get_ledger(spark, arguments).log.read()


def _start_run(spark: SparkSession, arguments: Arguments) -> StepResult:
    """Start a run and return its task key and CDC window."""
    return _create_load_steps(spark, arguments).start_run(
        dict(arguments.values), arguments.at
    )


def _run_sql(spark: SparkSession, arguments: Arguments) -> StepResult:
    """Run a stored SQL statement with named parameters."""
    return run_sql_step(spark, arguments.statement, dict(arguments.values))


def _end_run(spark: SparkSession, arguments: Arguments) -> StepResult:
    """End a run and record its destination row counts."""
    return _create_load_steps(spark, arguments).end_run(
        dict(arguments.values), arguments.at, end_version=arguments.end_version
    )


def _log_failure(spark: SparkSession, arguments: Arguments) -> StepResult:
    """Log a failure message for a run."""
    return _create_load_steps(spark, arguments).log_failure(
        dict(arguments.values), arguments.at
    )


def _run_load(spark: SparkSession, arguments: Arguments) -> StepResult:
    """Start a run, execute its SQL statement, then end the run or log its failure."""
    steps = _create_load_steps(spark, arguments)
    request = dict(arguments.values)
    return steps.run_load(
        request,
        arguments.statements,
        at=arguments.at,
        version_column=arguments.version_column,
    )


def _read_target_counts(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return count_rows_by_task(read_dataset(spark, arguments.data, "target_rows"))


def _create_load_steps(spark: SparkSession, arguments: Arguments) -> LoadSteps:
    return LoadSteps(
        shared.get_warehouse(spark, arguments), shared.get_ledger(spark, arguments)
    )
