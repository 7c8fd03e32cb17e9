"""CLI command that runs a predefined query from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.catalog import QUERIES
from quayside.cli.arguments import (
    Arguments,
    Commands,
    add_group,
    with_data,
    with_output,
)


def add_commands(commands: Commands) -> None:
    """Register the ``query`` command group, with one subcommand per catalog query."""
    jobs = add_group(
        commands,
        "query",
        "Run a ready-made report, or try a load out in a scratch warehouse.",
    )
    for name, query in QUERIES.items():
        parser = jobs.add_parser(name, help=query.__doc__, description=query.__doc__)
        parser.set_defaults(run=_run_report, query=query)
        with_data(parser)
        with_output(parser)


def _run_report(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return arguments.query(spark, arguments.data)
