"""Shared CLI arguments and helpers that build objects from their parsed values."""

from __future__ import annotations

import argparse
from collections.abc import Callable
from dataclasses import fields
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from quayside.audit.ledger import DEFAULT_DATABASE, Ledger
from quayside.landing.ddl import Layers
from quayside.schemas import ROUTE_COLUMNS, SOURCE_COLUMNS
from quayside.sources.tables import DEFAULT_PARTITIONS, Namespace, Warehouse

Arguments = argparse.Namespace
Commands = argparse._SubParsersAction
Parser = argparse.ArgumentParser


def add_group(commands: Commands, name: str, summary: str) -> Commands:
    """Add a command group and return its subparsers."""
    return commands.add_parser(name, help=summary, description=summary).add_subparsers(
        required=True, metavar="JOB"
    )


def add_command(
    commands: Commands,
    name: str,
    run: Callable[[SparkSession, Arguments], Any],
    *shared: Callable[[Parser], None],
) -> Parser:
    """Add a command with the given shared arguments, using the docstring of ``run`` as its help text."""
    parser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
    parser.set_defaults(run=run)
    for add_arguments in shared:
        add_arguments(parser)
    return parser


def assignment(text: str) -> tuple[str, str]:
    """Parse ``NAME=VALUE``."""
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def table_name(text: str) -> tuple[str, ...]:
    """Parse ``DATABASE.SCHEMA.TABLE``."""
    parts = tuple(text.split(".", 2))
    if len(parts) < 3 or not all(parts):
        raise argparse.ArgumentTypeError(
            f"expected DATABASE.SCHEMA.TABLE, got {text!r}"
        )
    return parts


def add_table_option(parser: Parser, default: str) -> None:
    """Add the ``--table`` option for a fully qualified table name."""
    parser.add_argument(
        "--table", type=table_name, default=default, help="default: %(default)s"
    )


def with_warehouse(parser: Parser) -> None:
    """Add the ``--warehouse`` option for the warehouse root directory."""
    parser.add_argument(
        "--warehouse",
        required=True,
        metavar="FOLDER",
        help="where the tables are stored",
    )


def with_ledger(parser: Parser) -> None:
    """Add the warehouse and audit ledger options."""
    with_warehouse(parser)
    parser.add_argument(
        "--audit-db",
        default=DEFAULT_DATABASE,
        help="the database whose audit schema holds the ledger",
    )
    parser.add_argument(
        "--own-checkpoints",
        action="store_true",
        help="give each destination of a source its own",
    )


def with_data(parser: Parser) -> None:
    """Add the ``--data`` option for the input dataset directory."""
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds each input as <name>.parquet",
    )


def with_time(parser: Parser) -> None:
    """Add the ``--at`` option for the job's as-of timestamp."""
    parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="run as of this time, not now (UTC)",
    )


def with_output(parser: Parser) -> None:
    """Add the ``--output`` option for writing the result to Parquet."""
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )


def with_partitions(parser: Parser) -> None:
    """Add the ``--partitions`` option for the target table's partition count."""
    parser.add_argument(
        "--partitions",
        type=int,
        default=DEFAULT_PARTITIONS,
        help="fixed when the target is created",
    )


def add_layer_options(parser: Parser) -> None:
    """Add the options that configure the landing tables' namespaces."""
    for field in fields(Layers):
        parser.add_argument(
            f"--{field.name.replace('_', '-')}",
            default=field.default,
            help="default: %(default)s",
        )


def get_warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    """Return the warehouse specified by ``--warehouse``."""
    return Warehouse(spark, arguments.warehouse)


def resolve_table(spark: SparkSession, arguments: Arguments) -> tuple[Namespace, str]:
    """Resolve the table argument to a namespace and table name."""
    database, schema, name = arguments.table
    return get_warehouse(spark, arguments).namespace(f"{database}__{schema}"), name


def get_ledger(spark: SparkSession, arguments: Arguments) -> Ledger:
    """Return the configured audit ledger, creating it if it does not exist."""
    checkpoint_by = ROUTE_COLUMNS if arguments.own_checkpoints else SOURCE_COLUMNS
    return Ledger(
        get_warehouse(spark, arguments), arguments.audit_db, checkpoint_by=checkpoint_by
    ).create()


def get_layers(arguments: Arguments) -> Layers:
    """Build the landing layer configuration from the parsed arguments."""
    return Layers(
        **{field.name: getattr(arguments, field.name) for field in fields(Layers)}
    )
