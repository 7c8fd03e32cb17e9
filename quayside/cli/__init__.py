"""The ``quayside`` command-line interface. Each command module registers a group of related subcommands."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.audit.requests import FAILURE
from quayside.cli import audit, landing, loads, reports, streams
from quayside.cli.arguments import assignment
from quayside.landing.records import InvalidLandingFileError
from quayside.plans.steps import InvalidRequest
from quayside.session import build_session

MAX_DISPLAY_ROWS = 20


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to a handler taking the session and parsed arguments."""
    parser = argparse.ArgumentParser(
        prog="quayside", description="Warehouse loading on Spark."
    )
    parser.add_argument(
        "--conf",
        type=assignment,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(
        title="commands", required=True, metavar="COMMAND"
    )
    for module in (landing, audit, loads, streams, reports):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    args = build_parser().parse_args(argv)
    spark = build_session(settings=dict(args.conf))
    try:
        result = args.run(spark, args)
    except (InvalidLandingFileError, InvalidRequest) as error:
        print(f"quayside: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery) and args.interval:
        # A second streaming query lists the watched directory, so wait on any query to surface its failure too.
        spark.streams.awaitAnyTermination()
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    elif isinstance(result, dict):
        print(json.dumps(result, ensure_ascii=False))
        return int(result["Status"] == FAILURE)
    return 0
