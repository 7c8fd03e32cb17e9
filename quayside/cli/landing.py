"""CLI commands that validate and ingest files from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.cli import arguments as shared
from quayside.cli.arguments import Arguments, Commands, Parser, add_command, add_group
from quayside.landing.invoices import filter_invoice_files, load_invoices
from quayside.plans import landing_setup
from quayside.plans.landing_audited import load_new_from_folder
from quayside.plans.landing_loads import LandingLoader
from quayside.sources.files import list_files, read_files, read_landing_folder


def add_commands(commands: Commands) -> None:
    """Register the ``landing`` command group."""
    jobs = add_group(
        commands, "landing", "Check, describe and load a folder of landed JSON files."
    )
    add_command(
        jobs,
        "validate",
        _validate,
        _add_landing_arguments,
        shared.with_warehouse,
        shared.with_output,
    )
    add_command(
        jobs, "discover", _discover_schema, _add_landing_arguments, shared.with_output
    )
    add_command(jobs, "ddl", _write_ddl, _add_landing_arguments).add_argument(
        "script", help="the text file to write"
    )
    add_command(
        jobs, "provision", _provision, _add_landing_arguments, shared.with_warehouse
    )
    add_command(jobs, "stage", _stage, _add_landing_arguments, shared.with_warehouse)
    add_command(jobs, "append", _append, _add_landing_arguments, shared.with_warehouse)
    add_command(jobs, "merge", _merge, _add_landing_arguments, shared.with_warehouse)
    add_command(
        jobs,
        "load-new",
        _load_incremental,
        _add_landing_arguments,
        shared.with_ledger,
        shared.with_time,
        shared.with_output,
    )
    invoices_parser = add_command(
        jobs, "invoices", _load_invoices, shared.with_warehouse
    )
    invoices_parser.add_argument("root", help="the landing folder")
    shared.add_table_option(invoices_parser, "dw.core.invoices")


def _add_landing_arguments(parser: Parser) -> None:
    parser.add_argument(
        "root", help="the landing folder, which holds a folder per entity"
    )
    parser.add_argument(
        "--skip-bad-files",
        action="store_true",
        help="go on when a file cannot be loaded",
    )
    shared.add_layer_options(parser)
    shared.with_partitions(parser)


def _validate(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Validate every file and quarantine those that cannot be loaded."""
    warehouse = shared.get_warehouse(spark, arguments)
    layers = shared.get_layers(arguments)
    return landing_setup.validate_folder(
        warehouse, arguments.root, layers, skip_bad_files=arguments.skip_bad_files
    )


def _discover_schema(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Discover each entity's schema and list its columns in order."""
    return landing_setup.discover_schemas(
        spark, arguments.root, skip_bad_files=arguments.skip_bad_files
    )


def _write_ddl(spark: SparkSession, arguments: Arguments) -> None:
    """Write the DDL script for each entity's target and staging tables."""
    layers = shared.get_layers(arguments)
    landing_setup.export_ddl(
        spark,
        arguments.root,
        arguments.script,
        layers,
        skip_bad_files=arguments.skip_bad_files,
    )


def _provision(spark: SparkSession, arguments: Arguments) -> None:
    """Create empty target and staging tables for each entity, replacing any existing ones."""
    warehouse = shared.get_warehouse(spark, arguments)
    layers = shared.get_layers(arguments)
    landing_setup.provision_tables(
        warehouse, arguments.root, layers, skip_bad_files=arguments.skip_bad_files
    )


def _stage(spark: SparkSession, arguments: Arguments) -> None:
    """Overwrite the staging tables with all landed records."""
    _create_loader(spark, arguments).stage(read_landing_folder(spark, arguments.root))


def _append(spark: SparkSession, arguments: Arguments) -> None:
    """Append all records to the target tables, evolving their schemas for new fields."""
    _create_loader(spark, arguments).append(read_landing_folder(spark, arguments.root))


def _merge(spark: SparkSession, arguments: Arguments) -> None:
    """Stage the records and upsert the latest version of each into the target tables."""
    _create_loader(spark, arguments).merge_folder(arguments.root)


def _load_incremental(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Merge only the files landed since the last load, recording one ledger run per entity."""
    loader = _create_loader(spark, arguments)
    ledger = shared.get_ledger(spark, arguments)
    return load_new_from_folder(loader, ledger, arguments.root, arguments.at)


def _load_invoices(spark: SparkSession, arguments: Arguments) -> None:
    """Overwrite the typed invoice table and its report of values that failed type conversion."""
    warehouse, (*namespace, name) = (
        shared.get_warehouse(spark, arguments),
        arguments.table,
    )
    fact_table = warehouse.table(*namespace, name)
    error_table = warehouse.table(*namespace, f"{name}_unconverted")
    load_invoices(
        read_files(
            arguments.root, filter_invoice_files(list_files(spark, arguments.root))
        ),
        fact_table,
        error_table,
    )


def _create_loader(spark: SparkSession, arguments: Arguments) -> LandingLoader:
    warehouse = shared.get_warehouse(spark, arguments)
    layers = shared.get_layers(arguments)
    return LandingLoader(
        warehouse,
        layers,
        skip_bad_files=arguments.skip_bad_files,
        n_partitions=arguments.partitions,
    )
