"""Setup jobs for a landing folder: file validation, schema discovery, DDL export and table provisioning.

A bad file fails these jobs with an error giving its name and the reason, unless ``skip_bad_files`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.landing.ddl import DEFAULT_LAYERS, Layers, build_create_statements
from quayside.landing.quarantine import Quarantine
from quayside.landing.records import (
    parse_documents,
    get_rejected_documents,
    require_valid_documents,
    unwrap_records,
)
from quayside.landing.schema import order_columns
from quayside.landing.tables import EntityTables
from quayside.operators.materialize import checkpoint_rows
from quayside.sources.files import read_landing_folder
from quayside.sources.locations import Location
from quayside.sources.tables import Warehouse


def validate_folder(
    warehouse: Warehouse,
    root: str,
    layers: Layers = DEFAULT_LAYERS,
    *,
    skip_bad_files: bool = False,
) -> DataFrame:
    """Validate every file, quarantine the bad ones, and return them as ``(source_file, entity, reason)``."""
    rejected_df = checkpoint_rows(
        get_rejected_documents(
            parse_documents(read_landing_folder(warehouse.spark, root), names_only=True)
        )
    )
    Quarantine(warehouse, layers).add(
        rejected_df.withColumn("record_key", F.lit(None).cast("string"))
    )
    if not skip_bad_files:
        require_valid_documents(rejected_df)
    return rejected_df.select("source_file", "entity", "reason")


def discover_schemas(
    spark: SparkSession, root: str, *, skip_bad_files: bool = False
) -> DataFrame:
    """Return the ordered columns of every entity, inferred in a single pass over its files."""
    records = unwrap_records(
        parse_documents(read_landing_folder(spark, root), names_only=True),
        keep_files=True,
    )
    bad_file_col = F.when(F.isnotnull("reason"), F.col("source_file")).alias(
        "source_file"
    )
    fields_and_errors = records.select(
        "entity", "reason", bad_file_col, F.explode_outer("field_names").alias("field")
    ).distinct()
    if not skip_bad_files:
        fields_and_errors = checkpoint_rows(fields_and_errors)
        require_valid_documents(fields_and_errors)
    return order_columns(fields_and_errors)


def export_ddl(
    spark: SparkSession,
    root: str,
    script_path: str,
    layers: Layers = DEFAULT_LAYERS,
    *,
    skip_bad_files: bool = False,
) -> DataFrame:
    """Write the DDL script for all entity tables, overwriting any existing script, and return its statements."""
    statements = build_create_statements(
        discover_schemas(spark, root, skip_bad_files=skip_bad_files), layers
    )
    Location(spark, script_path).write_lines(
        row.ddl for row in statements.orderBy("position").toLocalIterator()
    )
    return statements


def provision_tables(
    warehouse: Warehouse,
    root: str,
    layers: Layers = DEFAULT_LAYERS,
    *,
    skip_bad_files: bool = False,
) -> EntityTables:
    """Create or replace an empty target and stage table for every entity."""
    tables = EntityTables(warehouse, layers)
    tables.provision(
        discover_schemas(warehouse.spark, root, skip_bad_files=skip_bad_files)
    )
    return tables
