"""Reports on the landed files in an input dataset directory. Invalid files are skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.landing import (
    history,
    invoices,
    nested,
    profiles,
    records,
    renames,
    successors,
)
from quayside.sources.datasets import read_dataset, read_landed_files
from quayside.sources.tables import Warehouse


def landing_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the entities in the landing zone with their file counts, sizes and duplicate counts."""
    return profiles.build_landing_inventory(read_dataset(spark, sf_dir, "landed_files"))


def record_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all landed records in long format, one row per field, without requiring a schema."""
    return records.record_fields(_read_records(spark, sf_dir)).drop("landed_at")


def field_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how often each field is present and non-null."""
    return profiles.field_coverage(_read_records(spark, sf_dir))


def field_type_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the JSON types in each field and suggest a column type."""
    return profiles.field_type_profile(_read_records(spark, sf_dir))


def record_shapes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records for each distinct set of field names."""
    return profiles.record_shapes(_read_records(spark, sf_dir, names_only=True))


def approx_field_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each field's cardinality to distinguish keys from categorical fields."""
    return profiles.estimate_field_cardinality(_read_records(spark, sf_dir))


def schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the fields added to or removed from each entity's landed files week over week."""
    return history.detect_schema_drift(_read_records(spark, sf_dir, names_only=True))


def record_field_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a field-level change log for records that landed more than once."""
    return history.detect_field_changes(_read_records(spark, sf_dir))


def nested_field_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the paths and JSON types inside nested values, at any depth."""
    return nested.profile_nested_paths(_read_records(spark, sf_dir))


def field_rename_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find likely aliases of a more frequent field, so that their columns can be merged."""
    return renames.suggest_field_renames(_read_records(spark, sf_dir))


def field_successors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect renamed fields in revised_files by matching values across versions of the same record."""
    documents = records.parse_documents(
        read_landed_files(spark, sf_dir, "revised_files")
    )
    return successors.find_field_successors(records.unwrap_records(documents))


def typed_invoices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the landed invoices into a typed fact table and write conversion errors to a separate table."""
    namespace = Warehouse.scratch(spark).namespace("dw__core")
    fact_table = namespace.table("invoices")
    invoices.load_invoices(
        read_landed_files(spark, sf_dir),
        fact_table,
        namespace.table("unconverted_values"),
    )
    return fact_table.read()


def _read_records(
    spark: SparkSession, folder: str, *, names_only: bool = False
) -> DataFrame:
    return records.unwrap_records(
        records.parse_documents(read_landed_files(spark, folder), names_only=names_only)
    )
