"""Data profiling for schema inconsistencies in a landing zone. A record is counted once per file that contains it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.json_values import is_bigint
from quayside.functions.rows import explode_with_null_sentinel
from quayside.landing.records import KEY_FIELD, record_fields, with_entity
from quayside.landing.schema import MAX_CELL_LENGTH

# 2**14 registers give a standard error of 0.8%.
_SKETCH_PRECISION = 14


def build_landing_inventory(files: DataFrame) -> DataFrame:
    """Count files, bytes, empty files and duplicate files per entity, including invalid files.

    Duplicates are detected by SHA-256 digest to avoid shuffling file contents.
    """
    size_bytes = F.octet_length("payload")
    return (
        with_entity(files)
        .groupBy("entity")
        .agg(
            F.count("*").alias("n_files"),
            F.sum(size_bytes).alias("n_bytes"),
            F.count_if(size_bytes == 0).alias("n_empty"),
            (F.count("*") - F.count_distinct(F.sha2("payload", 256))).alias("n_copies"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def field_coverage(records: DataFrame) -> DataFrame:
    """Count, per entity and field, the records where the field is present and those where it is non-null."""
    entries = records.select(
        "entity", explode_with_null_sentinel(F.map_entries("members")).alias("entry")
    )
    field_counts = entries.groupBy("entity", F.col("entry.key").alias("field")).agg(
        F.count("*").alias("n_present"),
        F.count_if(~F.is_variant_null("entry.value")).alias("n_filled"),
    )
    return (
        field_counts.withColumn(
            "n_records", F.max("n_present").over(Window.partitionBy("entity"))
        )
        .filter(F.col("field") != KEY_FIELD)
        .select("entity", "field", "n_records", "n_present", "n_filled")
        .withColumn("coverage", F.col("n_present") / F.col("n_records"))
    )


def field_type_profile(records: DataFrame) -> DataFrame:
    """Return each field's value counts by JSON type, maximum string length and narrowest compatible data type."""
    kind = F.col("kind")
    string_length = F.when(kind == "string", F.length("value"))
    type_counts = (
        record_fields(records)
        .groupBy("entity", "field")
        .agg(
            *(
                F.count_if(kind == name).alias(f"n_{name}")
                for name in ("null", "boolean", "number", "string")
            ),
            F.count_if(kind.isin("object", "array")).alias("n_nested"),
            F.max(string_length).alias("max_length"),
            F.count_if(string_length > MAX_CELL_LENGTH).alias("n_too_long"),
            F.count_if(F.when(kind == "number", is_bigint(F.col("value")))).alias(
                "n_bigint"
            ),
            F.count("value").alias("n_filled"),
        )
    )
    n_filled = F.col("n_filled")
    suggested_type = (
        F.when(n_filled == 0, "unknown")
        .when(n_filled == F.col("n_boolean"), "boolean")
        .when(n_filled == F.col("n_bigint"), "bigint")
        .when(n_filled == F.col("n_number"), "decimal")
        .when(n_filled == F.col("n_nested"), "json")
        .otherwise("string")
    )
    return type_counts.withColumn("suggested_type", suggested_type).drop(
        "n_bigint", "n_filled"
    )


def record_shapes(records: DataFrame) -> DataFrame:
    """Return each entity's distinct sets of field names, with a record count and an example file for each."""
    shapes = records.groupBy("entity", "field_names").agg(
        F.count("*").alias("n_records"), F.min("source_file").alias("example_file")
    )
    return shapes.select(
        "entity",
        F.to_json("field_names").alias("shape"),
        F.size("field_names").alias("n_fields"),
        "n_records",
        "example_file",
    )


def estimate_field_cardinality(records: DataFrame) -> DataFrame:
    """Estimate the distinct count of each field's string, number and boolean values, compared as text."""
    # Hash the values first because the HLL sketch ignores empty strings.
    digest = F.when(
        F.col("kind").isin("string", "number", "boolean"), F.xxhash64("value")
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("digest", _SKETCH_PRECISION))
    return (
        record_fields(records)
        .withColumn("digest", digest)
        .groupBy("entity", "field")
        .agg(
            F.count("digest").alias("n_values"),
            F.least(estimate, F.count("digest")).alias("approx_distinct"),
        )
        .filter("n_values > 0")
    )
