"""DDL generation for each entity's target and staging tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.rows import stack_rows
from quayside.functions.text import quote_identifier
from quayside.landing.schema import COLUMN_TYPE
from quayside.operators.ordered import assign_sequential_keys

# Formatting of a single CREATE TABLE statement.
_CREATE_TABLE_TEMPLATE = "create or replace table %s.%s ( \n\t%s\n);"
_COLUMN_SEPARATOR = ", \n\t"


@dataclass(frozen=True)
class Layers:
    """Namespaces for the target and staging tables, and for the loader's column metadata and quarantine tables."""

    target_namespace: str = "DISCOVERY_RAW__MLD"
    stage_namespace: str = "DISCOVERY_RAW__STAGE"
    stage_prefix: str = "MLD_"
    control_namespace: str = "DISCOVERY_RAW__CONTROL"


DEFAULT_LAYERS = Layers()


def build_create_statements(
    columns_df: DataFrame, layers: Layers = DEFAULT_LAYERS
) -> DataFrame:
    """Build CREATE TABLE statements as ``(layer, entity, position, ddl)`` rows.

    Target tables are numbered before staging tables, and all identifiers are quoted.
    """
    column_def = F.concat_ws(
        " ", quote_identifier(F.col("column_name")), F.lit(COLUMN_TYPE)
    ).alias("definition")
    sorted_column_defs = F.sort_array(F.collect_list(F.struct("ordinal", column_def)))[
        "definition"
    ]
    column_lists_df = columns_df.groupBy("entity").agg(
        F.array_join(sorted_column_defs, _COLUMN_SEPARATOR).alias("body")
    )
    tables_df = column_lists_df.select(
        "entity",
        "body",
        stack_rows(
            ("section", "layer", "namespace", "table_name"),
            (1, F.lit("target"), F.lit(layers.target_namespace), "entity"),
            (
                2,
                F.lit("stage"),
                F.lit(layers.stage_namespace),
                F.concat(F.lit(layers.stage_prefix), "entity"),
            ),
        ),
    )
    ddl = F.format_string(
        _CREATE_TABLE_TEMPLATE,
        quote_identifier(F.col("namespace")),
        quote_identifier(F.col("table_name")),
        "body",
    )
    statements_df = tables_df.select("section", "layer", "entity", ddl.alias("ddl"))
    numbered_df = assign_sequential_keys(
        statements_df, ["section", "entity"], "position"
    )
    return numbered_df.select("layer", "entity", F.col("position").cast("int"), "ddl")
