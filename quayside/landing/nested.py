"""Schema profiling for nested JSON values, which top-level discovery treats as a single string column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.json_fallback import count_nested_values
from quayside.functions.json_values import (
    PATH_SPECIAL_CHARS_PATTERN,
    json_type,
    json_text,
)
from quayside.landing.records import explode_parsed_fields
from quayside.operators.materialize import checkpoint_with_metrics

MAX_SCAN_DEPTH = 5

_PATH_KEYS = ("entity", "path", "kind", "depth")


def profile_nested_paths(records_df: DataFrame) -> DataFrame:
    """Count values by entity, path and JSON type, at any nesting depth.

    An object member appends ``.name`` to the path and an array element appends ``[]``. The first
    ``MAX_SCAN_DEPTH`` levels are flattened in the scan stage, so only counts are shuffled. The few containers
    that are nested deeper, or that Spark's parser cannot represent, are shuffled as deduplicated JSON strings
    and then fully traversed in Python.
    """
    top_level_node = _node_struct(
        _escape_path_segment(F.col("field")), F.lit(1), F.col("parsed")
    )
    nodes_df = explode_parsed_fields(records_df).select(
        "entity", F.inline(F.array(top_level_node))
    )
    expanded_parent = F.array(
        F.struct("path", "depth", "kind", F.lit(None).cast("variant").alias("parsed"))
    )
    next_level = F.coalesce(
        F.concat(expanded_parent, _child_nodes()),
        F.array(F.struct("path", "depth", "kind", "parsed")),
    )
    for _ in range(MAX_SCAN_DEPTH - 1):
        nodes_df = nodes_df.select("entity", F.inline(next_level))
    unexpanded_json = F.when(
        F.col("kind").isin("object", "array"), json_text(F.col("parsed"))
    ).alias("json")
    counts_df, metrics = checkpoint_with_metrics(
        nodes_df.groupBy(*_PATH_KEYS, unexpanded_json).agg(
            F.count("*").alias("n_values")
        ),
        n_unopened=F.count("json"),
    )
    if not metrics["n_unopened"]:
        return counts_df.drop("json")
    fallback_counts_df = count_nested_values(counts_df.filter("json IS NOT NULL"))
    return (
        counts_df.drop("json")
        .union(fallback_counts_df)
        .groupBy(*_PATH_KEYS)
        .agg(F.sum("n_values").alias("n_values"))
    )


def _child_nodes() -> Column:
    """Return the direct children of the ``parsed`` value, or null unless it is an object or array Spark can expand."""
    parsed = F.col("parsed")
    depth = F.col("depth") + 1
    members = F.transform(
        F.map_entries(parsed.try_cast("map<string,variant>")),
        lambda member: _node_struct(
            F.concat_ws(".", "path", _escape_path_segment(member["key"])),
            depth,
            member["value"],
        ),
    )
    elements = F.transform(
        parsed.try_cast("array<variant>"),
        lambda element: _node_struct(F.concat("path", F.lit("[]")), depth, element),
    )
    return F.when(F.col("kind") == "object", members).when(
        F.col("kind") == "array", elements
    )


def _node_struct(path: Column, depth: Column, parsed: Column) -> Column:
    return F.struct(
        path.alias("path"),
        depth.alias("depth"),
        json_type(parsed).alias("kind"),
        parsed.alias("parsed"),
    )


def _escape_path_segment(name: Column) -> Column:
    return F.regexp_replace(name, PATH_SPECIAL_CHARS_PATTERN, r"\\$0")
