"""Graphs derived from the audit table: the parent-child run hierarchy and table lineage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.audit.runs import parse_task_key, filter_load_runs
from quayside.functions.rows import stack_rows
from quayside.operators.graphs import (
    find_roots,
    find_longest_path_lengths,
    find_shortest_paths,
)
from quayside.operators.materialize import checkpoint_rows
from quayside.schemas import DESTINATION_COLUMNS, SOURCE_COLUMNS

_TABLE_KEY = ("table_db", "table_schema", "table_name")


def run_hierarchy(runs: DataFrame) -> DataFrame:
    """Return each run's root run and depth; ``in_loop`` flags runs that have no root because of a cycle."""
    parent_edges = runs.select("task_key", parse_task_key("parent_task_key")).toDF(
        "node", "parent"
    )
    return (
        find_roots(parent_edges)
        .toDF("task_key", "root_task_key", "depth")
        .withColumn("in_loop", F.isnull("root_task_key"))
    )


def table_lineage(runs: DataFrame) -> DataFrame:
    """Return every table downstream of each source, with the length of the shortest path to it."""
    paths = find_shortest_paths(_build_lineage_edges(runs))
    return paths.select("origin.*", "target.*", "hops").toDF(
        *SOURCE_COLUMNS, *DESTINATION_COLUMNS, "hops"
    )


def load_order(runs: DataFrame) -> DataFrame:
    """Return each table's topological level as ``wave``; null for tables in or downstream of a cycle."""
    edges = checkpoint_rows(_build_lineage_edges(runs))
    is_dependency = F.col("origin") != F.col("target")
    endpoints = edges.select(
        stack_rows(("table", "is_fed"), ("origin", False), ("target", is_dependency))
    )
    in_degrees = endpoints.groupBy("table").agg(F.count_if("is_fed").alias("n_inputs"))
    path_lengths = find_longest_path_lengths(edges.filter(is_dependency)).toDF(
        "table", "length"
    )
    wave = F.when(F.col("n_inputs") == 0, 0).otherwise(F.col("length"))
    return in_degrees.join(path_lengths, "table", "left").select(
        "table.*", "n_inputs", wave.alias("wave")
    )


def _build_lineage_edges(runs: DataFrame) -> DataFrame:
    return (
        filter_load_runs(runs)
        .select(
            _table(SOURCE_COLUMNS).alias("origin"),
            _table(DESTINATION_COLUMNS).alias("target"),
        )
        .distinct()
    )


def _table(columns: Sequence[str]) -> Column:
    return F.struct(
        *(
            F.col(column).alias(name)
            for column, name in zip(columns, _TABLE_KEY, strict=True)
        )
    )
