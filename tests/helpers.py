"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import contextlib
import io
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from types import ModuleType

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.catalog import Query, discover_queries
from quayside.schemas import DESTINATION_COLUMNS, SOURCE_COLUMNS, to_schema_ddl
from quayside.sources.datasets import SCHEMAS
from quayside.sources.tables import Warehouse
from tests.awkward_data import to_arrow_table

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


class Stopped(RuntimeError):
    """A job failure injected by a test."""


def stop(*args, **kwargs) -> None:
    """Raise ``Stopped``. Patch this over a job step to simulate a failure at that step."""
    raise Stopped


def day(day_of_month: int, hour: int = 0) -> datetime:
    """Return a timestamp in March 2021."""
    return datetime(2021, 3, day_of_month, hour)


def source(name: str) -> dict[str, str]:
    return dict(zip(SOURCE_COLUMNS, ("crm", "dbo", name), strict=True))


def make_destination(name: str) -> dict[str, str]:
    return dict(zip(DESTINATION_COLUMNS, ("dw", "raw", name), strict=True))


def make_request(request_id: int, name: str, **overrides: str | None) -> dict:
    """Build a valid request to load source table ``name`` into the destination table of the same name."""
    return {
        "request_id": request_id,
        **source(name),
        **make_destination(name),
        "cdc_type": "1",
        **overrides,
    }


def make_change(
    change_id: int,
    name: str,
    user_id: int | None,
    modified_at: datetime | None,
    **overrides,
) -> dict:
    """Build a CDC update record whose version defaults to ``change_id`` and arrival time to ``modified_at``."""
    row = {
        "change_id": change_id,
        **source(name),
        "user_id": user_id,
        "user_name": f"v{change_id}",
        "operation": "U",
    }
    return {
        **row,
        "change_version": change_id,
        "modified_at": modified_at,
        "arrived_at": modified_at,
        **overrides,
    }


def make_df(
    spark: SparkSession, schema: Mapping[str, str], *rows: Mapping
) -> DataFrame:
    """Create a DataFrame with the given schema. Columns missing from a row are null."""
    return spark.createDataFrame(to_arrow_table(schema, rows), to_schema_ddl(schema))


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Replace a column with an expression that raises when evaluated, to simulate a task failure."""
    return df.withColumn(
        column, F.raise_error("the task died").cast(df.schema[column].dataType)
    )


def write_landing_files(
    root: Path, files: Mapping[str, str | bytes], modified_at: datetime | None = None
) -> str:
    """Write files under ``root``, optionally setting their modification time to ``modified_at`` (UTC)."""
    for name, content in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
        if modified_at:
            os.utime(path, 2 * (modified_at.replace(tzinfo=UTC).timestamp(),))
    return str(root)


def simulate_catalog_loss(warehouse: Warehouse) -> Warehouse:
    """Return a warehouse with the same paths but unregistered names, as in a new session without a metastore."""
    return replace(warehouse, prefix=f"again{uuid.uuid4().hex[:12]}_")


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, rounding floats to 12 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert not (
        extra or missing
    ), f"{len(extra)} extra, such as {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB, with each input table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.execute(sql).fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    duckdb_schema = [
        (name, dtype.lower())
        for name, dtype, *_ in query_duckdb(data_dir, f"DESCRIBE {sql}")
    ]
    assert actual.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_schema
    ]
    assert_same_rows(actual, query_duckdb(data_dir, sql))


def pair_queries_with_sql(
    query_module: ModuleType, sql_module: ModuleType
) -> dict[str, tuple[Query, str]]:
    """Pair each query with the SQL constant of the same name in upper case, skipping queries that have none."""
    return {
        name: (query, getattr(sql_module, name.upper()))
        for name, query in discover_queries(query_module).items()
        if hasattr(sql_module, name.upper())
    }


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle records written by its Spark jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_ids = (stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id))
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_ids
    )
