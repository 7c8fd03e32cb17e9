"""Readers for the input datasets, stored as one ``<name>.parquet`` file or folder per table."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas

# By default, the built-in queries run as of this timestamp and treat the preceding month as
# the latest period.
AS_OF = datetime(2020, 1, 1)
LATEST_PERIOD = datetime(2019, 12, 1)

SCHEMAS = {
    "landed_files": schemas.LANDED_FILES_SCHEMA,
    "etl_task": schemas.ETL_TASK_SCHEMA,
    "etl_message_log": schemas.ETL_MESSAGE_LOG_SCHEMA,
    "run_requests": schemas.RUN_REQUESTS_SCHEMA,
    "close_calls": schemas.CLOSE_CALLS_SCHEMA,
    "failure_calls": schemas.FAILURE_CALLS_SCHEMA,
    "source_changes": schemas.SOURCE_CHANGES_SCHEMA,
    "target_rows": schemas.TARGET_ROWS_SCHEMA,
    "sql_files": schemas.SQL_FILES_SCHEMA,
    "revised_files": schemas.LANDED_FILES_SCHEMA,
    "invoice_facts": schemas.INVOICE_FACTS_SCHEMA,
    "orders": schemas.ORDERS_SCHEMA,
}


def read_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(schemas.to_schema_ddl(SCHEMAS[name])).parquet(
        f"{str(folder).rstrip('/')}/{name}.parquet"
    )


def read_landed_files(
    spark: SparkSession, folder: str, name: str = "landed_files"
) -> DataFrame:
    """Read a table of landed files for parsing.

    JSON compresses so well that the scan may have too few partitions for the cores; if so, it is repartitioned.
    """
    files_df = read_dataset(spark, folder, name)
    n_cores = spark.sparkContext.defaultParallelism
    return (
        files_df
        if 2 * files_df.rdd.getNumPartitions() > n_cores
        else files_df.repartition(n_cores, "source_file")
    )


def read_parquet_stream(
    spark: SparkSession,
    input_path: str,
    schema: Mapping[str, str],
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read the Parquet files arriving in ``input_path`` as a stream with the given schema."""
    reader = spark.readStream.schema(schemas.to_schema_ddl(schema))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as a request or column list. Missing fields are null.

    The rows are embedded in the plan as a single JSON literal, so reading them needs no Python worker.
    """
    rows_json = json.dumps(list(rows), default=datetime.isoformat)
    array_schema = f"array<struct<{schemas.to_schema_ddl(schema)}>>"
    parsed_rows = F.from_json(F.lit(rows_json), array_schema, {"mode": "FAILFAST"})
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed_rows))
