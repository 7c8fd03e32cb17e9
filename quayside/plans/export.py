"""Export globally sorted rows across multiple files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.text import quote
from quayside.operators.skew import row_hash
from quayside.schemas import DESTINATION_COLUMNS
from quayside.session import settings_applied, get_shuffle_partitions

# Spark pads part file numbers to five digits, so beyond this many files the names no longer sort in order.
MAX_SORTED_FILES = 100_000


def export_target(target_rows: DataFrame, output_dir: str) -> None:
    """Export target rows sorted by destination, then by user id and task key descending, nulls last."""
    export_sorted(
        target_rows,
        [
            *DESTINATION_COLUMNS,
            F.desc_nulls_last("user_id"),
            F.desc_nulls_last("etl_task_key"),
        ],
        output_dir,
    )


def export_sorted(
    df: DataFrame, order_by: Sequence[str | Column], output_dir: str
) -> None:
    """Write Parquet files to a new directory so that reading them in name order yields rows sorted by ``order_by``."""
    n_partitions = min(get_shuffle_partitions(df.sparkSession), MAX_SORTED_FILES)
    # Salt the sort with a row hash so that many rows with the same sort key can be split across tasks.
    sorted_df = (
        df.withColumn("_scatter", row_hash(df))
        .orderBy(*order_by, "_scatter")
        .drop("_scatter")
    )
    with settings_applied(
        df.sparkSession, {"spark.sql.shuffle.partitions": str(n_partitions)}
    ):
        sorted_df.write.option("maxRecordsPerFile", 0).parquet(output_dir)


def read_sorted(spark: SparkSession, export_dir: str, schema: StructType) -> DataFrame:
    """Read a sorted export, adding each row's 1-based ``position`` in the sort order."""
    df = (
        spark.read.schema(schema)
        .parquet(export_dir)
        .select("*", "_metadata.file_name", "_metadata.row_index")
    )
    # The window and the broadcast hold one row per file, so at most MAX_SORTED_FILES.
    row_offset = F.sum("count").over(Window.orderBy("file_name")) - F.col("count")
    file_offsets = (
        df.groupBy("file_name")
        .count()
        .select("file_name", row_offset.alias("n_before"))
    )
    position = F.col("n_before") + F.col("row_index") + 1
    return df.join(F.broadcast(file_offsets), "file_name").select(
        position.alias("position"), *map(quote, schema.names)
    )
