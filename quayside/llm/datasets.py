"""Schemas and helpers for loading the corpus tables and locating public tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.schemas import to_schema_ddl

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "pages": PAGES_SCHEMA,
    "labels": LABELS_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema."""
    return spark.read.schema(to_schema_ddl(SCHEMAS[name])).parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions for the cores, since text processing outweighs the small shuffle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * len(df.inputFiles()) > n_cores:
        return df
    n_partitions = (
        df.select(F.spark_partition_id().alias("task"))
        .agg(F.approx_count_distinct("task"))
        .first()[0]
    )
    return df if 2 * n_partitions > n_cores else df.repartition(n_cores)


def fold_id(n_folds: int) -> Column:
    """Assign each ``doc_id`` to a deterministic fold for train/holdout splits."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
