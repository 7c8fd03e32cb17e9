"""Helpers for running Python functions in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.session import new_work_folder
from quayside.sources.locations import Location

SLICE_BYTES = 256 << 10

# Spark's default batches reach 64 MB and are copied several times off-heap, too much memory on top of a full heap.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_SHIPPED: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session to run this package's functions on Python workers.

    Sets a small Arrow batch size unless one is already configured. Spark reads the setting at execution
    time, so it must remain set on the session; it does not affect results.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package so that Python workers can import it even if it is not installed on the executors.

    Skipped if the package was imported from an archive, since it was then distributed at job submission.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not _PACKAGE_DIR.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    target = Location(spark, f"{new_work_folder(spark, 'code')}.zip")
    target.write_bytes(archive.getvalue())
    sc.addPyFile(target.qualified())
    _SHIPPED.add(sc.applicationId)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices whose first column holds about ``max_bytes``."""
    for batch in batches:
        first_col = batch.column(0)
        lengths = (
            pc.list_value_length(first_col)
            if pa.types.is_list(first_col.type)
            else pc.binary_length(first_col)
        )
        _, sizes = np.unique(
            np.cumsum(lengths.fill_null(0).to_numpy()) // max_bytes, return_counts=True
        )
        for end, size in zip(np.cumsum(sizes), sizes, strict=True):
            yield batch.slice(end - size, size)


def with_batch_results(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: pa.Schema,
    func: Callable[..., Sequence],
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, overwriting existing columns with the same names.

    ``func`` takes one Arrow array per input and returns one sequence per output column. Pass the largest
    input first, since it determines the slice size. Columns not in ``inputs`` never leave the JVM.
    """
    prepare_workers(df.sparkSession)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_unused_memory()
        for batch in slice_batches(map(pa.RecordBatch.from_struct_array, batches)):
            yield pa.record_batch(
                list(func(*batch.columns)), schema=schema
            ).to_struct_array()

    result_col = temp_column_name()
    input_struct = F.struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    df = df.withColumn(
        result_col,
        F.arrow_udf(process_batches, from_arrow_schema(schema))(input_struct),
    )
    return df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def with_row_results(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: pa.Schema,
    func: Callable[..., tuple],
) -> DataFrame:
    """Row-wise version of :func:`with_batch_results`: ``func`` maps one row's inputs to a tuple of outputs."""

    def apply_to_batch(*columns: pa.Array) -> list[list]:
        results = map(func, *(column.to_pylist() for column in columns))
        return [list(column) for column in zip(*results, strict=True)]

    return with_batch_results(df, inputs, schema, apply_to_batch)


def flat_map_rows(
    df: DataFrame, schema: pa.Schema, func: Callable[..., Iterable[tuple]]
) -> DataFrame:
    """Apply ``func`` to each row's values and flatten the resulting rows into a DataFrame with ``schema``."""
    prepare_workers(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_unused_memory()
        for batch in batches:
            rows_per_slice = max(
                1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes)
            )
            for start in range(0, batch.num_rows, rows_per_slice):
                results = [
                    result
                    for row in iter_tuples(batch.slice(start, rows_per_slice))
                    for result in func(*row)
                ]
                yield from tuples_to_table(results, schema).to_batches()

    return df.mapInArrow(process_batches, from_arrow_schema(schema))


def iter_tuples(table: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of an Arrow table as tuples of Python values."""
    return zip(*(column.to_pylist() for column in table.columns), strict=True)


def tuples_to_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from row tuples."""
    return pa.Table.from_struct_array(pa.array(list(rows), pa.struct(schema)))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def _release_unused_memory() -> None:
    """Release unused pool memory to the OS, since reused workers otherwise retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
