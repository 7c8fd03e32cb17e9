"""List and read whole files from a local folder, HDFS or an object store.

Spark's built-in file sources silently skip empty files and names that start with ``_`` or ``.``,
and they hold the entire listing on the driver. A landing zone must account for every file and
may contain a very large number of them, so both listing and reading are distributed here.

The functions that run in tasks are self-contained, so executors need PyArrow but not this package.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.aggregates import total
from quayside.operators.materialize import checkpoint_with_metrics
from quayside.schemas import FILE_LISTING_SCHEMA, to_schema_ddl
from quayside.sources.datasets import create_local_dataframe
from quayside.sources.locations import Location

FOLDERS_PER_START = 16
ENTRIES_PER_BATCH = 10_000
FILES_PER_TASK = 5000
BYTES_PER_TASK = 128 << 20

# Keep batches small: a worker holds several copies of each and retains that memory for later tasks.
BYTES_PER_BATCH = 1 << 20


def list_files(
    spark: SparkSession, root: str, *, folders_per_start: int = FOLDERS_PER_START
) -> DataFrame:
    """Recursively list ``(source_file, landed_at, n_bytes)`` for every file under ``root``.

    ``source_file`` is relative to the root and ``landed_at`` is the modification time in UTC. Subfolders are
    redistributed after each level until there are enough for all cores. A task then lists up to
    ``folders_per_start`` folders per assigned starting folder, and defers the rest to the next pass.
    """
    location = Location(spark, root)
    if not location.exists():
        raise FileNotFoundError(f"There is no folder {root}.")
    filesystem, base_path = location.for_tasks()
    entry_type = pa.struct(
        {
            "source_file": pa.string(),
            "landed_at": pa.timestamp("us"),
            "n_bytes": pa.int64(),
        }
    )

    def list_entries(folder: str) -> Iterator[tuple]:
        """Yield a folder's files and subfolders, the latter with null time and size. Only local listings are lazy."""
        path = f"{base_path}/{folder}".rstrip("/")
        if isinstance(filesystem, fs.LocalFileSystem):
            entries = (
                filesystem.get_file_info(entry.path) for entry in os.scandir(path)
            )
        else:
            entries = filesystem.get_file_info(fs.FileSelector(path))
        for entry in entries:
            if entry.is_file:
                yield entry.path[
                    len(base_path) + 1 :
                ], entry.mtime_ns // 1000, entry.size
            elif entry.type == fs.FileType.Directory:
                yield entry.path[len(base_path) + 1 :], None, None

    def walk_folder(start_folder: str, folder_budget: int) -> Iterator[tuple]:
        folders = deque([start_folder])
        while folders:
            for name, landed_at, n_bytes in list_entries(folders.popleft()):
                if n_bytes is None and folder_budget > 1:
                    folders.append(name)
                    folder_budget -= 1
                else:
                    yield name, landed_at, n_bytes

    def list_partition(
        folder_budget: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        start_folders = (
            folder for batch in batches for folder in batch["source_file"].to_pylist()
        )
        for entry_batch in batched(
            (
                entry
                for start_folder in start_folders
                for entry in walk_folder(start_folder, folder_budget)
            ),
            ENTRIES_PER_BATCH,
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(entry_batch, entry_type))

    pending_df, folder_budget, listings = (
        create_local_dataframe(spark, [{"source_file": ""}], {"source_file": "string"}),
        1,
        [],
    )
    is_folder = F.isnull("n_bytes")
    n_cores = spark.sparkContext.defaultParallelism
    while True:
        entries_df = pending_df.mapInArrow(
            partial(list_partition, folder_budget), to_schema_ddl(FILE_LISTING_SCHEMA)
        )
        entries_df, metrics = checkpoint_with_metrics(
            entries_df, n_folders=F.count_if(is_folder)
        )
        listings.append(entries_df.filter(~is_folder))
        if not metrics["n_folders"]:
            return reduce(DataFrame.union, listings)
        folder_budget = folders_per_start if metrics["n_folders"] >= n_cores else 1
        pending_df = (
            entries_df.filter(is_folder)
            .select("source_file")
            .repartition(min(metrics["n_folders"], 4 * n_cores))
        )


def read_files(root: str, listing: DataFrame) -> DataFrame:
    """Read each listed file in full, returning ``(source_file, landed_at, payload)``.

    The listing can come from :func:`list_files`, an object store inventory or a stream of event
    notifications. Only listed files are opened, so filter the listing first to skip files.
    """
    spark = listing.sparkSession
    filesystem, base_path = Location(spark, root).for_tasks()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, n_bytes = [], 0
            for n_read, name in enumerate(batch["source_file"].to_pylist(), start=1):
                with filesystem.open_input_stream(
                    f"{base_path}/{name}", compression=None
                ) as stream:
                    contents.append(stream.read())
                n_bytes += len(contents[-1])
                if n_bytes >= BYTES_PER_BATCH or n_read == len(batch):
                    output_batch = batch.slice(n_read - len(contents), len(contents))
                    yield output_batch.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, n_bytes = [], 0

    n_tasks = spark.sparkContext.defaultParallelism
    if not listing.isStreaming:
        n_files, total_bytes = listing.agg(F.count("*"), total("n_bytes")).first()
        n_tasks = max(n_tasks, n_files // FILES_PER_TASK, total_bytes // BYTES_PER_TASK)
    repartitioned_df = listing.select("source_file", "landed_at").repartition(
        n_tasks, "source_file"
    )
    contents_df = repartitioned_df.mapInArrow(
        read_partition, "source_file string, landed_at timestamp_ntz, content binary"
    )
    return contents_df.select(
        "source_file", "landed_at", F.col("content").cast("string").alias("payload")
    )


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read every file under a landing folder, including empty files."""
    return read_files(root, list_files(spark, root))
