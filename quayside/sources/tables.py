"""External Parquet tables in the Spark catalog.

Parquet tables cannot be updated in place. Each rewrite goes to a new snapshot folder and is committed
when that folder is marked complete. The catalog is only updated after the commit; if a job fails in
between, the next access to the table completes the update. Old snapshots are never deleted here; that
is left to a retention policy. Each table supports a single writer at a time.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import quote
from quayside.operators.materialize import checkpoint_rows, checkpoint_with_metrics
from quayside.session import new_work_folder
from quayside.sources.locations import Location
from quayside.sources.snapshots import SnapshotStore

DEFAULT_PARTITIONS = 8
MAX_FILES_PER_TASK = 16

_PARTITION_PREFIX = "_quayside_partition_"
_DIGEST_LENGTH = 12

# Table property holding the number of the latest snapshot registered in the catalog.
_SNAPSHOT_PROPERTY = "quayside.snapshot"


def to_catalog_name(name: str) -> str:
    """Return a valid catalog identifier that is unique per name, even for names differing only in case.

    Simple lowercase names are returned unchanged. Others are sanitized and suffixed with a hash of the original.
    """
    if re.fullmatch(r"[a-z0-9][a-z0-9_]{0,79}", name) and not re.search(
        rf"_[0-9a-f]{{{_DIGEST_LENGTH}}}$", name
    ):
        return name
    sanitized = re.sub(r"[^a-z0-9_]+", "_", name.lower()).strip("_")[:64] or "t"
    return f"{sanitized}_{hashlib.sha256(name.encode()).hexdigest()[:_DIGEST_LENGTH]}"


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under one root folder; ``prefix`` prevents namespace collisions with other warehouses."""

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty scratch warehouse in the shared work folder."""
        return cls(
            spark,
            new_work_folder(spark, "warehouse"),
            f"scratch{uuid.uuid4().hex[:12]}_",
        )

    def namespace(self, name: str) -> Namespace:
        """Get or create a namespace. Pass ``db.schema`` as ``db__schema``."""
        identifier = to_catalog_name(name.lower())
        namespace = Namespace(
            self.spark,
            self.prefix + identifier,
            Location(self.spark, f"{self.root}/{identifier}").qualified(),
        )
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace.name)} LOCATION {_to_sql_literal(namespace.folder)}"
        )
        return namespace

    def table(self, database: str, schema: str, name: str) -> Table:
        """Return a handle to the table with the given three-part name."""
        return self.namespace(f"{database}__{schema}").table(name)


@dataclass(frozen=True)
class Namespace:
    """A catalog namespace and the folder that holds its tables."""

    spark: SparkSession
    name: str
    folder: str

    def table(self, name: str) -> Table:
        """Return a handle to a table in this namespace. The table does not have to exist yet."""
        identifier = to_catalog_name(name)
        return Table(
            self.spark,
            f"{quote(self.name)}.{quote(identifier)}",
            f"{self.folder}/{identifier}",
        )


@dataclass(frozen=True)
class Partitioning:
    """A partition spec based on an integer expression evaluated for each row.

    The label is part of the hidden partition column's name, so reopening a table with a different
    partitioning fails. ``gathered`` shuffles rows by partition before writing, so that each task does
    not write a small file to every partition.
    """

    label: str
    value: Column
    gathered: bool = False

    @classmethod
    def hashed(
        cls, columns: Sequence[str], n_partitions: int = DEFAULT_PARTITIONS
    ) -> Partitioning:
        """Return a spec that hash-partitions rows on ``columns`` into ``n_partitions`` partitions."""
        partition_expr = F.pmod(F.xxhash64(*map(quote, columns)), n_partitions)
        return cls(
            f"hash_of_{n_partitions}",
            partition_expr,
            gathered=n_partitions > MAX_FILES_PER_TASK,
        )

    @property
    def column(self) -> str:
        """The name of the hidden partition column."""
        return _PARTITION_PREFIX + self.label


class Table:
    """A catalog table whose snapshots are stored under ``folder``. Call :meth:`create` before writing to it."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark, self.name = spark, name
        self._snapshots = SnapshotStore(spark, folder)
        self._partitioning: Partitioning | None = None
        self._is_in_step = False

    @property
    def is_partitioned(self) -> bool:
        """Whether the table was opened with a partition spec."""
        return self._partitioning is not None

    def create(
        self,
        columns: Mapping[str, str],
        *,
        partitioning: Partitioning | None = None,
        replace: bool = False,
    ) -> Table:
        """Create the table if it does not exist. Existing rows are preserved unless ``replace`` is set.

        If the table is missing from the catalog, as in a new session without a metastore, it is
        registered over any data that earlier sessions wrote to its folder.
        """
        self._partitioning = partitioning
        if replace:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            self._snapshots.start_over()
        if not self.exists():
            self._register(columns)
        else:
            self._check_partitioning(self._partition_columns(self._scan()))
        return self

    def create_view(self, query: str) -> None:
        """Create a read-only view under this name, unless the name already exists."""
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name} AS {query}")

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def stored_in_partitions(self) -> bool | None:
        """Return whether the stored table is partitioned, or ``None`` if it has neither partitions nor rows."""
        folders = self._snapshots.current()
        if (
            self._snapshots.partitions(folders)
            or self.exists()
            and self._partition_columns(self._scan())
        ):
            return True
        return (
            None
            if all(
                name.startswith(("_", "."))
                for name in Location(self.spark, folders[0]).names()
            )
            else False
        )

    def columns(self) -> dict[str, str]:
        """Return the column names and catalog data types, in schema order."""
        return {
            field.name: field.metadata.get(
                "__CHAR_VARCHAR_TYPE_STRING", field.dataType.simpleString()
            )
            for field in self.read().schema
        }

    def add_columns(self, columns: Mapping[str, str]) -> None:
        """Add any missing columns. Existing rows are not rewritten and read as null in the new columns."""
        existing_columns = self.read().columns
        missing_columns = {
            name: data_type
            for name, data_type in columns.items()
            if name not in existing_columns
        }
        if missing_columns:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({_build_column_definitions(missing_columns)})"
            )

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the given partitions."""
        df = self._scan()
        if partitions is not None:
            df = df.filter(F.col(self._partitioning.column).isin(*partitions))
        partition_columns = self._partition_columns(df)
        return df.drop(*partition_columns) if partition_columns else df

    def place(self, df: DataFrame) -> tuple[DataFrame, list[int] | None]:
        """Checkpoint ``df`` and return it with its partition values (``None`` if the table is unpartitioned)."""
        if self._partitioning is None:
            return checkpoint_rows(df), None
        df, metrics = checkpoint_with_metrics(
            df, partitions=F.collect_set(self._partitioning.value)
        )
        return df, sorted(metrics["partitions"])

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name. Strings that exceed a ``varchar`` length are rejected."""
        # A micro-batch runs in a cloned session, and neither session sees the other's changes without a refresh.
        is_other_session = df.sparkSession is not self.spark
        if is_other_session:
            df.sparkSession.catalog.refreshTable(self.name)
        self._conformed(df).write.insertInto(self.name)
        if is_other_session:
            self.spark.catalog.refreshTable(self.name)

    def replace(self, df: DataFrame, partitions: Sequence[int] | None = None) -> None:
        """Overwrite the table, or only the given partitions, with ``df``, which may read from this table.

        Files are written directly, so the caller must enforce ``varchar`` lengths.
        """
        folder = self._snapshots.new_folder()
        if self._partitioning is None:
            self._conformed(df).write.parquet(folder)
        else:
            self._conformed(df).write.partitionBy(self._partitioning.column).parquet(
                folder
            )
            self._add_emptied(folder, partitions)
        self._is_in_step = False
        self._snapshots.mark_complete(folder, partial=self.is_partitioned)
        self._point_at([folder])

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Sequence[int] | None = None,
    ) -> None:
        """Overwrite the rows with ``transform(df)``. If partitions are given, only those are read and written."""
        if partitions is None or partitions:
            self.replace(transform(self.read(partitions)), partitions)

    def compact(self) -> None:
        """Compact the table into fewer, evenly sized files."""
        df = self._scan()
        self.replace(df.hint("rebalance", *self._partition_columns(df)))

    def superseded_folders(self) -> list[str]:
        """Return the snapshot folders that a retention policy may delete once in-flight readers have finished."""
        if self.exists():
            self._scan()
        return self._snapshots.superseded()

    def _scan(self) -> DataFrame:
        """Read all columns, first syncing the catalog with any snapshots committed by an interrupted job."""
        if not self._is_in_step and self._snapshots.are_several():
            properties = dict(
                self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
            )
            if unregistered_snapshots := self._snapshots.marked_after(
                int(properties.get(_SNAPSHOT_PROPERTY, 0))
            ):
                self._point_at(unregistered_snapshots)
        self._is_in_step = True
        return self.spark.table(self.name)

    def _point_at(self, folders: list[str]) -> None:
        """Point the catalog at the given committed snapshots. Idempotent and safe to retry after a partial failure."""
        if self._snapshots.is_whole(folders[-1]):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_to_sql_literal(folders[-1])}"
            )
        locations = self._snapshots.partitions(folders)
        self._add_partitions(locations)
        for name, location in locations.items():
            self._move_partition(name, location)
        self.spark.sql(
            f"ALTER TABLE {self.name} SET {_build_snapshot_properties(folders[-1])}"
        )
        self._is_in_step = True

    def _move_partition(self, name: str, location: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} PARTITION ({name}) SET LOCATION {_to_sql_literal(location)}"
        )

    def _register(self, columns: Mapping[str, str]) -> None:
        folders = self._snapshots.current()
        existing_partitions = self._snapshots.partitions(folders)
        if existing_partitions:
            self._check_partitioning(
                {name.partition("=")[0] for name in existing_partitions}
            )
        Location(self.spark, folders[0]).make_folder()
        partition_clause = (
            f"PARTITIONED BY ({self._partitioning.column} bigint)"
            if self._partitioning
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({_build_column_definitions(columns)}) USING parquet {partition_clause} LOCATION {_to_sql_literal(folders[0])}"
        )
        self._add_partitions(existing_partitions)
        if self._snapshots.are_several():
            self.spark.sql(
                f"ALTER TABLE {self.name} SET {_build_snapshot_properties(folders[-1])}"
            )
        self._is_in_step = True

    def _check_partitioning(self, actual_columns: Iterable[str]) -> None:
        expected_columns = [self._partitioning.column] if self._partitioning else []
        if list(actual_columns) != expected_columns:
            raise ValueError(
                f"{self.name} is partitioned by {list(actual_columns)}, not by {expected_columns}."
            )

    def _conformed(self, df: DataFrame) -> DataFrame:
        if self._partitioning is not None:
            df = df.withColumn(self._partitioning.column, self._partitioning.value)
        schema = self._scan().schema
        missing_columns = sorted(set(schema.names) - set(df.columns))
        if missing_columns:
            raise ValueError(
                f"Rows for {self.name} lack the columns {', '.join(missing_columns)}."
            )
        if self._partitioning is not None and self._partitioning.gathered:
            return df.to(schema).hint("rebalance", self._partitioning.column)
        return df.to(schema)

    def _add_emptied(self, folder: str, partitions: Sequence[int] | None) -> None:
        """Create an empty folder in the new snapshot for each overwritten partition that received no rows."""
        written_partitions = set(self._snapshots.partitions([folder]))
        if partitions is None:
            replaced_partitions = written_partitions | set(
                self._snapshots.partitions(self._snapshots.current())
            )
        else:
            replaced_partitions = {
                f"{self._partitioning.column}={value}" for value in partitions
            }
        if written_partitions - replaced_partitions:
            raise ValueError(
                f"Some rows fall outside the partitions of {self.name} that are being replaced."
            )
        for empty_partition in replaced_partitions - written_partitions:
            Location(self.spark, f"{folder}/{empty_partition}").make_folder()

    def _add_partitions(self, locations: Mapping[str, str]) -> None:
        if locations:
            clauses = " ".join(
                f"PARTITION ({name}) LOCATION {_to_sql_literal(folder)}"
                for name, folder in locations.items()
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")

    @staticmethod
    def _partition_columns(df: DataFrame) -> list[str]:
        return [name for name in df.columns if name.startswith(_PARTITION_PREFIX)]


def _to_sql_literal(value: str) -> str:
    """Format a string literal for DDL. The dollar sign is escaped because Spark would expand ``${...}``."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def _build_snapshot_properties(folder: str) -> str:
    return f"TBLPROPERTIES ('{_SNAPSHOT_PROPERTY}' = '{folder.rpartition('/')[2]}')"


def _build_column_definitions(columns: Mapping[str, str]) -> str:
    """Build DDL column definitions. Names are passed as string literals because they may come from the data."""
    return ", ".join(
        f"IDENTIFIER({_to_sql_literal(quote(name))}) {data_type}"
        for name, data_type in columns.items()
    )
