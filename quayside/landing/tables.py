"""Manage the wide, string-typed target and stage tables of each entity."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from itertools import batched, count
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.rows import union_all
from quayside.functions.text import quote, string_array_literal
from quayside.landing.ddl import DEFAULT_LAYERS, Layers
from quayside.landing.schema import (
    COLUMN_LIST_SCHEMA,
    COLUMN_TYPE,
    KEY_COLUMN,
    Layout,
    collect_layouts,
    order_columns,
)
from quayside.operators.materialize import checkpoint_with_metrics
from quayside.session import run_concurrently
from quayside.sources.datasets import create_local_dataframe
from quayside.sources.tables import DEFAULT_PARTITIONS, Partitioning, Table, Warehouse

TARGET, STAGE = LAYERS = ("target", "stage")

# Audit column where an audited load writes its task key. Underscores are appended if a field has the same name.
TASK_KEY_COLUMN = "_etl_task_key"

ENTITIES_AT_ONCE = 256

_CELLS_SCHEMA = dict.fromkeys(
    ("entity", "source_file", "record_key", "column_name", "value"), "string"
)
_DESCRIPTION_SCHEMA = {
    "layer": "string",
    "entity": "string",
    "table_name": "string",
    "ordinal": "int",
    "column_name": "string",
    "data_type": "string",
}


class EntityTables:
    """Manages all entity tables and the control table that maps their columns to source fields.

    Layouts are fetched in batches of entities, so the total number of columns in a warehouse is not limited.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        layers: Layers = DEFAULT_LAYERS,
        n_partitions: int = DEFAULT_PARTITIONS,
    ):
        self.spark = warehouse.spark
        self._homes = {
            TARGET: (warehouse.namespace(layers.target_namespace), ""),
            STAGE: (warehouse.namespace(layers.stage_namespace), layers.stage_prefix),
        }
        self.column_list = (
            warehouse.namespace(layers.control_namespace)
            .table("entity_columns")
            .create(COLUMN_LIST_SCHEMA)
        )
        self._by_key = Partitioning.hashed([KEY_COLUMN], n_partitions)
        self._layouts: dict[str, Layout] = {}
        self._entities: list[str] | None = None
        self._ensured: dict[tuple[str, str], tuple[Table, int]] = {}

    def entities(self) -> list[str]:
        """Return all entity names, sorted."""
        if self._entities is None:
            first_columns = self.column_list.read().filter("ordinal = 1")
            self._entities = sorted(
                entity for (entity,) in first_columns.select("entity").collect()
            )
        return self._entities

    def layout(self, entity: str) -> Layout:
        """Return an entity's column layout."""
        return self._layouts.get(entity) or self._fetch([entity])[entity]

    def stamp_column(self, entity: str) -> str:
        """Return the name of the task key column in an entity's target table, chosen not to collide with a field."""
        return _resolve_task_key_column(self.layout(entity))

    def table(self, layer: str, entity: str) -> Table:
        """Return an entity's ``TARGET`` or ``STAGE`` table."""
        if (layer, entity) in self._ensured:
            return self._ensured[layer, entity][0]
        namespace, prefix = self._homes[layer]
        return namespace.table(prefix + entity)

    def for_each(
        self, action: Callable[[str], Any], entities: Iterable[str] | None = None
    ) -> list[Any]:
        """Run an action concurrently for the given entities (all by default)."""
        results = []
        for batch in batched(
            self.entities() if entities is None else entities, ENTITIES_AT_ONCE
        ):
            if not self._layouts.keys() >= set(batch):
                self._layouts = self._fetch(batch)
            results += run_concurrently(
                self.spark, *(partial(action, entity) for entity in batch)
            )
        return results

    def stack(
        self,
        read: Callable[[str], DataFrame],
        columns: Mapping[str, str],
        entities: Iterable[str] | None = None,
    ) -> DataFrame:
        """Union the results of ``read`` for the given entities (all by default) into a DataFrame with ``columns``."""
        dfs = self.for_each(read, entities)
        return (
            union_all(dfs).toDF(*columns)
            if dfs
            else create_local_dataframe(self.spark, [], columns)
        )

    def provision(self, columns: DataFrame) -> None:
        """Create empty target and stage tables for every entity in a discovered schema, replacing existing ones."""
        columns, metrics = checkpoint_with_metrics(
            columns, entities=F.collect_set("entity")
        )

        def recreate_tables(entity: str, layout: Layout) -> None:
            for layer in LAYERS:
                self.table(layer, entity).create(
                    dict.fromkeys(layout, COLUMN_TYPE), replace=True
                )

        for batch in batched(metrics["entities"], ENTITIES_AT_ONCE):
            layouts = collect_layouts(columns.filter(F.col("entity").isin(*batch)))
            run_concurrently(
                self.spark,
                *(
                    partial(recreate_tables, *entity_layout)
                    for entity_layout in layouts.items()
                ),
            )
        self.column_list.rewrite(
            lambda existing: existing.join(columns, "entity", "left_anti").unionByName(
                columns
            )
        )
        self._layouts, self._entities, self._ensured = {}, None, {}

    def register(self, fields: DataFrame) -> None:
        """Register columns for new ``(entity, field)`` pairs, leaving existing columns unchanged."""
        conflicting_entity = F.when(
            F.lower("column_name").startswith(TASK_KEY_COLUMN), F.col("entity")
        )
        new_columns, metrics = checkpoint_with_metrics(
            order_columns(fields, self.column_list.read()),
            n_added=F.count("*"),
            clashing=F.collect_set(conflicting_entity),
        )
        for entity in metrics["clashing"]:
            self._move_stamp(
                entity,
                collect_layouts(new_columns.filter(F.col("entity") == entity))[entity],
            )
        if metrics["n_added"]:
            self.column_list.append(new_columns)
            self._layouts, self._entities = {}, None

    def ensure(
        self, layer: str, entity: str, *, keyed: bool = False, stamped: bool = False
    ) -> Table:
        """Create or evolve an entity's table to have all registered columns, plus the task key column if ``stamped``.

        A non-empty table keeps its partitioning. An empty table is hash-partitioned by key if ``keyed`` is set.
        """
        columns = dict.fromkeys(
            [*self.layout(entity), *[self.stamp_column(entity)] * stamped], COLUMN_TYPE
        )
        table = self.table(layer, entity)
        schema_hash = hash((keyed, *columns))
        if self._ensured.get((layer, entity)) != (table, schema_hash):
            is_partitioned = table.stored_in_partitions()
            exists = table.exists()
            needs_partitioning = keyed and is_partitioned is None
            partitioning = (
                self._by_key if is_partitioned or needs_partitioning else None
            )
            table.create(
                columns,
                partitioning=partitioning,
                replace=exists and needs_partitioning,
            )
            if exists:
                table.add_columns(columns)
            self._ensured[layer, entity] = table, schema_hash
        return table

    def flatten(self, entity: str, records: DataFrame) -> DataFrame:
        """Flatten ``(record_key, source_file, fields)`` into the entity's columns; missing fields become null."""
        layout = self.layout(entity)
        field_names = [field for field in layout.values() if field is not None]
        with_field_names = records.withColumn(
            "_names", string_array_literal(field_names)
        )
        field_exprs = [f"fields[_names[{index}]]" for index in range(len(field_names))]
        return with_field_names.selectExpr(
            "record_key", "source_file", *field_exprs
        ).toDF(*layout)

    def cells(self, layer: str) -> DataFrame:
        """Unpivot a layer's tables to long format, with one row per non-null cell."""

        def unpivot_entity(entity: str) -> DataFrame:
            layout = self.layout(entity)
            cells = F.inline(
                F.arrays_zip(string_array_literal(layout), F.array(*map(quote, layout)))
            )
            return (
                self._opened(layer, entity)
                .read()
                .select(F.lit(entity), "source_file", KEY_COLUMN, cells)
            )

        return self.stack(unpivot_entity, _CELLS_SCHEMA).filter("value IS NOT NULL")

    def filled_columns(self, layer: str) -> DataFrame:
        """Count non-null values for every catalog column in a layer, as ``(entity, ordinal, column_name, n_filled)``."""

        def count_non_nulls(entity: str) -> DataFrame:
            df = self._opened(layer, entity).read()
            counts = df.select(
                F.array(*(F.count(quote(name)) for name in df.columns)).alias("n")
            )
            return counts.select(
                F.lit(entity),
                F.posexplode(F.arrays_zip(string_array_literal(df.columns), "n")),
            )

        column_counts = self.stack(
            count_non_nulls,
            {
                "entity": "string",
                "place": "int",
                "column": "struct<name:string,n:bigint>",
            },
        )
        numbered = column_counts.select("entity", F.col("place") + 1, "column.*")
        return numbered.toDF("entity", "ordinal", "column_name", "n_filled")

    def describe(self) -> DataFrame:
        """Return catalog metadata for every column of every table, with the table's row count."""

        def describe_columns(entity: str) -> DataFrame:
            tables = {layer: self.table(layer, entity) for layer in LAYERS}
            rows = (
                dict(
                    zip(
                        _DESCRIPTION_SCHEMA,
                        (layer, entity, table.name, ordinal, *column),
                        strict=True,
                    )
                )
                for layer, table in tables.items()
                for ordinal, column in enumerate(table.columns().items(), start=1)
            )
            return create_local_dataframe(self.spark, rows, _DESCRIPTION_SCHEMA)

        def select_table_name_per_row(entity: str) -> DataFrame:
            tables = (self.table(layer, entity) for layer in LAYERS)
            return union_all(
                [table.read().select(F.lit(table.name)) for table in tables]
            )

        row_counts = (
            self.stack(select_table_name_per_row, {"table_name": "string"})
            .groupBy("table_name")
            .agg(F.count("*").alias("n_rows"))
        )
        column_metadata = self.stack(describe_columns, _DESCRIPTION_SCHEMA).join(
            row_counts, "table_name", "left"
        )
        return column_metadata.select(*_DESCRIPTION_SCHEMA, "n_rows").fillna(
            {"n_rows": 0}
        )

    def _opened(self, layer: str, entity: str) -> Table:
        table = self.table(layer, entity)
        return table if table.exists() else self.ensure(layer, entity)

    def _fetch(self, entities: Iterable[str]) -> dict[str, Layout]:
        return collect_layouts(
            self.column_list.read().filter(F.col("entity").isin(*entities))
        )

    def _move_stamp(self, entity: str, new_columns: Layout) -> None:
        """Rename a target's task key column if a new field collides with it. Safe to retry until the field is registered."""
        layout = self._fetch([entity]).get(entity)
        if layout and (old_name := _resolve_task_key_column(layout)) != (
            new_name := _resolve_task_key_column(layout | new_columns)
        ):
            target = self.ensure(TARGET, entity, stamped=True)
            target.add_columns({new_name: COLUMN_TYPE})
            target.rewrite(
                lambda df: df.withColumns(
                    {new_name: F.coalesce(new_name, old_name), old_name: F.lit(None)}
                )
            )
            # Drop the catalog entry so the table is re-registered with the new field in the correct position.
            self.spark.sql(f"DROP TABLE {target.name}")
            del self._ensured[TARGET, entity]


def _resolve_task_key_column(layout: Layout) -> str:
    existing_names = {name.lower() for name in layout}
    return next(
        name
        for n in count()
        if (name := TASK_KEY_COLUMN + "_" * n) not in existing_names
    )
