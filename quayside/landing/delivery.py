"""A batch of landed files, parsed once and reused across table loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quayside.landing.records import FILE_COLUMNS, parse_documents, unwrap_records
from quayside.landing.schema import MAX_CELL_LENGTH, get_distinct_fields

CELL_TOO_LONG_REASON = "cell_too_long"

_IS_LOADABLE = "reason IS NULL AND record_key IS NOT NULL"


class LandingBatch:
    """Parsed records written to ``folder``, partitioned by entity so each table load reads only its own partition.

    ``entities`` lists the entities with at least one file, and ``filled_entities`` contains those with at
    least one loadable record.
    """

    def __init__(self, files_df: DataFrame, folder: str):
        cell_values = F.concat(
            F.array("record_key", "source_file"), F.map_values("fields")
        )
        is_too_long = F.exists(
            cell_values, lambda value: F.length(value) > MAX_CELL_LENGTH
        )
        records_df = unwrap_records(
            parse_documents(files_df), keep_files=True
        ).withColumn("is_too_long", is_too_long)
        batch_df = records_df.select(
            *FILE_COLUMNS,
            "record_key",
            "field_names",
            "fields",
            F.when(F.col("is_too_long"), CELL_TOO_LONG_REASON)
            .otherwise(F.col("reason"))
            .alias("reason"),
            F.when(F.col("is_too_long"), F.to_json("fields"))
            .otherwise(F.col("payload"))
            .alias("payload"),
            F.md5("entity").alias("part"),
        )
        observation = Observation()
        all_entities = F.collect_set("entity").alias("every")
        loadable_entities = F.collect_set(
            F.when(F.expr(_IS_LOADABLE), F.col("entity"))
        ).alias("filled")
        # Rebalance so that a small entity is written as one file and a large one is split across tasks.
        batch_df.hint("rebalance", "part").observe(
            observation, all_entities, loadable_entities
        ).write.partitionBy("part").parquet(folder)
        self.entities = sorted(observation.get["every"])
        self.filled_entities = set(observation.get["filled"])
        self._rows = files_df.sparkSession.read.schema(batch_df.schema).parquet(folder)

    def records(self, entity: str | None = None) -> DataFrame:
        """Return the loadable records, optionally filtered to one entity."""
        loadable_df = self._rows.filter(_IS_LOADABLE)
        return (
            loadable_df
            if entity is None
            else loadable_df.filter(F.col("part") == F.md5(F.lit(entity)))
        )

    def fields(self) -> DataFrame:
        """Return the distinct ``(entity, field)`` pairs, including those from records rejected as too long."""
        return get_distinct_fields(self._rows)

    def rejects(self) -> DataFrame:
        """Return the invalid files and the records with a value that exceeds ``MAX_CELL_LENGTH``."""
        return self._rows.filter("reason IS NOT NULL")

    def bad_files(self) -> DataFrame:
        """Return one row per file that has no valid document."""
        return self.rejects().filter("record_key IS NULL")

    def file_counts(self) -> DataFrame:
        """Return ``n_files`` and ``n_bad_files`` for each entity."""
        is_bad_file = F.isnotnull("reason") & F.isnull("record_key")
        return self._rows.groupBy("entity").agg(
            F.count_distinct("source_file").alias("n_files"),
            F.count_if(is_bad_file).alias("n_bad_files"),
        )
