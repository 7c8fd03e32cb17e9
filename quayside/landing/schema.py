"""Schema discovery: derive each entity's ordered columns from the field names of all records.

No sampling is used. Only distinct names are shuffled, so the work after the scan scales with
schema size rather than data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.rows import stack_rows
from quayside.functions.text import fold_case
from quayside.landing.records import unwrap_records

# Every discovered table starts with the record key and source file, and all its columns are strings.
KEY_COLUMN = "ID"
LEADING_COLUMNS = (KEY_COLUMN, "source_file")
MAX_CELL_LENGTH = 5000
COLUMN_TYPE = f"varchar({MAX_CELL_LENGTH})"

COLUMN_LIST_SCHEMA = {
    "entity": "string",
    "ordinal": "int",
    "column_name": "string",
    "field": "string",
}

Layout = dict[str, str | None]
"""Ordered mapping of an entity's column names to their source fields; leading columns map to ``None``."""


def get_distinct_fields(records: DataFrame) -> DataFrame:
    """Return the distinct, case-sensitive ``(entity, field)`` pairs. A null field only marks that the entity exists."""
    return records.select(
        "entity", F.explode_outer("field_names").alias("field")
    ).distinct()


def discover_schema(documents: DataFrame) -> DataFrame:
    """Return the ordered columns of every entity, including entities with no records or valid files."""
    return order_columns(
        get_distinct_fields(unwrap_records(documents, keep_files=True))
    )


def order_columns(fields: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Map discovered fields to columns, returning ``(entity, ordinal, column_name, field)``.

    Fields follow the leading columns in case-insensitive order. A field whose name collides with an
    earlier column, ignoring case, gets the first suffix of ``_2``, ``_3``, ... that no field or column uses.
    Any ``existing`` columns keep their names and ordinals, and only new columns are returned.
    """
    # Each leading column has its own sort section, and all fields share the last one.
    field_section = len(LEADING_COLUMNS)
    candidates = fields.select(
        "entity",
        F.posexplode(F.array(*map(F.lit, LEADING_COLUMNS), "field")).alias(
            "section", "name"
        ),
        F.lit(None).cast("int").alias("ordinal"),
        F.lit(None).cast("string").alias("column_name"),
    )
    if existing is not None:
        section = F.least(F.col("ordinal") - 1, F.lit(field_section))
        name = F.coalesce("field", "column_name")
        candidates = candidates.union(
            existing.select("entity", section, name, "ordinal", "column_name")
        )
    columns = (
        candidates.filter("name IS NOT NULL")
        .groupBy("entity", "section", "name")
        .agg(
            F.max("ordinal").alias("ordinal"), F.max("column_name").alias("column_name")
        )
    )
    ordinal_window = Window.partitionBy("entity").orderBy(
        F.asc_nulls_last("ordinal"), "section", F.lower("name"), "name"
    )
    numbered = _resolve_collisions(columns).withColumns(
        {
            "ordinal": F.row_number().over(ordinal_window),
            "field": F.when(F.col("section") == field_section, F.col("name")),
        }
    )
    return numbered.filter("is_new").select(*COLUMN_LIST_SCHEMA)


def collect_layouts(columns: DataFrame) -> dict[str, Layout]:
    """Collect column layouts to the driver for issuing DDL, keyed by entity in code point order."""
    layouts: dict[str, Layout] = {}
    for entity, _, column_name, field in sorted(
        columns.select(*COLUMN_LIST_SCHEMA).collect()
    ):
        layouts.setdefault(entity, {})[column_name] = field
    return layouts


def _resolve_collisions(columns: DataFrame) -> DataFrame:
    """Fill in the missing ``column_name`` values, and mark those rows ``is_new``.

    Names that are equal ignoring case collide on the same ``stem``. A name such as ``total_2`` also
    reserves the suffix ``2`` for the stem ``total``.
    """
    folded_name = fold_case(F.coalesce("column_name", "name"))
    candidate = F.struct(
        F.isnull("ordinal").alias("is_new"), "section", "name", "ordinal", "column_name"
    )
    suffix_digits = F.regexp_substr(folded_name, F.lit(r"(?<=_)[1-9][0-9]{0,8}\z"))
    base_name = F.left(folded_name, F.length(folded_name) - F.length(suffix_digits) - 1)
    stem_entries = columns.select(
        "entity",
        stack_rows(
            ("stem", "rival", "suffix"),
            (folded_name, candidate, None),
            (base_name, None, suffix_digits.cast("int")),
        ),
    )
    stems = (
        stem_entries.filter("stem IS NOT NULL")
        .groupBy("entity", "stem")
        .agg(
            F.sort_array(F.collect_list("rival")).alias("rivals"),
            F.collect_set("suffix").alias("taken"),
        )
    )
    unused_suffixes = F.array_except(
        F.sequence(F.lit(2), 2 + F.size("rivals") + F.size("taken")), "taken"
    )
    suffixes = F.concat(F.array(F.lit(None)), unused_suffixes)
    ranked = stems.select(
        "entity",
        suffixes.alias("suffixes"),
        F.posexplode("rivals").alias("rank", "rival"),
    )
    suffixed = ranked.select(
        "entity", "rival.*", F.get("suffixes", "rank").cast("string").alias("suffix")
    )
    return suffixed.withColumn(
        "column_name", F.coalesce("column_name", F.concat_ws("_", "name", "suffix"))
    )
