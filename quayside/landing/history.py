"""Schema drift and field-level change detection across deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import start_of_week
from quayside.functions.rows import explode_with_null_sentinel, stack_rows
from quayside.operators.materialize import checkpoint_rows
from quayside.operators.ordered import with_previous


def detect_schema_drift(records_df: DataFrame) -> DataFrame:
    """Return the fields that are ``new``, ``returned`` or ``dropped`` since the entity's previous active week.

    Weeks start on Sunday, and a week is active if the entity has a record in it. Records are first
    aggregated to a count per field and week, so each window partition has at most one row per week.
    """
    # The null sentinel marks a week as active even if its records have no fields.
    fields_df = records_df.withColumn(
        "week", start_of_week(F.to_date("landed_at"))
    ).select("entity", "week", explode_with_null_sentinel("field_names").alias("field"))
    counts_df = checkpoint_rows(
        fields_df.groupBy("entity", "week", "field").agg(
            F.count("*").alias("n_records")
        )
    )
    window = Window.partitionBy("entity", "field").orderBy("week")
    counts_df = counts_df.withColumns(
        {
            "seen_before": F.lag("week").over(window),
            "seen_after": F.lead("week").over(window),
        }
    )
    active_weeks_df = counts_df.filter("field IS NULL").select(
        "entity",
        "week",
        F.col("seen_before").alias("week_before"),
        F.col("seen_after").alias("week_after"),
    )
    new_or_returned = F.when(F.isnull("seen_before"), "new").otherwise("returned")
    drift_events = stack_rows(
        ("week_start", "drift"),
        ("week", F.when(~F.equal_null("seen_before", "week_before"), new_or_returned)),
        ("week_after", F.when(~F.equal_null("seen_after", "week_after"), "dropped")),
    )
    return (
        counts_df.filter("field IS NOT NULL")
        .join(active_weeks_df, ["entity", "week"])
        .select("entity", "field", "n_records", drift_events)
        .filter("drift IS NOT NULL")
        .select("entity", "week_start", "field", "drift", "n_records")
    )


def detect_field_changes(records_df: DataFrame) -> DataFrame:
    """Return the fields ``added``, ``removed`` or ``changed`` between consecutive versions of each record."""
    key_cols = ["record_key", "entity"]
    order_cols = ["landed_at", "source_file"]
    versions_df = checkpoint_rows(records_df.select(*key_cols, *order_cols, "fields"))
    version_pairs_df = with_previous(
        versions_df, key_cols, order_cols, ["fields"]
    ).filter("previous_fields IS NOT NULL")

    def wrap_values(map_col: str) -> Column:
        """Wrap each map value in an array to distinguish a null field from a missing one."""
        return F.transform_values(map_col, lambda _, value: F.array(value))

    zipped_fields = F.map_zip_with(
        wrap_values("previous_fields"),
        wrap_values("fields"),
        lambda _, old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    field_pairs_df = version_pairs_df.select(
        *key_cols, "source_file", F.explode(zipped_fields).alias("field", "pair")
    )
    old, new = F.col("pair.old"), F.col("pair.new")
    return field_pairs_df.filter(~old.eqNullSafe(new)).select(
        "entity",
        "record_key",
        "source_file",
        "field",
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        old[0].alias("old_value"),
        new[0].alias("new_value"),
    )
