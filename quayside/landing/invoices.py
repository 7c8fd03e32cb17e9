"""Load landed invoice records into a typed fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.calendars.dimension import DEFAULT_CALENDAR, Calendar
from quayside.functions.rows import stack_rows
from quayside.functions.text import fully_matches
from quayside.landing.records import parse_documents, unwrap_records
from quayside.operators.aggregates import latest_per_key
from quayside.operators.materialize import checkpoint_rows
from quayside.session import run_concurrently
from quayside.sources.tables import Table

ENTITY = "Invoices"

# Accepted amount and date formats.
_AMOUNT_PATTERN = r"-?[0-9]{1,12}(\.[0-9]{1,2})?"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_US_DATE_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})"


def load_invoices(
    files_df: DataFrame,
    fact_table: Table,
    error_table: Table,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Run a full refresh of the fact table and the conversion error table from the landed files."""
    invoices_df = checkpoint_rows(convert_invoices(files_df))

    def overwrite_table(table: Table, df: DataFrame) -> None:
        table.create(dict(df.dtypes)).replace(df)

    run_concurrently(
        files_df.sparkSession,
        lambda: overwrite_table(fact_table, invoice_facts(invoices_df, calendar)),
        lambda: overwrite_table(error_table, find_conversion_errors(invoices_df)),
    )


def filter_invoice_files(files_df: DataFrame) -> DataFrame:
    """Filter landed files, or a file listing, to the invoice entity."""
    return files_df.filter(F.col("source_file").startswith(f"{ENTITY}/"))


def convert_invoices(files_df: DataFrame) -> DataFrame:
    """Return the latest record for each invoice, with ``total`` and ``issued_on`` as both raw and typed values.

    Values are not trimmed or rounded: anything that is not exactly a valid amount or date converts to null.
    """
    fields = F.col("fields")
    raw_df = unwrap_records(parse_documents(filter_invoice_files(files_df))).select(
        "record_key",
        "source_file",
        "landed_at",
        fields["status"].alias("status"),
        F.coalesce(fields["total"], fields["Total"]).alias("total_text"),
        F.when(fields["total"].isNull(), "Total")
        .otherwise("total")
        .alias("total_field"),
        fields["issued_on"].alias("issued_on_text"),
    )
    return latest_per_key(
        raw_df, ["record_key"], ["landed_at", "source_file"]
    ).withColumns(
        {
            "total": _parse_amount(F.col("total_text")),
            "issued_on": _parse_date(F.col("issued_on_text")),
        }
    )


def invoice_facts(
    invoices_df: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build typed fact rows with their date key. ``has_bad_value`` flags rows with a failed conversion."""
    return invoices_df.select(
        "record_key",
        "source_file",
        "status",
        "total",
        "issued_on",
        calendar.key(F.col("issued_on")).alias("date_key"),
        F.coalesce(_unconverted_text("total"), _unconverted_text("issued_on"))
        .isNotNull()
        .alias("has_bad_value"),
    )


def find_conversion_errors(invoices_df: DataFrame) -> DataFrame:
    """Return ``(source_file, record_key, field, value)`` for each value that failed type conversion."""
    unpivoted_errors = stack_rows(
        ("field", "value"),
        ("total_field", _unconverted_text("total")),
        (F.lit("issued_on"), _unconverted_text("issued_on")),
    )
    return invoices_df.select("source_file", "record_key", unpivoted_errors).filter(
        "value IS NOT NULL"
    )


def _parse_amount(text: Column) -> Column:
    return F.when(fully_matches(text, _AMOUNT_PATTERN), text.try_cast("decimal(14,2)"))


def _parse_date(text: Column) -> Column:
    ymd_text = F.regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2")
    return (
        F.when(fully_matches(text, _ISO_DATE_PATTERN), text)
        .when(fully_matches(text, _US_DATE_PATTERN), ymd_text)
        .try_cast("date")
    )


def _unconverted_text(column_name: str) -> Column:
    return F.when(F.isnull(column_name), F.col(f"{column_name}_text"))
