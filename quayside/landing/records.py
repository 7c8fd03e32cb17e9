"""Parse files ``(source_file, landed_at, payload)`` into documents, records and fields without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from quayside.functions import json_values
from quayside.functions.json_fallback import reparse_records

FILE_COLUMNS = ("entity", "source_file", "landed_at")

# This JSON member only duplicates the record key, so it is not treated as a field.
KEY_FIELD = "id"


class InvalidLandingFileError(ValueError):
    """Raised when a landed file cannot be loaded and skipping invalid files is not enabled."""


def with_entity(files: DataFrame) -> DataFrame:
    """Add ``entity``, the file's first folder. Files outside any folder are left out."""
    return files.filter(F.instr("source_file", "/") > 1).withColumn(
        "entity", F.substring_index("source_file", "/", 1)
    )


def parse_documents(files: DataFrame, *, names_only: bool = False) -> DataFrame:
    """Parse each file once, adding either its ``records`` or a rejection ``reason``.

    The reason is the first match among ``bad_json``, ``missing_member``, ``member_not_object``
    and ``record_not_object``. Top-level members other than the one named after the entity are ignored.
    ``names_only`` halves the run time, but keeps only each record's member names.

    Files that Spark's parser rejects, including oversized ones, go through a fallback parser before being marked invalid.
    """
    payload, checksummed, document, records = map(
        F.col, ("payload", "sealed", "document", "records")
    )
    entity_key = F.lower("entity")
    value_type = "struct<>" if names_only else "variant"
    parsed = (
        with_entity(files)
        .withColumn(
            "sealed",
            json_values.parse_json_with_checksum(payload, exact_numbers=not names_only),
        )
        .withColumn(
            "document", F.try_variant_get(checksummed, "$[0]", "map<string,variant>")
        )
        .withColumn(
            "records",
            document[entity_key].try_cast(f"map<string,map<string,{value_type}>>"),
        )
    )
    error_reason = (
        F.when(~json_values.is_single_json_value(checksummed, payload), "bad_json")
        .when(
            document.isNull() | ~F.map_contains_key(document, entity_key),
            "missing_member",
        )
        .when(records.isNull(), "member_not_object")
        .when(F.exists(F.map_values(records), F.isnull), "record_not_object")
    )
    unparsed_payload = F.when(checksummed.isNull() & F.is_valid_utf8(payload), payload)
    first_pass = F.struct(
        F.col("fault").alias("reason"),
        F.when(F.isnull("fault"), records).alias("records"),
        "refused",
    )
    # Predicates on generator output cannot be pushed down, so filtering on these columns does not repeat the parse.
    validated = parsed.withColumns(
        {"fault": error_reason, "refused": unparsed_payload}
    ).select(*FILE_COLUMNS, "payload", F.inline(F.array(first_pass)))
    reparsed = validated.withColumn(
        "second", reparse_records(F.col("refused"), entity_key, F.col("source_file"))
    )
    value_sql = (
        "CAST(NULL AS STRUCT<>)"
        if names_only
        else "coalesce(CAST(text AS VARIANT), parse_json('null'))"
    )
    fallback_sql = f"transform_values(second.records, (key, record) -> transform_values(record, (name, text) -> {value_sql}))"
    parse_result = F.expr(
        f"IF(second IS NULL, struct(reason, records), struct(second.reason, {fallback_sql} AS records))"
    )
    return reparsed.select(*FILE_COLUMNS, "payload", F.inline(F.array(parse_result)))


def get_rejected_documents(documents: DataFrame) -> DataFrame:
    """Return the invalid files with their rejection reason and payload."""
    return documents.filter("reason IS NOT NULL").select(
        *FILE_COLUMNS, "reason", "payload"
    )


def require_valid_documents(documents: DataFrame) -> None:
    """Raise :class:`InvalidLandingFileError` if any file is invalid, naming the first one."""
    invalid = documents.filter("reason IS NOT NULL")
    n_invalid, first_invalid = invalid.agg(
        F.count("*"), F.min(F.struct("source_file", "reason"))
    ).first()
    if n_invalid:
        raise InvalidLandingFileError(
            f"{n_invalid} file(s) cannot be loaded; the first is {first_invalid.source_file!r}: {first_invalid.reason}."
        )


def unwrap_records(documents: DataFrame, *, keep_files: bool = False) -> DataFrame:
    """Explode valid files into one row per record, with sorted ``field_names``.

    Unless only names were parsed, ``members`` holds the parsed values and ``fields`` holds each field as
    text; Spark prunes whichever is unused. With ``keep_files``, a file without records produces one row
    with a null ``record_key``, and an invalid file also keeps its ``reason`` and ``payload``.
    """
    explode = F.explode_outer if keep_files else F.explode
    # Keep the payload only for invalid files, to avoid copying it to every record of a valid file.
    pruned = documents.withColumn(
        "payload", F.when(F.isnotnull("reason"), F.col("payload"))
    )
    file_columns = [*FILE_COLUMNS, "reason", "payload"] if keep_files else FILE_COLUMNS
    records = pruned.select(
        *file_columns, explode("records").alias("record_key", "members")
    )
    with_field_names = records.withColumn(
        "field_names", F.sort_array(F.array_remove(F.map_keys("members"), KEY_FIELD))
    )
    if records.schema["members"].dataType.valueType != VariantType():
        return with_field_names.drop("members")
    fields = F.map_filter("members", lambda name, _: name != KEY_FIELD)
    return with_field_names.withColumn("fields", json_values.json_text_map(fields))


def explode_parsed_fields(records: DataFrame) -> DataFrame:
    """Return one row per record and top-level ``field``, with its variant value in ``parsed``."""
    members = records.select(
        *FILE_COLUMNS, "record_key", F.explode("members").alias("field", "parsed")
    )
    return members.filter(F.col("field") != KEY_FIELD)


def record_fields(records: DataFrame) -> DataFrame:
    """Return one row per record and top-level ``field``, with its JSON type in ``kind`` and its text in ``value``."""
    parsed = F.col("parsed")
    derived_columns = {
        "kind": json_values.json_type(parsed),
        "value": json_values.json_text(parsed),
    }
    return explode_parsed_fields(records).withColumns(derived_columns).drop("parsed")
