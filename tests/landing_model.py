"""Pure-Python reference implementation of the landing-file ingestion rules, used as a test oracle."""

from __future__ import annotations

import json
from collections.abc import Iterable
from itertools import count


class JsonNumber(str):
    """A JSON number that preserves its original text."""


def parse_payload(source_file: str, payload: str) -> tuple[str | None, dict[str, dict]]:
    """Return ``(reject_reason, {})`` for an invalid file, or ``(None, records)`` with each record's fields by key."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        document = json.loads(
            payload,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return "bad_json", {}
    member = source_file.split("/")[0].lower()
    if not isinstance(document, dict) or member not in document:
        return "missing_member", {}
    if not isinstance(document[member], dict):
        return "member_not_object", {}
    if not all(isinstance(record, dict) for record in document[member].values()):
        return "record_not_object", {}
    return None, {
        key: {k: v for k, v in record.items() if k != "id"}
        for key, record in document[member].items()
    }


def kind(value) -> str:
    return {
        JsonNumber: "number",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }.get(type(value), "null")


def text(value) -> str | None:
    return value if value is None or isinstance(value, str) else _to_compact_json(value)


def evolve_schema(
    columns: dict[str, str | None] | None, fields: Iterable[str]
) -> dict[str, str | None]:
    """Return a table's column-to-field mapping after adding a column for each new field."""
    columns = dict(columns or {"ID": None, "source_file": None})
    new_fields = sorted(
        set(fields) - set(columns.values()), key=lambda field: (field.lower(), field)
    )
    for field in new_fields:
        existing_names = {name.lower() for name in columns}
        reserved_names = existing_names | {
            new_field.lower() for new_field in new_fields
        }
        available_names = (
            f"{field}_{n}"
            for n in count(2)
            if f"{field}_{n}".lower() not in reserved_names
        )
        columns[next(available_names) if field.lower() in existing_names else field] = (
            field
        )
    return columns


def _to_compact_json(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(name)}:{_to_compact_json(value[name])}"
                for name in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    return (
        value
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )
