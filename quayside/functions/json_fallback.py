"""Fallback parsing with Python's ``json`` module for documents that Spark's parser rejects.

Spark returns null for syntax errors, but also for duplicate object keys and for documents, strings, keys,
numbers or nesting that exceed its limits. Only those inputs are reparsed here, to separate malformed JSON
from valid JSON that Spark cannot handle.

The UDFs are self-contained, so executors need PyArrow but not this package.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.json_values import PATH_SPECIAL_CHARS_PATTERN, VERBATIM_TAG


def reparse_records(payload: Column, member: Column, source_file: Column) -> Column:
    """Parse a payload into a struct with either a rejection ``reason`` or the ``records`` under ``member``.

    A null payload yields null. Each field value is a string, null, or compact JSON prefixed with
    ``VERBATIM_TAG``. A document nested too deeply even for Python's parser fails the job with an error
    that names the file.
    """
    result_type = pa.struct(
        {
            "reason": pa.string(),
            "records": pa.map_(pa.string(), pa.map_(pa.string(), pa.string())),
        }
    )

    def to_utf8(text: str) -> bytes:
        return text.encode(errors="replace")

    def serialize_value(value: object) -> bytes | None:
        if value is None or isinstance(value, str):
            return value and to_utf8(value)
        return to_utf8(
            VERBATIM_TAG
            + json.dumps(
                value, ensure_ascii=False, separators=(",", ":"), sort_keys=True
            )
        )

    def parse_document(text: str, member_name: str, file: str) -> tuple:
        try:
            add_tag = VERBATIM_TAG.__add__
            # NaN and Infinity are not valid JSON; parse_constant=int raises ValueError for them.
            document = json.loads(
                text, parse_int=add_tag, parse_float=add_tag, parse_constant=int
            )
            if not isinstance(document, dict) or member_name not in document:
                return "missing_member", None
            if not isinstance(records := document[member_name], dict):
                return "member_not_object", None
            if not all(isinstance(record, dict) for record in records.values()):
                return "record_not_object", None
            return None, {
                to_utf8(key): {to_utf8(k): serialize_value(v) for k, v in row.items()}
                for key, row in records.items()
            }
        except ValueError:
            return "bad_json", None
        except RecursionError:
            raise ValueError(
                f"The file {file!r} is nested too deeply to be read."
            ) from None

    def parse_batch(
        payloads: pa.Array, member_names: pa.Array, files: pa.Array
    ) -> pa.Array:
        """Convert one document at a time to Arrow, since Python objects use far more memory than the raw JSON."""
        results = [pa.array([], result_type)]
        result_indices = [None] * len(payloads)
        for i, text in enumerate(payloads):
            if text.is_valid:
                result_indices[i] = len(results) - 1
                results.append(
                    pa.array(
                        [
                            parse_document(
                                text.as_py(), member_names[i].as_py(), files[i].as_py()
                            )
                        ],
                        result_type,
                    )
                )
        return pa.concat_arrays(results).take(pa.array(result_indices, pa.int32()))

    return F.arrow_udf(
        parse_batch, "reason string, records map<string,map<string,string>>"
    )(payload, member, source_file)


def count_nested_values(containers_df: DataFrame) -> DataFrame:
    """Count the values nested inside JSON objects and arrays, by path and JSON type.

    Takes ``(entity, path, depth, n_values, json)`` rows and returns ``(entity, path, kind, depth, n_values)``.
    """
    json_types = {
        str: "string",
        bytes: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
        type(None): "null",
    }
    row_type = pa.struct(
        dict.fromkeys(("entity", "path", "kind"), pa.string())
        | {"depth": pa.int32(), "n": pa.int64()}
    )

    def get_children(path: str, value: object) -> list[tuple[str, object]]:
        if isinstance(value, dict):
            return [
                (
                    path + "." + re.sub(PATH_SPECIAL_CHARS_PATTERN, r"\\\g<0>", name),
                    child,
                )
                for name, child in value.items()
            ]
        return (
            [(path + "[]", child) for child in value] if isinstance(value, list) else []
        )

    def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for row in batch.to_pylist():
                value = json.loads(
                    row["json"], parse_int=str.encode, parse_float=str.encode
                )
                stack = [(row["path"], row["depth"], value)]
                while stack:
                    path, depth, value = stack.pop()
                    for child_path, child in get_children(path, value):
                        encoded_path = child_path.encode(errors="replace")
                        counts[
                            row["entity"],
                            encoded_path,
                            json_types[type(child)],
                            depth + 1,
                        ] += row["n_values"]
                        stack.append((child_path, depth + 1, child))
            yield pa.RecordBatch.from_struct_array(
                pa.array([(*key, n) for key, n in counts.items()], row_type)
            )

    return containers_df.mapInArrow(
        count_paths,
        "entity string, path string, kind string, depth int, n_values bigint",
    )
