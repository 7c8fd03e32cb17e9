"""Peak memory usage of the Python functions in a landing load, invoked directly as a Spark task would invoke them."""

import json
import tracemalloc
from collections.abc import Callable
from unittest.mock import MagicMock

import pyarrow as pa
from pyspark.sql import functions as F

from quayside.functions.json_fallback import reparse_records
from quayside.schemas import FILE_LISTING_SCHEMA
from quayside.sources.files import read_files
from tests.helpers import make_df, write_landing_files


def measure_peak_memory(func: Callable[[], object]) -> tuple[object, int]:
    """Return the result of `func` and its peak Python heap usage in bytes. A warm-up call excludes import overhead."""
    func()
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_read_files_peak_memory_is_fraction_of_total_file_size(
    spark, tmp_path, monkeypatch
):
    contents = {f"users/{n}": f"{n:05}" * 10_000 for n in range(200)}
    listing_df = make_df(spark, FILE_LISTING_SCHEMA)
    mock_map_in_arrow = MagicMock()
    monkeypatch.setattr(type(listing_df), "mapInArrow", mock_map_in_arrow)
    read_files(write_landing_files(tmp_path, contents), listing_df)
    read_partition = mock_map_in_arrow.call_args.args[0]
    input_batch = pa.record_batch({"source_file": list(contents)})

    batches, peak = measure_peak_memory(
        lambda: list(read_partition(iter([input_batch])))
    )
    assert {
        row["source_file"]: row["content"].decode()
        for batch in batches
        for row in batch.to_pylist()
    } == contents
    assert peak < sum(map(len, contents.values())) / 4


def test_reparse_records_parses_one_document_at_a_time(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", mock_arrow_udf := MagicMock())
    reparse_records(None, None, None)
    documents = [
        {f"{n}-{key}": {"note": "x" * 40} for key in range(100)} if n % 3 else None
        for n in range(300)
    ]
    json_strings = pa.array(
        [records and json.dumps({"users": records}) for records in documents]
    )
    reparse_batch = mock_arrow_udf.call_args.args[0]
    names = pa.array(["users"] * len(json_strings))

    results, peak = measure_peak_memory(
        lambda: reparse_batch(json_strings, names, names)
    )
    actual = [
        result and {key: dict(row) for key, row in result["records"]}
        for result in results.to_pylist()
    ]
    assert actual == documents
    assert reparse_batch(json_strings[:1], names[:1], names[:1]).to_pylist() == [None]
    assert peak < json_strings.nbytes / 2
