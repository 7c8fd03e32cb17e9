"""Valid JSON that exceeds the limits of Spark's built-in parser, tested with synthetic documents."""

import json

import pytest
from pyspark.sql import functions as F

from quayside.landing.nested import profile_nested_paths
from quayside.landing.records import parse_documents, record_fields, unwrap_records
from quayside.landing.tables import STAGE
from quayside.plans import landing_setup
from quayside.plans.landing_loads import LandingLoader
from quayside.sources.files import read_landing_folder
from tests.helpers import assert_same_rows, write_landing_files

DEEPLY_NESTED_JSON = "[" * 1100 + "1.50" + "]" * 1100
LONG_NAME = "n" * 60_000


def read_records(spark, root, **options):
    return unwrap_records(parse_documents(read_landing_folder(spark, root), **options))


def test_parses_deeply_nested_values_long_names_and_long_numbers(
    spark, warehouse, tmp_path
):
    cases = {
        "deep": ("f", "array", DEEPLY_NESTED_JSON),
        "name": (LONG_NAME, "boolean", "true"),
        "long": ("f", "number", "7" * 5000),
    }
    files = {
        f"users/{key}": f'{{"users": {{"{key}": {{"{n}": {v}}}}}}}'
        for key, (n, _, v) in cases.items()
    }
    root = write_landing_files(
        tmp_path, {**files, "users/cut": files["users/deep"][:-1]}
    )
    fields_df = record_fields(read_records(spark, root)).select(
        "record_key", "field", "kind", "value"
    )
    assert_same_rows(fields_df, [(key, *case) for key, case in cases.items()])
    rejects_df = landing_setup.validate_folder(warehouse, root, skip_bad_files=True)
    assert_same_rows(rejects_df, [("users/cut", "users", "bad_json")])


def test_nested_paths_are_profiled_beyond_spark_depth_limit(spark, tmp_path):
    root = write_landing_files(
        tmp_path,
        {"users/1": f'{{"users": {{"1": {{"f": {{"a.b": {DEEPLY_NESTED_JSON}}}}}}}}}'},
    )
    paths = profile_nested_paths(read_records(spark, root)).orderBy("depth").collect()
    assert [path.depth for path in paths] == list(range(1, 1103))
    assert paths[-1][1:] == ("f.a\\.b" + "[]" * 1100, "number", 1102, 1)


def test_only_record_with_oversized_string_is_quarantined(spark, warehouse, tmp_path):
    records = {"huge": {"note": "x" * 21_000_000}, "fine": {"note": "y"}}
    root = write_landing_files(tmp_path, {"users/1": json.dumps({"users": records})})
    loader = LandingLoader(warehouse)
    loader.stage(read_landing_folder(spark, root))
    assert_same_rows(
        loader.tables.table(STAGE, "users").read(), [("fine", "users/1", "y")]
    )
    assert_same_rows(
        loader.quarantine.read().select("record_key", "reason"),
        [("huge", "cell_too_long")],
    )


def test_reads_all_records_from_file_exceeding_variant_size_limit(spark, tmp_path):
    root = write_landing_files(
        tmp_path,
        {
            "users/1": json.dumps(
                {"users": {n: {"note": "x" * 1000} for n in range(140_000)}}
            )
        },
    )
    counts_df = (
        read_records(spark, root, names_only=True)
        .groupBy("field_names")
        .agg(F.count_distinct("record_key"))
    )
    assert counts_df.collect() == [(["note"], 140_000)]


def test_file_too_deep_for_any_parser_raises_with_file_name(spark, tmp_path):
    root = write_landing_files(
        tmp_path,
        {"users/abyss": '{"users": {}, "x": ' + "[" * 200_000 + "]" * 200_000 + "}"},
    )
    with pytest.raises(Exception, match="'users/abyss' is nested too deeply"):
        read_records(spark, root).count()
