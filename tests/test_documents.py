"""JSON parsing and column naming for landed files, checked against a pure Python reference model."""

import json
import random

import pytest

from quayside.landing import nested, profiles
from quayside.landing.ddl import Layers, build_create_statements
from quayside.landing.records import parse_documents, record_fields, unwrap_records
from quayside.landing.schema import collect_layouts, discover_schema, order_columns
from quayside.schemas import LANDED_FILES_SCHEMA
from tests import landing_model as model
from tests.helpers import assert_same_rows, make_df

JSON_NUMBERS = """0 -0 -0.0 7 10.50 0.1 0.0000001 1.0 100 1e3 1E-400 -2.5e+300 123456789012345678901 9223372036854775807
    0.1234567890123456789012345678901234567890 1234567890123456789012345678901234567890123""".split()

JSON_VALUES = [
    *JSON_NUMBERS,
    *(
        "null",
        "true",
        "false",
        '""',
        '"null"',
        '" 1.50 "',
        '"1.50,"',
        r'"q\"1.50]\\"',
        r'"é😀\n"',
    ),
    *(
        "[]",
        "{}",
        '[1.50 , "x", null, [1e2]]',
        '{ "a": 1.10, "b": {"c": "\\t"} }',
        '{"z": 1, "a": 2, "z": 3}',
    ),
]

# Synthetic documents that are either invalid or valid edge cases.
PAYLOADS = [
    *(
        "",
        " ",
        "null",
        "7",
        "[]",
        '"users"',
        "<html>",
        "{}",
        '{"users"',
        '{"users": {}',
        '{"users": {}}}',
    ),
    *(
        '{"users": {}} {}',
        '{"users": {}}, 1',
        '{"users": {}}]',
        '{"users": {},}',
        "{'users': {}}",
        "{users: {}}",
    ),
    *(
        '{"users": {}} // note',
        '\ufeff{"users": {}}',
        ' \r\n\t{"users": {}}\n',
        '{"Users": {}}',
        '{"\\u0075sers": {}}',
    ),
    *(
        '{"users": null}',
        '{"users": []}',
        '{"users": "{}"}',
        '{"users": {}, "users": 1}',
        '{"users": 1, "users": {}}',
    ),
    *(
        f'{{"users": {{"1": {record}}}}}'
        for record in ("null", "[]", '"{}"', "1.50", '1, "1": {}', '{}, "1": 1')
    ),
    *(
        f'{{"users": {{}}, "other": {value}}}'
        for value in ("NaN", "-Infinity", "01", "1.", ".5", "+1", "1e", '"\n"')
    ),
]


def parse_payloads(spark, payloads, **options):
    files = [
        {"source_file": f"Users/{n}", "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    return parse_documents(make_df(spark, LANDED_FILES_SCHEMA, *files), **options)


def make_single_record_payload(values) -> str:
    return (
        '{"users": {"1": {'
        + ", ".join(f'"f{n}": {value}' for n, value in enumerate(values))
        + "}}}"
    )


def corrupt_payload(rng: random.Random, payload: str) -> str:
    """Randomly delete, insert or replace one character of the payload to fuzz the parser."""
    position = rng.randrange(len(payload))
    return (
        payload[:position]
        + rng.choice(["", *'{}[]",:.-0e \\'])
        + payload[position + rng.randrange(2) :]
    )


@pytest.mark.parametrize("names_only", [False, True])
def test_file_validation_matches_strict_parser(spark, names_only):
    rng = random.Random(2)
    payloads = [
        *PAYLOADS,
        *(
            corrupt_payload(rng, make_single_record_payload(rng.sample(JSON_VALUES, 3)))
            for _ in range(3000)
        ),
    ]
    parsed_df = parse_payloads(spark, payloads, names_only=names_only).select(
        "payload", "reason"
    )
    assert_same_rows(
        parsed_df,
        [(payload, model.parse_payload("Users/", payload)[0]) for payload in payloads],
    )


@pytest.mark.parametrize(
    "values", [JSON_VALUES[:-1], JSON_VALUES], ids=["unique names", "a repeated name"]
)
def test_parsing_preserves_json_type_and_precision(spark, values):
    payload = make_single_record_payload(values)
    fields = model.parse_payload("Users/", payload)[1]["1"]
    records_df = unwrap_records(parse_payloads(spark, [payload]))
    expected = [
        (name, model.kind(value), model.text(value)) for name, value in fields.items()
    ]
    assert_same_rows(
        record_fields(records_df).select("field", "kind", "value"), expected
    )
    assert records_df.first().fields == {name: text for name, _, text in expected}


def test_bigint_is_inferred_from_value_not_notation(spark):
    bigints = [
        "12",
        "-0.0",
        "12.0",
        "1.2e1",
        "1200e-2",
        "0e999",
        "9223372036854775807",
        "-9223372036854775808",
    ]
    decimals = [
        "12.5",
        "1e-1",
        "1201e-2",
        "9223372036854775808",
        "1e19",
        "1e999",
        "1." + "0" * 50 + "1",
    ]
    profile_df = profiles.field_type_profile(
        unwrap_records(
            parse_payloads(spark, [make_single_record_payload(bigints + decimals)])
        )
    )
    expected = [
        (f"f{n}", "bigint" if number in bigints else "decimal")
        for n, number in enumerate(bigints + decimals)
    ]
    assert_same_rows(profile_df.select("field", "suggested_type"), expected)


def test_nested_paths_have_no_depth_limit(spark):
    payload = make_single_record_payload(['[{"a.b": ' * 10 + "1.0" + "}]" * 10])
    paths_df = nested.profile_nested_paths(
        unwrap_records(parse_payloads(spark, [payload]))
    )
    deepest = paths_df.orderBy(paths_df.depth.desc()).first()
    assert (paths_df.count(), deepest.depth, deepest.kind, deepest.path) == (
        21,
        21,
        "number",
        "f0" + "[].a\\.b" * 10,
    )


def test_colliding_names_get_first_available_suffix_and_remain_stable(spark):
    rng = random.Random(4)
    names = "ID Id iD id_2 ID_3 Source_File source_file a A a_2 A_2 a_3 a_2_2 a_02 É é _ Z".split() + [
        "",
        "a ",
    ]
    batches = [
        {f"e{n}": rng.sample(names, rng.randrange(12)) for n in range(first, 80)}
        for first in (20, 0)
    ]
    columns_df, expected = None, {}
    for batch in batches:
        rows = [
            {"entity": entity, "field": field}
            for entity, fields in batch.items()
            for field in [None, *fields]
        ]
        added_df = order_columns(
            make_df(spark, {"entity": "string", "field": "string"}, *rows), columns_df
        )
        columns_df = added_df if columns_df is None else columns_df.union(added_df)
        expected |= {
            entity: model.evolve_schema(expected.get(entity), fields)
            for entity, fields in batch.items()
        }
        actual = {
            entity: list(layout.items())
            for entity, layout in collect_layouts(columns_df).items()
        }
        assert actual == {
            entity: list(layout.items()) for entity, layout in expected.items()
        }


def test_ddl_quotes_all_identifiers(spark):
    columns_df = discover_schema(
        parse_payloads(
            spark, [json.dumps({"users": {"1": {"is_current": 1, "a`%s": 2}}})]
        )
    )
    statements = (
        build_create_statements(columns_df, Layers("raw", "st`age", "in_"))
        .orderBy("position")
        .collect()
    )
    column_defs = ", \n\t".join(
        f"{name} varchar(5000)"
        for name in ("`ID`", "`source_file`", "`a``%s`", "`is_current`")
    )
    assert [row.ddl for row in statements] == [
        f"create or replace table `raw`.`Users` ( \n\t{column_defs}\n);",
        f"create or replace table `st``age`.`in_Users` ( \n\t{column_defs}\n);",
    ]
