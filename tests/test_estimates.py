"""Approximate queries: sketches are checked against their error bounds, and heuristics against synthetic cases."""

import json
import random
from bisect import bisect_left, bisect_right

import pytest

from quayside.landing import duckdb_sql as landing_sql
from quayside.landing import queries as landing
from quayside.landing.profiles import estimate_field_cardinality
from quayside.landing.records import parse_documents, unwrap_records
from quayside.landing.renames import suggest_field_renames
from quayside.landing.successors import find_field_successors
from quayside.monitoring import queries as monitoring
from quayside.monitoring.message_groups import failure_message_groups
from quayside.schemas import ETL_MESSAGE_LOG_SCHEMA, LANDED_FILES_SCHEMA
from tests.helpers import assert_same_rows, day, query_duckdb, make_df


@pytest.fixture(params=["supplied_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def make_user_records(spark, records):
    file = {
        "source_file": "users/all",
        "payload": json.dumps({"users": dict(enumerate(records))}),
    }
    return unwrap_records(parse_documents(make_df(spark, LANDED_FILES_SCHEMA, file)))


def test_cardinality_estimates_are_close_to_exact_counts(spark, folder):
    sql = f"""SELECT (entity, field), count(*), count(DISTINCT value) FROM ({landing_sql.RECORD_FIELDS})
        WHERE kind IN ('string', 'number', 'boolean') GROUP BY ALL"""
    estimates = {
        row[:2]: row
        for row in landing.approx_field_cardinality(spark, folder).collect()
    }
    for field, n_values, n_distinct in query_duckdb(folder, sql):
        estimate = estimates.pop(field)
        assert 1 <= estimate.approx_distinct <= estimate.n_values == n_values
        assert estimate.approx_distinct == pytest.approx(n_distinct, rel=0.05, abs=2)
    assert not estimates


def test_cardinality_estimate_stays_accurate_beyond_sketch_capacity(spark):
    estimate = estimate_field_cardinality(
        make_user_records(spark, ({"code": n // 2} for n in range(100_000)))
    ).first()
    assert estimate.approx_distinct == pytest.approx(50_000, rel=0.03)


def test_lag_percentiles_are_within_rank_error_bounds(spark, folder):
    sql = """SELECT (source_db, source_schema, source_tbl), list((epoch_us(arrived_at) - epoch_us(modified_at)) / 1e6)
        FROM (SELECT DISTINCT * FROM source_changes WHERE modified_at IS NOT NULL) GROUP BY ALL"""
    estimates = {
        row[:3]: row for row in monitoring.approx_arrival_lag(spark, folder).collect()
    }
    for source, lags in query_duckdb(folder, sql):
        estimate, lags, tolerance = (
            estimates.pop(source),
            sorted(lags),
            0.002 * len(lags) + 1,
        )
        assert estimate.n_changes == len(lags)
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[4:], strict=True):
            assert value in lags
            assert (
                bisect_left(lags, value) + 1 - tolerance
                <= quantile * len(lags)
                <= bisect_right(lags, value) + tolerance
            )
    assert not estimates


def test_renames_are_suggested_by_name_or_values_except_for_cooccurring_fields(spark):
    rng = random.Random(6)

    def make_record(n: int) -> dict:
        is_old = n % 3 > 0
        return {
            "first_name" if is_old else "firstName": f"name {n}",
            "state" if is_old else "phase": rng.choice(["new", "open", "done"]),
            "created_by": rng.randrange(20),
            "updated_by": rng.randrange(20),
            "note" if is_old else "city": f"{is_old} {n}",
        }

    suggestions_df = suggest_field_renames(
        make_user_records(spark, map(make_record, range(300)))
    )
    expected = [("firstName", "first_name", "name", 0), ("phase", "state", "values", 0)]
    assert_same_rows(
        suggestions_df.select("field", "merge_into", "evidence", "n_conflicts"),
        expected,
    )


def test_rename_is_not_suggested_for_similar_names_with_conflicting_values(spark):
    records = ({"userName": f"a{n}", "user_name": f"b{n}"} for n in range(50))
    assert suggest_field_renames(make_user_records(spark, records)).isEmpty()


def test_successors_include_renamed_fields_but_not_replaced_or_coexisting_fields(spark):
    def make_record(key: int, week: int) -> dict:
        renamed = dict.fromkeys(
            [["zip"], ["zip", "postcode"], ["postcode"], ["area"]][week], f"z{key}"
        )
        replaced = {"active": key % 2 == 0} if week < 2 else {"is_active": key % 3 == 0}
        return {
            "phone": key,
            **renamed,
            **replaced,
            **({"phone_2": key} if week else {}),
        }

    payloads = [
        json.dumps({"users": {key: make_record(key, week) for key in range(30)}})
        for week in range(4)
    ]
    files = [
        {"source_file": f"users/{n}", "landed_at": day(n + 1), "payload": text}
        for n, text in enumerate(payloads)
    ]
    successors_df = find_field_successors(
        unwrap_records(parse_documents(make_df(spark, LANDED_FILES_SCHEMA, *files)))
    )
    expected = [("zip", "postcode"), ("postcode", "area"), ("zip", "area")]
    assert_same_rows(successors_df, [("users", *pair, 30, 30) for pair in expected])


def test_rename_target_is_at_least_as_frequent_as_source_field(spark, folder):
    suggestions = landing.field_rename_suggestions(spark, folder).collect()
    assert len({row[:2] for row in suggestions}) == len(suggestions)
    assert all(
        row.n_values <= row.n_values_of_target and 0.5 <= row.confidence <= 1
        for row in suggestions
    )


def test_messages_are_grouped_by_template(spark):
    # Synthetic error messages.
    templates = [
        "Stopped: Code: 12\n State: A1\n Message: Table dw.raw.{0} is gone\nStack Trace:\nat {0}.step, line {1}",
        "Stopped: Code: 12\n State: A1\n Message: Value 'O'{0} {0}' in row {1} is not a number",
        "Compute pool {0} is out of credit",
        "The key was refused",
        "The key was expired",
    ]
    messages = [
        None,
        "",
        *(
            template.format(word, n)
            for template in templates
            for n, word in enumerate(["ash", "elm", "oak"])
        ),
    ]
    rows = [
        {"message_log_key": key, "message_date": day(1), "message": text}
        for key, text in enumerate(messages)
    ]
    assert_same_rows(
        failure_message_groups(make_df(spark, ETL_MESSAGE_LOG_SCHEMA, *rows)).select(
            "template", "error_code", "n_messages"
        ),
        [
            ("", None, 2),
            ("Table <*> is gone", "12", 3),
            ("Value <*> in row <*> is not a number", "12", 3),
            ("Compute pool <*> is out of credit", None, 3),
            ("The key was refused", None, 3),
            ("The key was expired", None, 3),
        ],
    )


def test_all_messages_are_assigned_to_a_small_number_of_groups(spark, folder):
    groups = monitoring.failure_message_groups(spark, folder).collect()
    assert [(sum(group.n_messages for group in groups),)] == query_duckdb(
        folder, "SELECT count(*) FROM etl_message_log"
    )
    assert len(groups) <= 15
