"""Small synthetic input tables that concentrate on edge cases.

Values are sampled from small pools, so that ties, duplicates, nulls, hot keys, cycles, runs that stop
before they start and timestamps exactly on a window boundary all occur frequently.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quayside.audit.runs import SHORT_NAMES
from quayside.schemas import (
    DESTINATION_COLUMNS,
    ROUTE_COLUMNS,
    SOURCE_COLUMNS,
    varchar_to_string,
)
from quayside.sources.datasets import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "decimal(14,2)": pa.decimal128(14, 2),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

MIN_TIMESTAMP = datetime(1900, 1, 1)

# The first three span a daylight saving time gap in the test time zone.
TIMESTAMPS = [
    *(datetime(2019, 10, 6, hour, 30) for hour in (1, 2, 3)),
    *(
        datetime(2019, 10, 7) + timedelta(days=7 * week, microseconds=1001 * week)
        for week in range(12)
    ),
    datetime(2019, 11, 1),
    datetime(2019, 12, 1),
    datetime(2020, 1, 1),
]

SOURCES = [
    ("crm", "dbo", name)
    for name in ("hot", "hot", "hot", "hot", "people", "People", "people ", "it's", "é")
]
DESTINATIONS = [
    ("dw", "raw", name) for name in ("hot", "hot", "hot", *"abcdefgh", "A", "😀", "Ａ")
]
USER_NAMES = [None, "", "Ann", "ann", " Ann", "O'Neil 😀"]
USER_IDS = [None, None, 1, 1, 1, 1, *range(2, 12), 792732, 792733, 2**62]
BATCH_IDS = [None, "", "b1", "B1", "b2", "b3", "b4", "b5"]
SOURCE_TYPES = [
    None,
    "Database",
    "Database",
    "Api",
    "File",
    "Master",
    "master",
    "Master ",
]
INVALID_KEYS = [
    None,
    "",
    "-1",
    "undefined",
    "03",
    " 3",
    "3\n",
    "+3",
    "3.0",
    "-0",
    "9" * 19,
    "٣",
]
MESSAGES = [
    None,
    "",
    "Code: 007\n State: A1b\n Message: it's broken",
    "Code: x then Code: 5 State: ",
    "code: 9 State: Z9!",
    "😀" * 500,
]

ENTITIES = ["Invoices", "Invoices", "invoices", "odd `name`.1"]
FIELD_NAMES = [
    *"id ID Id id_2 source_file a.b a[0] x`y".split(),
    " pad",
    "É",
    "é",
    "it's",
    "${user.name}",
    "b\\",
]
JSON_VALUES = [
    None,
    True,
    5,
    "5",
    -0.25,
    10**21,
    "",
    "true",
    "{}",
    'q"\\\n😀',
    [],
    {"k": [1, {"x.y": None}]},
    [[[[[[1]]]]]],
]
TOTALS = [
    None,
    12,
    10.5,
    "-3.25",
    "1,5",
    " 1",
    "1\n",
    1.125,
    10**12,
    123456789012.25,
    [1],
]
ISSUE_DATES = [
    None,
    "2019-02-28",
    "2019-02-30",
    "2/3/2019",
    "02/29/2020",
    "13/1/2019",
    "2019-2-3",
    "1994-12-31",
    2019,
]


def to_arrow_table(columns: Mapping[str, str], rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in varchar_to_string(columns).items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, columns in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    task_keys = list(range(3, 903, 3))
    audit_keys = [None, 1, *task_keys[:40], *task_keys[-3:], task_keys[-1] + 2]
    key_strings = [*INVALID_KEYS, *map(str, task_keys[:40])]

    def generate_rows(count: int, id_column: str | None, **pools: list) -> list[dict]:
        rows = []
        for row_number in range(1, count + 1):
            row = {name: rng.choice(pool) for name, pool in pools.items()}
            row |= dict(zip(SOURCE_COLUMNS, row.pop("source", ()))) | dict(
                zip(DESTINATION_COLUMNS, row.pop("destination", ()))
            )
            rows.append(row | ({id_column: 3 * row_number} if id_column else {}))
        return rows

    def with_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = [
            *rows,
            *rng.sample(rows, len(rows) // 10),
            *[rows[0]] * (len(rows) // 3),
        ]
        return rng.sample(all_rows, len(all_rows))

    runs = generate_rows(
        len(task_keys),
        "task_key",
        parent_task_key=[*INVALID_KEYS, *map(str, task_keys)],
        task_name=USER_NAMES,
        execution_start_date=TIMESTAMPS,
        execution_stop_date=[None, None, *TIMESTAMPS],
        cdc_type=[None, 0, 1, 1, 1, 2, 2],
        cdc_min_date=[MIN_TIMESTAMP] * 4 + TIMESTAMPS[:-3],
        cdc_max_date=TIMESTAMPS,
        sys_change_version_start=range(-1, 9),
        sys_change_version_end=[None, *range(12)],
        source=SOURCES,
        target_initial_row_count=range(4),
        extract_row_count=[None, 0, 1, 2, 3, 30],
        target_final_row_count=[None, *range(6)],
        source_type=SOURCE_TYPES,
        destination=DESTINATIONS,
        pipeline_run_id=BATCH_IDS,
        successful_processing_ind=[None, False, *[True] * 8],
    )
    # Table lineage with a chain, transitive edges, a cycle and self-loops, plus runs whose parent keys form cycles.
    lineage_edges = [
        *((n, n + 1) for n in range(11)),
        (0, 4),
        (2, 5),
        (10, 8),
        (3, 3),
        (20, 20),
    ]
    for run, (source, target) in zip(runs[50:], lineage_edges):
        run |= dict(
            zip(
                ROUTE_COLUMNS, ("dw", "mart", f"t{source}", "dw", "mart", f"t{target}")
            ),
            source_type="Warehouse",
        )
    for child, parent in ((70, 70), (71, 72), (72, 73), (73, 71)):
        runs[child]["parent_task_key"] = str(task_keys[parent])

    target_rows = generate_rows(
        200,
        None,
        user_id=USER_IDS,
        user_name=USER_NAMES,
        email=USER_NAMES[:3],
        insert_task_key=audit_keys,
        inserted_at=[None, *TIMESTAMPS],
        etl_task_key=audit_keys,
        is_deleted=[None, False, True],
        destination=DESTINATIONS[:-2],
    )
    for run in runs[::2]:
        run_fields = {name: run[name] for name in DESTINATION_COLUMNS} | {
            "etl_task_key": run["task_key"]
        }
        target_rows.append(
            rng.choice(target_rows)
            | run_fields
            | {"insert_task_key": rng.choice([run["task_key"], *audit_keys[:2]])}
        )

    dates = [date(1995, 1, 1) + timedelta(days=rng.randrange(9131)) for _ in range(40)]
    dates += [date(2000, 12, 20) + timedelta(days=n) for n in range(20)] + [
        date(2019, 12, 24),
        date(2019, 12, 31),
    ]
    dates += [
        None,
        date(1900, 2, 28),
        date(1990, 1, 1),
        date(1994, 12, 31),
        date(1995, 1, 1),
        date(2020, 1, 1),
    ]
    dates += [
        date(2016, 5, 30),
        date(2016, 9, 5),
        date(2016, 11, 8),
        date(2015, 12, 1),
        date(1982, 1, 18),
    ]
    tables = {
        "etl_task": [
            run
            | {
                long_name: run.get(short_name)
                for long_name, short_name in SHORT_NAMES.items()
            }
            for run in runs
        ],
        "etl_message_log": generate_rows(
            150,
            "message_log_key",
            pipeline_run_id=[*BATCH_IDS, "only logged"],
            task_key=[None, -1, *task_keys[:90]],
            task_name=USER_NAMES,
            message_type=["FAILURE", "FAILURE", "FAILURE", "failure", "x" * 30],
            message_date=TIMESTAMPS,
            message_location=["scheduler"],
            message=MESSAGES,
        ),
        "run_requests": generate_rows(
            45,
            "request_id",
            destination=[*DESTINATIONS, ("dw", None, "a")],
            source=[
                *SOURCES,
                ("crm", "dbo", "new"),
                ("crm", "dbo", "silent"),
                (None, "dbo", "hot"),
            ],
            primary_join_keys=[
                None,
                "",
                "user_id",
                "user_id",
                "USER_ID , email",
                "user_name",
                "email,email",
                "other",
            ],
            pipeline_run_id=BATCH_IDS,
            parent_task_key=key_strings,
            task_name=[*USER_NAMES, 'say "hi"\n\\'],
            cdc_type=[*["1", "2"] * 6, "02", None, "1\n", "x"],
            full_load_ind=[None, "N", "N", "n", "", "Y"],
            source_type=SOURCE_TYPES,
        ),
        "close_calls": with_duplicates(
            generate_rows(
                120,
                "call_id",
                destination=[*DESTINATIONS, ("dw", "raw", None)],
                task_key=key_strings,
                task_name=USER_NAMES,
                source_type=SOURCE_TYPES,
                called_at=[
                    *TIMESTAMPS,
                    *(timestamp + timedelta(days=1) for timestamp in TIMESTAMPS),
                ],
            )
        ),
        "failure_calls": with_duplicates(
            generate_rows(
                60,
                "call_id",
                pipeline_id=BATCH_IDS,
                task_key=[*INVALID_KEYS, "3", "77"],
                task_name=[*USER_NAMES, "n" * 501],
                message=[*MESSAGES, "😀" * 501, "x" * 499 + "   y"],
                called_at=TIMESTAMPS,
            )
        ),
        "source_changes": with_duplicates(
            generate_rows(
                400,
                "change_id",
                source=[*SOURCES[:-1], ("crm", "dbo", "new")],
                user_id=USER_IDS,
                user_name=USER_NAMES,
                email=USER_NAMES[:3],
                operation=["I", "U", "U", "D", "d"],
                change_version=range(-1, 14),
                modified_at=[
                    None,
                    MIN_TIMESTAMP,
                    datetime(2099, 12, 31),
                    *TIMESTAMPS,
                    *(t + timedelta(hours=1) for t in TIMESTAMPS),
                ],
                arrived_at=[*TIMESTAMPS, datetime(2020, 1, 2)],
            )
        ),
        "target_rows": with_duplicates(target_rows),
        "invoice_facts": with_duplicates(
            generate_rows(
                300,
                "invoice_id",
                account_id=[None, 1, 1, 2, 3],
                country=[None, "US", "US", "UK", "UK", "us", "UK "],
                invoice_date=dates,
                terms_days=[None, -1, 0, 1, 2, 5, 30, 2**31 - 1],
                paid_date=dates,
                amount=[
                    None,
                    Decimal("0.00"),
                    Decimal("-10.01"),
                    Decimal("10.01"),
                    Decimal("999999999999.99"),
                ],
            )
        ),
        "orders": generate_rows(
            200,
            "o_orderkey",
            o_totalprice=[
                None,
                float("nan"),
                float("inf"),
                0.125,
                1.005,
                -2.675,
                100.0,
            ],
            o_orderdate=[
                day and datetime(day.year, day.month, day.day, 23, 59) for day in dates
            ],
        ),
        "landed_files": _generate_landed_files(rng),
    }
    # Table-to-table loads: a chain with a transitive edge and a duplicate edge, and a cycle with a downstream table.
    load_edges = [("hot", "a"), "ab", "ab", ("hot", "b"), "cd", "dc", "de", "eb"]
    for request_id, (source, target) in enumerate(load_edges, start=200):
        route = dict(zip(ROUTE_COLUMNS, ("dw", "raw", source, "dw", "raw", target)))
        tables["run_requests"].append(
            {
                "request_id": request_id,
                **route,
                "cdc_type": "1",
                "source_type": "Warehouse",
            }
        )
    return write_tables(folder, tables | {"revised_files": tables["landed_files"]})


def _generate_landed_files(rng: random.Random) -> list[dict]:
    def generate_record() -> dict:
        fields = {
            name: rng.choice(JSON_VALUES)
            for name in rng.sample(FIELD_NAMES, rng.randrange(4))
        }
        pools = {
            "total": TOTALS,
            "Total": TOTALS,
            "issued_on": ISSUE_DATES,
            "status": [*USER_NAMES, "😀" * 5000, "x" * 5001],
        }
        return fields | {
            name: rng.choice(pool) for name, pool in pools.items() if rng.random() < 0.6
        }

    payloads = {}
    for file_index in range(60):
        entity = rng.choice(ENTITIES)
        file_name = rng.choice(
            ["p{}.json", "deep/er/p {}", "p%20{}+.JSON", "k=v/é{}.gz"]
        ).format(file_index)
        records = {
            rng.choice(["hot", "", *map(str, range(25))]): generate_record()
            for _ in range(rng.randrange(7))
        }
        document = {"count": len(records), entity.lower(): records}
        payloads[f"{entity}/{file_name}"] = json.dumps(
            document, indent=rng.choice([None, 1]), ensure_ascii=file_index % 2 == 0
        )
    payloads |= {
        "loose.json": '{"loose.json": {"1": {"a": 1}}}',
        "colors/none.json": '{"colors": {}}',
        "colors/copy.json": '{"colors": {}}',
        "blank/empty.json": "",
        "invoices/twice.json": '{"invoices": 1, "invoices": {"1": 5, "1": {"status": "a", "status": "b"}}}',
        "invoices/cut.json": '{"invoices":',
        "invoices/more.json": '{"invoices": {}} {}',
        "invoices/other.json": '{"Invoices": {}}',
        "invoices/list.json": '[{"invoices": {}}]',
        "invoices/null.json": '{"invoices": null}',
        "invoices/scalar.json": '{"invoices": {"1": {"never": 1}, "2": null}}',
    }
    return [
        {"source_file": path, "landed_at": rng.choice(TIMESTAMPS), "payload": payload}
        for path, payload in payloads.items()
    ]
