"""Loading files from a landing folder into stage and target tables."""

import json
from collections import Counter
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from quayside.audit.ledger import Ledger
from quayside.landing.invoices import load_invoices
from quayside.landing.quarantine import Quarantine
from quayside.landing.records import InvalidLandingFileError
from quayside.landing.tables import LAYERS, STAGE, TARGET, EntityTables
from quayside.plans import landing_setup, queries
from quayside.plans.landing_audited import load_new_files, load_new_from_folder
from quayside.plans.landing_loads import LandingLoader
from quayside.schemas import LANDED_FILES_SCHEMA
from quayside.sources.datasets import LATEST_PERIOD
from quayside.sources.tables import Warehouse
from tests import landing_model as model
from tests.helpers import (
    assert_same_rows,
    day,
    with_failing_column,
    query_duckdb,
    make_df,
    write_landing_files,
    simulate_catalog_loss,
)


def make_users_payload(**records) -> str:
    return json.dumps({"users": records})


def make_landed_files_df(spark, landed_at, payloads):
    rows = [
        {"source_file": name, "landed_at": landed_at, "payload": text}
        for name, text in payloads.items()
    ]
    return make_df(spark, LANDED_FILES_SCHEMA, *rows)


def get_field_cells(loader, layer):
    cells_df = loader.tables.cells(layer).filter(
        "column_name NOT IN ('ID', 'source_file')"
    )
    return cells_df.select("record_key", "column_name", "value")


def get_records_by_entity(folder, condition="true") -> dict[str, list[dict]]:
    records_by_entity = {}
    for name, payload in query_duckdb(
        folder, f"SELECT source_file, payload FROM landed_files WHERE {condition}"
    ):
        if "/" in name:
            records_by_entity.setdefault(name.split("/")[0], []).extend(
                model.parse_payload(name, payload)[1].values()
            )
    return records_by_entity


def test_bad_file_fails_job_unless_skip_bad_files_is_enabled(
    spark, warehouse, tmp_path
):
    # The second and third files are intentionally invalid.
    files = {
        "users/good": make_users_payload(a={}),
        "users/latin": '{"users": {"é": {}}}'.encode("latin-1"),
        "users/empty": "",
    }
    root = write_landing_files(tmp_path, files)
    with pytest.raises(
        InvalidLandingFileError, match="2 file.*'users/empty': bad_json"
    ):
        landing_setup.validate_folder(warehouse, root)
    with pytest.raises(InvalidLandingFileError):
        landing_setup.discover_schemas(spark, root)
    with pytest.raises(InvalidLandingFileError):
        LandingLoader(warehouse, skip_bad_files=False).merge_folder(root)
    assert (
        landing_setup.validate_folder(warehouse, root, skip_bad_files=True).count() == 2
    )
    quarantined_df = (
        Quarantine(warehouse)
        .read()
        .select("source_file", F.col("payload").cast("binary"), "reason")
    )
    assert_same_rows(
        quarantined_df,
        [
            ("users/latin", files["users/latin"], "bad_json"),
            ("users/empty", b"", "bad_json"),
        ],
    )


def test_export_ddl_overwrites_script_with_ordered_statements(spark, tmp_path):
    root = write_landing_files(
        tmp_path / "in",
        {"users/1": make_users_payload(a={}), "Teams/1": '{"teams": {}}'},
    )
    script = tmp_path / "ddl.txt"
    script.write_text("an earlier script\n" * 100)
    statements = (
        landing_setup.export_ddl(spark, root, str(script)).orderBy("position").collect()
    )
    assert [row[:2] for row in statements] == [
        (layer, entity) for layer in LAYERS for entity in ("Teams", "users")
    ]
    assert script.read_text() == "".join(f"{row.ddl}\n" for row in statements)


def test_provisioning_empties_existing_tables_and_enforces_varchar_length(
    spark, warehouse, tmp_path
):
    root = write_landing_files(
        tmp_path,
        {
            "users/1": make_users_payload(a={"name": "x"}),
            "Users/1": make_users_payload(a={"age": 1}),
        },
    )
    LandingLoader(warehouse).merge_folder(root)
    tables = landing_setup.provision_tables(warehouse, root)
    column_counts_df = (
        tables.describe().groupBy("table_name", "data_type", "n_rows").count()
    )
    assert_same_rows(column_counts_df.drop("table_name"), [("varchar(5000)", 0, 3)] * 4)
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(
            f"INSERT INTO {tables.table(STAGE, 'Users').name} VALUES ('a', 'f', repeat('x', 5001))"
        )


def test_first_merge_partitions_provisioned_target_unless_already_appended_to(
    warehouse, tmp_path
):
    root = write_landing_files(
        tmp_path,
        {
            "users/1": make_users_payload(a={"n": 2}),
            "teams/1": '{"teams": {"a": {"n": 2}}}',
        },
        day(2),
    )
    landing_setup.provision_tables(warehouse, root)
    loader = LandingLoader(warehouse)
    loader.append(
        make_landed_files_df(
            warehouse.spark, day(1), {"users/0": make_users_payload(a={"n": 1})}
        )
    )
    loader.merge_folder(root)
    assert [
        loader.tables.table(TARGET, entity).is_partitioned
        for entity in ("teams", "users")
    ] == [True, False]
    assert_same_rows(get_field_cells(loader, TARGET), [("a", "n", "2")] * 2)


def test_provisioned_columns_match_reference_model(spark, awkward_dir):
    expected = [
        (layer, entity, ordinal, name, "varchar(5000)", 0)
        for entity, records in get_records_by_entity(awkward_dir).items()
        for ordinal, name in enumerate(
            model.evolve_schema(
                None, (field for record in records for field in record)
            ),
            start=1,
        )
        for layer in LAYERS
    ]
    assert_same_rows(
        queries.provision_tables(spark, awkward_dir).drop("table_name"), expected
    )


@pytest.mark.parametrize("tables", ["supplied_dir", "awkward_dir"])
def test_schema_evolution_matches_reference_model(spark, request, tables):
    folder = request.getfixturevalue(tables)
    layouts = [{}]
    non_null_counts = Counter()
    for comparison in ("<", ">="):
        layouts.append(dict(layouts[-1]))
        for entity, records in get_records_by_entity(
            folder, f"landed_at {comparison} '{LATEST_PERIOD}'"
        ).items():
            layouts[-1][entity] = model.evolve_schema(
                layouts[-1].get(entity), (name for row in records for name in row)
            )
            for record in records:
                if all(
                    len(model.text(value) or "") <= 5000 for value in record.values()
                ):
                    non_null_counts.update(
                        [
                            (entity, None),
                            *(
                                (entity, name)
                                for name in record
                                if record[name] is not None
                            ),
                        ]
                    )
    expected = [
        (
            entity,
            ordinal,
            name,
            field,
            name not in layouts[1].get(entity, {}),
            non_null_counts[entity, field],
        )
        for entity, layout in layouts[2].items()
        for ordinal, (name, field) in enumerate(layout.items(), start=1)
    ]
    assert_same_rows(queries.landing_schema_evolution(spark, folder), expected)


def test_staging_overwrites_stage_tables_and_quarantines_each_reject_once(
    spark, warehouse
):
    loader = LandingLoader(warehouse)
    files = {
        "users/1": make_users_payload(
            fits={"note": "😀" * 5000}, long={"note": "x" * 5001}
        ),
        "users/2": "{",
    }
    loader.stage(
        make_landed_files_df(
            spark, day(1), {**files, "teams/1": '{"teams": {"gone": {"note": 1}}}'}
        )
    )
    loader.stage(make_landed_files_df(spark, day(1), files))
    assert_same_rows(get_field_cells(loader, STAGE), [("fits", "note", "😀" * 5000)])
    rejects_df = loader.quarantine.read().select("source_file", "record_key", "reason")
    assert_same_rows(
        rejects_df,
        [("users/1", "long", "cell_too_long"), ("users/2", None, "bad_json")],
    )


def test_merge_handles_out_of_order_and_duplicate_batches(spark, warehouse):
    older_df = make_landed_files_df(
        spark,
        day(1),
        {
            "users/9": make_users_payload(
                a={"name": "old", "age": 1}, b={"name": "only"}
            )
        },
    )
    newer_df = make_landed_files_df(
        spark,
        day(2),
        {
            "users/1": make_users_payload(a={"name": "tied"}),
            "users/2": make_users_payload(a={"Name": "new"}),
        },
    )
    LandingLoader(warehouse).merge(newer_df)
    loader = LandingLoader(simulate_catalog_loss(warehouse))
    loader.merge(newer_df, older_df)
    assert_same_rows(
        get_field_cells(loader, TARGET), [("a", "Name", "new"), ("b", "name_2", "only")]
    )


def test_field_names_do_not_collide_with_other_columns(any_session):
    unchanged_names = [
        "",
        "*",
        "a,b\n",
        "row",
        "entity",
        "landed_at",
        "_key_0",
        "_metadata",
        "ß",
        "ss",
        "i",
        "\u00b5",
    ]
    unchanged_names += ["_ETL_task_key", "_etl_landed_at"]
    columns = {name: name for name in unchanged_names} | {
        name: f"{name}_2" for name in ("İ", "\u03bc")
    }
    loader = LandingLoader(Warehouse.scratch(any_session))
    for key in "ab":
        loader.merge(
            make_landed_files_df(
                any_session,
                day(1),
                {
                    f"users/{key}": make_users_payload(
                        **{key: {name: name for name in columns}}
                    )
                },
            )
        )
    assert_same_rows(
        get_field_cells(loader, TARGET),
        [(key, columns[name], name) for key in "ab" for name in columns],
    )


def test_appended_tables_have_exactly_the_discovered_columns(spark, warehouse):
    loader = LandingLoader(warehouse)
    for number, record in enumerate(
        ({"name": "x"}, {"age": 1, "_etl_task_key": "mine"})
    ):
        loader.append(
            make_landed_files_df(
                spark, day(1), {f"users/{number}": make_users_payload(a=record)}
            )
        )
    target_columns = spark.table(loader.tables.table(TARGET, "users").name).columns
    assert target_columns == ["ID", "source_file", "name", "_etl_task_key", "age"]
    assert_same_rows(
        loader.tables.filled_columns(TARGET).select("ordinal", "column_name"),
        enumerate(target_columns, start=1),
    )


def test_audit_column_is_renamed_on_collision_with_source_field(
    spark, warehouse, ledger
):
    loader = LandingLoader(warehouse, n_partitions=2)
    for number, records in enumerate(
        ({"a": {"n": 1}}, {"b": {"_ETL_task_key": "mine"}}), start=1
    ):
        load_new_files(
            loader,
            ledger,
            make_landed_files_df(
                spark, day(number), {f"users/{number}": make_users_payload(**records)}
            ),
            day(number),
        )
    target_df = loader.tables.table(TARGET, "users").read().drop("source_file")
    assert target_df.columns == ["ID", "n", "_ETL_task_key", "_etl_task_key_"]
    assert_same_rows(target_df, [("a", "1", None, "1"), ("b", None, "mine", "2")])


def test_small_batch_rewrites_one_partition_and_does_not_read_other_entities(
    spark, warehouse
):
    def list_data_files(entity: str) -> set[str]:
        return set(loader.tables.table(TARGET, entity).read().inputFiles())

    loader = LandingLoader(warehouse)
    records = {str(key): {"n": 1} for key in range(100)}
    loader.merge(
        make_landed_files_df(
            spark,
            day(1),
            {
                "users/1": make_users_payload(**records),
                "teams/1": json.dumps({"teams": records}),
            },
        )
    )
    files_before = list_data_files("users")
    # Corrupt the other entity's files so that any attempt to read them fails.
    for file in list_data_files("teams"):
        Path(urlsplit(file).path).write_bytes(b"")

    loader.merge(
        make_landed_files_df(
            spark, day(2), {"users/2": make_users_payload(new={"n": 2})}
        )
    )
    assert files_before < list_data_files("users")
    loader.merge(
        make_landed_files_df(
            spark, day(3), {"users/3": make_users_payload(**{"7": {"n": 3}})}
        )
    )
    assert (
        len({Path(file).parent for file in files_before - list_data_files("users")})
        == 1
    )
    assert_same_rows(
        loader.tables.table(TARGET, "users").read().groupBy("n").count(),
        [("1", 99), ("2", 1), ("3", 1)],
    )


def test_reopening_warehouse_does_not_collect_all_column_metadata(
    spark, warehouse, monkeypatch
):
    select_exprs = (
        "'e' || id DIV 100 AS entity",
        "int(id % 100 + 1) AS ordinal",
        "'c' || id AS field",
    )
    columns_df = spark.range(300_000).selectExpr(*select_exprs)
    EntityTables(warehouse).column_list.append(
        columns_df.withColumn("column_name", F.col("field"))
    )
    monkeypatch.setattr("quayside.landing.tables.ENTITIES_AT_ONCE", 1)
    loader = LandingLoader(simulate_catalog_loss(warehouse))
    assert loader.tables.for_each(
        lambda entity: len(loader.tables.layout(entity)), ["e0", "e2999"]
    ) == [100, 100]


def test_audited_load_reads_only_new_files_and_logs_bad_files(
    warehouse, ledger, tmp_path
):
    root = write_landing_files(
        tmp_path,
        {"users/1": make_users_payload(a={"n": 1}, b={"n": 1}), "users/bad": "{"},
        day(1),
    )
    write_landing_files(tmp_path, {"users/2": make_users_payload(b={"n": 2})}, day(3))
    first_load_df = load_new_from_folder(LandingLoader(warehouse), ledger, root, day(2))
    assert_same_rows(first_load_df, [(1, "users", 2, 1)])

    write_landing_files(
        tmp_path, {"users/1": make_users_payload(a={"n": "never read"})}, day(1)
    )
    warehouse = simulate_catalog_loss(warehouse)
    loader = LandingLoader(warehouse)
    ledger = Ledger(warehouse).create()
    load_new_from_folder(loader, ledger, root, day(3))
    assert_same_rows(
        get_field_cells(loader, TARGET), [("a", "n", "1"), ("b", "n", "2")]
    )
    assert_same_rows(
        loader.stored_versions().select("record_key", "etl_task_key"),
        [("a", 1), ("b", 2)],
    )
    assert_same_rows(
        ledger.log.read().select("task_key", "message"),
        [(1, "File set aside as bad_json: users/bad")],
    )


def test_failed_landing_load_is_logged_and_run_stays_open(spark, warehouse, ledger):
    files_df = make_landed_files_df(
        spark, day(1), {"users/1": make_users_payload(a={})}
    )
    with pytest.raises(Exception, match="the task died"):
        load_new_files(
            LandingLoader(warehouse),
            ledger,
            files_df,
            day(2),
            read=lambda df: with_failing_column(df, "payload"),
        )
    assert_same_rows(
        ledger.runs().select("task_key", "successful_processing_ind"), [(1, None)]
    )
    assert ledger.log.read().first().task_key == 1


def test_cast_failures_are_reported(spark, warehouse):
    records = {
        "1": {"Total": "1,5", "issued_on": "2/30/2019"},
        "2": {"total": "-3.5", "issued_on": "2/3/2019"},
    }
    fact_table = warehouse.table("dw", "core", "facts")
    report_table = warehouse.table("dw", "core", "report")
    load_invoices(
        make_landed_files_df(
            spark, day(1), {"Invoices/a": json.dumps({"invoices": records})}
        ),
        fact_table,
        report_table,
    )
    typed_df = fact_table.read().select("total", "date_key", "has_bad_value")
    assert_same_rows(typed_df, [(None, -1, True), (-3.5, 20190203, False)])
    cast_failures = [("Total", "1,5"), ("issued_on", "2/30/2019")]
    assert_same_rows(
        report_table.read(),
        [("Invoices/a", "1", field, value) for field, value in cast_failures],
    )
