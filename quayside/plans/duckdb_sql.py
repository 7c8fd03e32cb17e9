"""DuckDB reference queries that compute the expected result of each load for the tests."""

from quayside.audit.duckdb_sql import (
    BEGINNING,
    DESTINATION,
    NEXT_KEY,
    NOW,
    REQUESTS,
    RUNS,
    SOURCE,
)
from quayside.landing.duckdb_sql import FIELDS, LOADABLE

_FIRST_PER_DESTINATION = (
    f"QUALIFY row_number() OVER (PARTITION BY {DESTINATION} ORDER BY request_id) = 1"
)
_LATEST_CHANGE = "ORDER BY change_version DESC, change_id DESC"
_SAME_DESTINATION = "t.dest_db = s.dest_db AND t.dest_schema = s.dest_schema AND t.dest_tbl = s.dest_tbl"
_SAME_USER = f"{_SAME_DESTINATION} AND t.user_id IS NOT DISTINCT FROM s.user_id"
_ONE_PER_NAMED_KEY = f"""
WINDOW same_key AS (
    PARTITION BY {DESTINATION}, if('user_id' IN names, user_id, NULL), if('user_name' IN names, user_name, NULL),
        if('email' IN names, email, NULL)
)
QUALIFY count(change_id) OVER same_key = 0 OR row_number() OVER (same_key {_LATEST_CHANGE}) = 1"""


def _build_load_ctes(
    candidates: str = "true", chosen: str = "true", window: str = ""
) -> str:
    """Build CTEs for the opened runs, the changes in each run's window, and the latest of those changes per key."""
    return f"""{REQUESTS},
firsts AS (SELECT * FROM requests WHERE is_valid AND {candidates} {_FIRST_PER_DESTINATION}),
opened AS (SELECT *, {NEXT_KEY} AS task_key FROM firsts WHERE {chosen}),
taken AS (
    SELECT * FROM opened JOIN (SELECT DISTINCT * FROM source_changes) USING ({SOURCE})
    WHERE {window or f"modified_at > cdc_min_date AND modified_at <= {NOW}"}
),
staged AS (SELECT * FROM taken QUALIFY row_number() OVER (PARTITION BY task_key, user_id {_LATEST_CHANGE}) = 1)"""


AUDITED_APPEND_LOAD = f"""
WITH {_build_load_ctes()}
SELECT {DESTINATION}, user_id, user_name, email,
    task_key AS insert_task_key, {NOW} AS inserted_at, 'loader' AS inserted_by,
    task_key AS etl_task_key, {NOW} AS updated_at, 'loader' AS updated_by, operation = 'D' AS is_deleted
FROM taken"""

AUDITED_UPSERT_LOAD = f"""
WITH {_build_load_ctes()}
SELECT {DESTINATION}, user_id, user_name, email, insert_task_key, etl_task_key, is_deleted
FROM target_rows t WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE {_SAME_USER})
UNION ALL
SELECT {DESTINATION}, user_id, user_name, email,
    coalesce((SELECT min(insert_task_key) FROM target_rows t WHERE {_SAME_USER}), task_key), task_key, operation = 'D'
FROM staged s"""

AUDITED_KEYED_MERGE = f"""
WITH {_build_load_ctes()},
usable AS (
    SELECT {DESTINATION}, [lower(trim(k, ' ')) FOR k IN split(primary_join_keys, ',')] AS names FROM opened
    WHERE source_type IS DISTINCT FROM 'Master' AND list_has_all(['user_id', 'user_name', 'email'], names)
),
everything AS (
    SELECT {DESTINATION}, names, user_id, user_name, email, change_version, change_id, task_key,
        operation = 'D' AS is_deleted
    FROM taken JOIN usable USING ({DESTINATION}) WHERE operation <> 'D' OR list_distinct(names) = ['user_id']
    UNION ALL BY NAME SELECT * FROM target_rows LEFT JOIN usable USING ({DESTINATION})
)
SELECT {DESTINATION}, user_id, user_name, email,
    if(change_id ISNULL, insert_task_key, coalesce(min(insert_task_key) OVER same_key, task_key)) AS insert_task_key,
    coalesce(task_key, etl_task_key) AS etl_task_key, is_deleted
FROM everything {_ONE_PER_NAMED_KEY}"""

AUDITED_DOWNSTREAM_LOAD = f"""
WITH RECURSIVE {REQUESTS},
opened AS (
    SELECT [{SOURCE}] AS origin, [{DESTINATION}] AS target, cdc_min_date, {NEXT_KEY} AS task_key FROM (
        SELECT * FROM requests WHERE is_valid AND source_type = 'Warehouse' AND source_db = dest_db
        QUALIFY row_number() OVER (PARTITION BY {SOURCE}, {DESTINATION} ORDER BY request_id) = 1
    )
),
reach AS (
    SELECT origin, target FROM opened
    UNION SELECT r.origin, o.target FROM reach r JOIN opened o ON o.origin = r.target
),
sound AS (
    SELECT * FROM opened
    WHERE origin NOT IN (SELECT target FROM reach WHERE origin IN (SELECT origin FROM reach WHERE origin = target))
),
flowing AS (
    SELECT [{DESTINATION}] AS place, user_id, user_name, email, NULL::BIGINT AS task_key, updated_at, is_deleted
    FROM target_rows
    UNION ALL
    SELECT target, user_id, user_name, email, sound.task_key, {NOW}, is_deleted
    FROM flowing JOIN sound ON origin = place AND updated_at > cdc_min_date AND updated_at <= {NOW}
)
SELECT place[1] AS dest_db, place[2] AS dest_schema, place[3] AS dest_tbl, user_id, user_name, email,
    task_key AS insert_task_key, task_key AS etl_task_key, updated_at, is_deleted
FROM flowing WHERE task_key NOTNULL"""

ROW_HISTORY = f"""
WITH starts AS (
    SELECT {SOURCE}, user_id, change_version, change_id, user_name, email, operation = 'D' AS is_deleted,
        max(arrived_at) OVER so_far AS valid_from
    FROM (SELECT DISTINCT * FROM source_changes WHERE user_id NOTNULL)
    WINDOW so_far AS (PARTITION BY {SOURCE}, user_id ORDER BY change_version, change_id)
    QUALIFY lag((user_name, email, operation = 'D')) OVER so_far IS DISTINCT FROM (user_name, email, operation = 'D')
)
SELECT {SOURCE}, user_id, row_number() OVER in_order AS version_no, change_id, user_name, email, is_deleted,
    valid_from, lead(valid_from) OVER in_order AS valid_to
FROM starts WINDOW in_order AS (PARTITION BY {SOURCE}, user_id ORDER BY change_version, change_id)"""

AUDITED_VERSION_LOAD = f"""
WITH {_build_load_ctes(candidates="cdc_type = '2'", window="change_version > sys_change_version_start")},
totals AS (SELECT task_key, count(*) AS n_changes, max(change_version) AS reached FROM taken GROUP BY ALL),
written AS (
    SELECT task_key, count(*) AS n_written,
        sum((SELECT count(*) FROM target_rows t WHERE {_SAME_USER}))::BIGINT AS n_replaced
    FROM staged s GROUP BY task_key
)
SELECT request_id, {DESTINATION}, sys_change_version_start,
    coalesce(reached, sys_change_version_start) AS sys_change_version_end, coalesce(n_changes, 0) AS n_changes,
    target_initial_row_count, if(source_type = 'Master', 0, coalesce(n_written, 0)) AS extract_row_count,
    if(source_type = 'Master', 0, target_initial_row_count + coalesce(n_written - n_replaced, 0))
        AS target_final_row_count
FROM opened LEFT JOIN totals USING (task_key) LEFT JOIN written USING (task_key)"""

AUDITED_FULL_RELOAD = f"""
WITH {_build_load_ctes(chosen="is_full")}
SELECT {DESTINATION}, user_id, user_name, email, task_key AS insert_task_key, task_key AS etl_task_key,
    operation = 'D' AS is_deleted
FROM staged"""

AUDITED_MASTER_BATCH = f"""
WITH {_build_load_ctes(candidates="pipeline_run_id NOTNULL AND source_type IS DISTINCT FROM 'Master'")},
outcomes AS (
    SELECT pipeline_run_id, (SELECT count(*) FROM taken WHERE request_id = r.request_id) AS n_rows,
        CASE WHEN source_type = 'Master' THEN 'master' WHEN NOT is_valid THEN 'failed'
            WHEN request_id IN (SELECT request_id FROM opened) THEN 'loaded' ELSE 'skipped' END AS outcome
    FROM requests r WHERE pipeline_run_id NOTNULL
)
SELECT pipeline_run_id, count(*) FILTER (outcome = 'loaded') AS n_loaded,
    count(*) FILTER (outcome = 'failed') AS n_failed, count(*) FILTER (outcome = 'skipped') AS n_skipped,
    sum(n_rows)::BIGINT AS rows_loaded, nullif(n_failed = 0, false) AS master_succeeded
FROM outcomes GROUP BY pipeline_run_id"""

UPSERT_FROM_STAGE = f"""
WITH {_build_load_ctes()},
usable AS (
    SELECT {SOURCE}, {DESTINATION}, [lower(trim(k, ' ')) FOR k IN split(primary_join_keys, ',')] AS names
    FROM firsts WHERE list_has_all(['user_id', 'user_name', 'email'], names)
),
everything AS (
    SELECT * FROM usable JOIN source_changes USING ({SOURCE}) WHERE operation <> 'D'
    UNION ALL BY NAME SELECT * FROM usable JOIN target_rows USING ({DESTINATION})
)
SELECT {DESTINATION}, user_id, user_name, email,
    CASE WHEN change_id ISNULL THEN 'kept' WHEN bool_or(change_id ISNULL) OVER same_key THEN 'updated'
        ELSE 'inserted' END AS action
FROM everything {_ONE_PER_NAMED_KEY}"""

ASSIGN_SURROGATE_KEYS = f"""
SELECT {SOURCE}, user_id, min(arrived_at) AS first_arrived_at,
    if(first_arrived_at < TIMESTAMP '2019-12-01', 1, 2) AS load_round,
    row_number() OVER (ORDER BY min(arrived_at), min(change_id)) AS surrogate_key
FROM source_changes WHERE user_id NOTNULL GROUP BY {SOURCE}, user_id"""

SQL_LOAD_STEP = f"""
SELECT {SOURCE}, arrived_at::DATE AS arrival_date, count(DISTINCT change_id) AS n_changes,
    count(DISTINCT change_id) FILTER (operation = 'D') AS n_deletes, max(change_version) AS max_change_version,
    7::BIGINT AS etl_task_key, 'night''s load' AS inserted_by
FROM source_changes GROUP BY ALL"""

RESTAMP_ROWS = f"""
SELECT {DESTINATION}, user_id, user_name, email, insert_task_key, inserted_at, inserted_by,
    if(user_id >= 792733, 7, etl_task_key) AS etl_task_key, if(user_id >= 792733, {NOW}, updated_at) AS updated_at,
    if(user_id >= 792733, 'loader', updated_by) AS updated_by, is_deleted
FROM target_rows"""

ROLLBACK_FAILED_RUNS = f"""
WITH {RUNS},
failed AS (SELECT task_key FROM runs WHERE is_logged AND NOT is_success),
judged AS (
    SELECT *, (insert_task_key IN (FROM failed)) IS TRUE AS added, (etl_task_key IN (FROM failed)) IS TRUE AS written
    FROM target_rows
)
SELECT {DESTINATION}, count(*) AS n_before, count(*) FILTER (added AND written) AS n_removed,
    n_before - n_removed AS n_after, count(*) FILTER (written AND NOT added) AS n_suspect
FROM judged GROUP BY {DESTINATION}"""

SORTED_TARGET_EXPORT = f"""
SELECT row_number() OVER (ORDER BY {DESTINATION}, user_id DESC NULLS LAST, etl_task_key DESC NULLS LAST) AS position,
    {DESTINATION}, user_id, etl_task_key
FROM target_rows"""

LANDING_AUDITED_LOAD = f"""
WITH {FIELDS}, {LOADABLE},
opened AS (
    SELECT entity, cdc_max_date,
        lag(cdc_max_date, 1, {BEGINNING}) OVER (PARTITION BY entity ORDER BY cdc_max_date) AS cdc_min_date
    FROM (
        SELECT entity, min(landed_at) AS since,
            unnest([TIMESTAMP '2019-11-01', TIMESTAMP '2019-12-01', {NOW}]) AS cdc_max_date
        FROM files GROUP BY entity
    )
    WHERE since <= cdc_max_date
),
landed AS (
    SELECT *, landed_at > cdc_min_date AS is_new FROM opened JOIN verdicts USING (entity)
    LEFT JOIN (SELECT source_file, record_key FROM loadable WHERE landed_at > {BEGINNING}) USING (source_file)
    WHERE landed_at <= cdc_max_date
)
SELECT entity, cdc_max_date, cdc_min_date, count(DISTINCT source_file) FILTER (is_new) AS n_files,
    count(reason) FILTER (is_new) AS n_bad_files,
    count(DISTINCT record_key) FILTER (NOT is_new) AS target_initial_row_count,
    count(DISTINCT record_key) FILTER (is_new) AS extract_row_count,
    count(DISTINCT record_key) AS target_final_row_count
FROM landed GROUP BY ALL"""

SQL_FEED_ARCHIVE = """
WITH runs (task_key, cdc_min_date, cdc_max_date) AS (
    VALUES (1::BIGINT, TIMESTAMP '1900-01-01', TIMESTAMP '2019-12-01'),
        (2, TIMESTAMP '2019-12-01', TIMESTAMP '2020-01-01')
),
taken AS (
    SELECT task_key, cdc_min_date, cdc_max_date, count(DISTINCT change_id) AS n
    FROM runs LEFT JOIN source_changes ON arrived_at > cdc_min_date AND arrived_at <= cdc_max_date GROUP BY ALL
)
SELECT task_key, cdc_min_date, cdc_max_date, (sum(n) OVER so_far - n)::BIGINT AS target_initial_row_count,
    n AS extract_row_count, (sum(n) OVER so_far)::BIGINT AS target_final_row_count, true AS successful_processing_ind
FROM taken WINDOW so_far AS (ORDER BY task_key)"""
