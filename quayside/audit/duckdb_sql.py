"""DuckDB reference implementations of the ledger queries, used by the tests to compute expected results."""

from quayside.schemas import ETL_MESSAGE_LOG_SCHEMA, ETL_TASK_SCHEMA

SOURCE = "source_db, source_schema, source_tbl"
DESTINATION = "dest_db, dest_schema, dest_tbl"
NOW = "TIMESTAMP '2020-01-01'"
BEGINNING = "TIMESTAMP '1900-01-01'"
LAST_STOPPED = "ORDER BY execution_stop_date DESC, task_key DESC"

RUNS = f"""
runs AS (
    SELECT *, primary_source_database_name AS source_db, primary_source_schema_name AS source_schema,
        primary_source_table_name AS source_tbl, destination_database_name AS dest_db,
        destination_schema_name AS dest_schema, destination_table_name AS dest_tbl,
        source_type IS NOT DISTINCT FROM 'Master' AS is_master,
        successful_processing_ind IS TRUE AND execution_stop_date IS NOT NULL AS is_success,
        (task_key IN (SELECT task_key FROM etl_message_log)) IS TRUE AS is_logged
    FROM etl_task
),
checkpoints AS (
    SELECT * FROM runs WHERE is_success QUALIFY row_number() OVER (PARTITION BY {SOURCE} {LAST_STOPPED}) = 1
)"""

REQUESTS = f"""{RUNS},
requests AS (
    SELECT r.*,
        list_count([{SOURCE}, r.dest_db, r.dest_schema, r.dest_tbl]) = 6
            AND regexp_full_match(r.cdc_type, '[0-9]{{1,18}}') IS TRUE AS is_valid,
        (full_load_ind <> 'N') IS TRUE AS is_full,
        if(is_full, {BEGINNING}, coalesce(c.cdc_max_date, {BEGINNING})) AS cdc_min_date,
        coalesce(c.sys_change_version_end, -1) AS sys_change_version_start,
        (SELECT count(*) FROM target_rows t
         WHERE (t.dest_db, t.dest_schema, t.dest_tbl) = (r.dest_db, r.dest_schema, r.dest_tbl)
        ) AS target_initial_row_count
    FROM run_requests r LEFT JOIN checkpoints c USING ({SOURCE})
)"""

NEXT_KEY = "(SELECT coalesce(max(task_key), 0) FROM etl_task) + row_number() OVER (ORDER BY request_id)"

_ANSWERS = """
answers AS (
    SELECT c.*, t.task_key AS run_key, c.source_type IS NOT DISTINCT FROM 'Master' AS is_master,
        t.task_key IS NOT NULL AND (is_master OR list_count([c.dest_db, c.dest_schema, c.dest_tbl]) = 3) AS ok,
        if(is_master, 0, count(*) FILTER (r.etl_task_key = t.task_key)) AS n_stamped,
        if(is_master, 0, count(r.dest_db)) AS n_rows
    FROM (SELECT DISTINCT * FROM close_calls) c
    LEFT JOIN etl_task t ON t.task_key::VARCHAR = c.task_key
    LEFT JOIN target_rows r USING (dest_db, dest_schema, dest_tbl)
    GROUP BY c.call_id, c.dest_db, c.dest_schema, c.dest_tbl, c.task_key, c.task_name, c.source_type, c.called_at,
        t.task_key
)"""

CREATE_AUDIT_TABLES = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, {ordinal} AS ordinal, '{name}' AS column_name, '{data_type}' AS data_type, "
    f"count(*) AS n_rows, count({name}) AS n_filled FROM {table}"
    for table, columns in (
        ("etl_task", ETL_TASK_SCHEMA),
        ("etl_message_log", ETL_MESSAGE_LOG_SCHEMA),
    )
    for ordinal, (name, data_type) in enumerate(columns.items(), start=1)
)

START_RUNS = f"""
WITH {REQUESTS}
SELECT request_id, {NEXT_KEY} AS task_key, parent_task_key, task_name, task_group,
    {NOW} AS execution_start_date, cdc_type::BIGINT AS cdc_type, cdc_min_date, {NOW} AS cdc_max_date,
    sys_change_version_start, {SOURCE}, target_initial_row_count, source_type, {DESTINATION}, dest_view,
    pipeline_run_id
FROM requests WHERE is_valid"""

RUN_CONTEXTS = f"""
WITH {REQUESTS}
SELECT request_id, json_object(
    'TaskName', task_name, 'TaskGroup', task_group, 'TaskKey', {NEXT_KEY}, 'CDCType', cdc_type,
    'CDC_MIN_DATE', strftime(cdc_min_date, '%Y-%m-%d %H:%M:%S.%f'), 'CDC_MAX_DATE', '2020-01-01 00:00:00.000000',
    'SYS_CHANGE_VERSION_START', sys_change_version_start, 'SYS_CHANGE_VERSION_END', '-1',
    'SQLContainer', sql_container, 'SQLDirectory', sql_directory, 'SQLInsertFileName', sql_insert_file_name,
    'PRIMARY_SOURCE_DATABASE_NAME', source_db, 'PRIMARY_SOURCE_SCHEMA_NAME', source_schema,
    'PRIMARY_SOURCE_TABLE_NAME', source_tbl, 'PRIMARY_SOURCE_JOIN_KEYS', primary_join_keys,
    'DESTINATION_DATABASE_NAME', dest_db, 'DESTINATION_SCHEMA_NAME', dest_schema,
    'DESTINATION_TABLE_NAME', dest_tbl, 'DESTINATION_VIEW_NAME', dest_view, 'SourceType', source_type,
    'BlobContainer', blob_container, 'AuditDB', audit_db, 'Status', 'Success', 'ErrorMessage', 'None'
)::VARCHAR AS context
FROM requests WHERE is_valid"""

REJECTED_REQUESTS = f"""
WITH {REQUESTS}
SELECT request_id, pipeline_run_id, task_name, {SOURCE}, {DESTINATION}, cdc_type,
    coalesce(
        split('{SOURCE}, {DESTINATION}', ', ')[list_position([{SOURCE}, {DESTINATION}], NULL)] || ' is missing',
        'cdc_type is not a number'
    ) AS reason
FROM requests WHERE NOT is_valid"""

END_RUNS = f"""
WITH {_ANSWERS}
SELECT call_id, task_key, task_name, if(ok, 'Success', 'Failure') AS status,
    CASE WHEN ok THEN 'None' WHEN run_key IS NULL THEN 'The ledger has no run with this task key'
        ELSE 'The destination is not fully named' END AS error_message,
    if(ok, called_at, NULL) AS execution_stop_date, if(ok, 0::BIGINT, NULL) AS sys_change_version_end,
    if(ok, n_stamped, NULL) AS extract_row_count, if(ok, n_rows, NULL) AS target_final_row_count
FROM answers"""

APPLY_COMPLETIONS = f"""
WITH {_ANSWERS},
winners AS (
    SELECT * FROM answers WHERE ok
    QUALIFY row_number() OVER (PARTITION BY run_key ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT t.task_key, execution_start_date, target_initial_row_count,
    if(ok, called_at, execution_stop_date) AS execution_stop_date,
    if(ok, 0, sys_change_version_end) AS sys_change_version_end,
    if(ok, n_stamped, extract_row_count) AS extract_row_count,
    if(ok, n_rows, target_final_row_count) AS target_final_row_count,
    if(ok, true, successful_processing_ind) AS successful_processing_ind
FROM etl_task t LEFT JOIN winners ON run_key = t.task_key"""

LOG_FAILURES = """
WITH calls AS (SELECT DISTINCT *, regexp_full_match(task_key, '-?[0-9]{1,18}') IS TRUE AS ok FROM failure_calls)
SELECT call_id, 'Success' AS status,
    (SELECT coalesce(max(message_log_key), 0) FROM etl_message_log) + row_number() OVER (ORDER BY call_id)
        AS message_log_key,
    pipeline_id AS pipeline_run_id, task_key::BIGINT AS task_key, task_name[:500] AS task_name,
    'FAILURE' AS message_type, called_at AS message_date, 'ADF' AS message_location, message[:500] AS message
FROM calls WHERE ok
UNION ALL BY NAME
SELECT call_id, 'Failure' AS status FROM calls WHERE NOT ok"""

SOURCE_CHECKPOINTS = f"""
WITH {RUNS}
SELECT {SOURCE}, task_key, execution_stop_date, cdc_max_date, sys_change_version_end, n_successes
FROM checkpoints
JOIN (SELECT {SOURCE}, count(*) AS n_successes FROM runs WHERE is_success GROUP BY ALL) USING ({SOURCE})"""

DESTINATION_CHECKPOINTS = f"""
WITH {RUNS},
own AS (
    SELECT {SOURCE}, {DESTINATION}, task_key AS own_task_key, cdc_max_date AS own_cdc_max_date
    FROM runs WHERE is_success
    QUALIFY row_number() OVER (PARTITION BY {SOURCE}, {DESTINATION} {LAST_STOPPED}) = 1
),
shared AS (SELECT {SOURCE}, task_key AS shared_task_key, cdc_max_date AS shared_cdc_max_date FROM checkpoints)
SELECT *, count(*) OVER (PARTITION BY {SOURCE}) AS n_destinations,
    (coalesce(own_cdc_max_date, '-infinity') < shared_cdc_max_date) IS TRUE AS would_skip
FROM (SELECT DISTINCT {SOURCE}, {DESTINATION} FROM runs)
LEFT JOIN own USING ({SOURCE}, {DESTINATION})
LEFT JOIN shared USING ({SOURCE})"""

CHECKPOINT_AS_OF = f"""
WITH {RUNS}
SELECT r.task_key, c.task_key AS checkpoint_task_key,
    coalesce(c.cdc_max_date, {BEGINNING}) AS expected_cdc_min_date,
    coalesce(c.sys_change_version_end, -1) AS expected_version_start,
    r.cdc_min_date = expected_cdc_min_date AS date_matches
FROM runs r
LEFT JOIN runs c ON c.source_db = r.source_db AND c.source_schema = r.source_schema AND c.source_tbl = r.source_tbl
    AND c.is_success AND c.task_key <> r.task_key AND c.execution_stop_date <= r.execution_start_date
QUALIFY row_number() OVER (PARTITION BY r.task_key ORDER BY c.execution_stop_date DESC, c.task_key DESC) = 1"""

LATEST_RUNS = f"""
WITH {RUNS}
SELECT {SOURCE}, task_key, sys_change_version_start, cdc_min_date,
    CASE WHEN is_success THEN 'success' WHEN is_logged THEN 'failed' ELSE 'open' END AS state
FROM runs WHERE task_key IN (SELECT max(task_key) FROM runs GROUP BY {SOURCE})"""

ARCHIVE_AUDIT_HISTORY = f"""
WITH RECURSIVE {RUNS},
needed AS (
    SELECT task_key, parent_task_key, CASE
        WHEN execution_start_date >= TIMESTAMP '2019-12-01' THEN 'recent'
        WHEN task_key IN (SELECT task_key FROM checkpoints) THEN 'checkpoint'
        WHEN task_key = max(task_key) OVER (PARTITION BY {SOURCE}) THEN 'newest'
        WHEN task_key IN (SELECT unnest([insert_task_key, etl_task_key]) FROM target_rows) THEN 'stamped' END AS reason
    FROM runs
),
staying AS (
    SELECT task_key, parent_task_key FROM needed WHERE reason NOTNULL
    UNION SELECT p.task_key, p.parent_task_key FROM staying s JOIN runs p ON p.task_key::VARCHAR = s.parent_task_key
),
judged AS (
    SELECT 'run' AS kind, task_key AS row_key,
        coalesce(reason, if(task_key IN (SELECT task_key FROM staying), 'ancestor', NULL)) AS kept_as
    FROM needed
    UNION ALL
    SELECT 'message', message_log_key, CASE
        WHEN message_date >= TIMESTAMP '2019-12-01' THEN 'recent'
        WHEN message_log_key = max(message_log_key) OVER () THEN 'newest'
        WHEN task_key IN (SELECT task_key FROM staying) THEN 'run' END
    FROM etl_message_log
)
SELECT kind, row_key, kept_as ISNULL AS archived, kept_as FROM judged"""
