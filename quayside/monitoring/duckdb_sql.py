"""DuckDB SQL reference implementations of the monitoring queries, used to compute expected results in tests.

They favor simplicity, using the pairwise joins and full-partition windows that the library avoids.
"""

from quayside.audit.duckdb_sql import (
    BEGINNING,
    DESTINATION,
    LAST_STOPPED,
    NOW,
    RUNS,
    SOURCE,
)

_MICROSECONDS = "datediff('microsecond', execution_start_date, execution_stop_date)"
_ROWS_EXTRACTED = (
    "coalesce(sum(extract_row_count) FILTER (is_success), 0)::BIGINT AS rows_extracted"
)
_MESSAGE_SPAN = (
    "min(message_date) AS first_message_date, max(message_date) AS last_message_date"
)
_SAME_SOURCE = "a.source_db = b.source_db AND a.source_schema = b.source_schema AND a.source_tbl = b.source_tbl"
_CHANGES = "changes AS (SELECT DISTINCT * FROM source_changes)"

_LAST_LOADS = f"""{RUNS},
last_loads AS (
    SELECT {DESTINATION}, task_key, target_final_row_count FROM runs WHERE is_success AND NOT is_master
    QUALIFY row_number() OVER (PARTITION BY {DESTINATION} {LAST_STOPPED}) = 1
)"""

# An acyclic path cannot be longer than the number of tables reachable from its start, which bounds the recursion.
_WALKS = f"""{RUNS},
feeds AS (SELECT DISTINCT [{SOURCE}] AS a, [{DESTINATION}] AS b FROM runs WHERE NOT is_master),
links AS (SELECT * FROM feeds WHERE a <> b),
reach AS (SELECT * FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
walks AS (
    SELECT a, b, 1 AS hops, n FROM links JOIN (SELECT a, count(*) AS n FROM reach GROUP BY a) USING (a)
    UNION SELECT w.a, l.b, hops + 1, n FROM walks w JOIN links l ON l.a = w.b WHERE hops < n
)"""

FAILURE_REPORT = f"""
WITH {RUNS}
SELECT m.task_name, {SOURCE}, count(*) AS n_messages, count(DISTINCT r.task_key) AS n_runs, {_MESSAGE_SPAN},
    last(message ORDER BY message_date, message_log_key) AS last_message
FROM etl_message_log m LEFT JOIN runs r ON r.task_key = m.task_key GROUP BY ALL"""

FAILURE_CODES = f"""
WITH {RUNS}
SELECT nullif(regexp_extract(message, 'Code: ([0-9]*)', 1), '') AS error_code,
    nullif(regexp_extract(message, 'State: ([[:alnum:]]*)', 1), '') AS error_state,
    count(*) AS n_messages, count(DISTINCT ({SOURCE})) FILTER (source_db NOTNULL) AS n_sources, {_MESSAGE_SPAN}
FROM etl_message_log LEFT JOIN runs USING (task_key) GROUP BY ALL"""

FAILURE_STREAKS = f"""
WITH {RUNS},
islands AS (
    SELECT *, count(*) FILTER (is_success) OVER (
        PARTITION BY {SOURCE}, {DESTINATION} ORDER BY execution_start_date, task_key
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS island
    FROM runs WHERE NOT is_master
)
SELECT first(task_key ORDER BY execution_start_date, task_key) AS first_task_key, {SOURCE}, {DESTINATION},
    min(execution_start_date) AS started_at, count(*) FILTER (NOT is_success) AS n_runs,
    count(*) FILTER (NOT is_success AND is_logged) AS n_logged,
    max(task_key) FILTER (is_success) AS recovery_task_key, max(execution_stop_date) FILTER (is_success) AS recovered_at
FROM islands GROUP BY {SOURCE}, {DESTINATION}, island HAVING n_runs > 0"""

RUN_STATISTICS = f"""
WITH {RUNS},
loads AS (
    SELECT {SOURCE}, {DESTINATION}, count(*) AS n_runs, count(*) FILTER (is_success) AS n_successes,
        count(*) FILTER (is_logged AND NOT is_success) AS n_failed,
        count(*) FILTER (NOT is_logged AND NOT is_success) AS n_open, {_ROWS_EXTRACTED},
        list_sort(list({_MICROSECONDS} / 1e6) FILTER (is_success)) AS seconds
    FROM runs GROUP BY ALL
)
SELECT * EXCLUDE (seconds), seconds[(n_successes + 1) // 2] AS median_seconds,
    seconds[(95 * n_successes + 99) // 100] AS p95_seconds
FROM loads"""

BATCH_SUMMARY = f"""
WITH {RUNS}
SELECT pipeline_run_id, count(is_success) AS n_runs, count(*) FILTER (is_success) AS n_successes, {_ROWS_EXTRACTED},
    min(execution_start_date) AS started_at, if(n_runs = n_successes, max(execution_stop_date), NULL) AS finished_at,
    count(message_log_key) AS n_messages, first(message ORDER BY message_date, message_log_key) AS first_message
FROM (FROM runs UNION ALL BY NAME FROM etl_message_log)
WHERE pipeline_run_id NOTNULL GROUP BY pipeline_run_id"""

DAILY_LOAD_CALENDAR = f"""
WITH {RUNS},
loads AS (SELECT *, execution_start_date::DATE AS date FROM runs WHERE NOT is_master),
spans AS (
    SELECT {SOURCE}, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM loads GROUP BY {SOURCE}
),
daily AS (
    SELECT {SOURCE}, date, if(year(date) BETWEEN 1995 AND 2019, strftime(date, '%Y%m%d')::INT, -1) AS date_key,
        isodow(date) < 6 AS is_weekday, count(task_key) AS n_runs, count(*) FILTER (is_success) AS n_successes,
        {_ROWS_EXTRACTED}
    FROM spans LEFT JOIN loads USING ({SOURCE}, date) GROUP BY ALL
)
SELECT *,
    (date - max(date) FILTER (n_successes > 0) OVER (PARTITION BY {SOURCE} ORDER BY date))::INT AS days_since_success
FROM daily"""

OVERLAPPING_RUNS = f"""
WITH {RUNS},
spans AS (SELECT * FROM runs WHERE is_success AND execution_stop_date > execution_start_date)
SELECT a.task_key, {SOURCE}, count(*) AS n_overlapping,
    count(*) FILTER (b.execution_start_date <= a.execution_start_date) AS n_active_at_start
FROM spans a JOIN spans b USING ({SOURCE})
WHERE a.task_key <> b.task_key
    AND a.execution_start_date < b.execution_stop_date AND b.execution_start_date < a.execution_stop_date
GROUP BY ALL"""

UNUSUAL_RUNS = f"""
WITH {RUNS},
measured AS (
    SELECT *, unnest(['rows', 'milliseconds']) AS measure,
        unnest([extract_row_count, floor({_MICROSECONDS} / 1000)::BIGINT]) AS observed
    FROM runs WHERE is_success AND NOT is_master AND extract_row_count NOTNULL
)
SELECT task_key, measure, observed, median(observed::DOUBLE) OVER recent AS usual
FROM measured
WINDOW recent AS (
    PARTITION BY {SOURCE}, {DESTINATION}, measure ORDER BY execution_start_date, task_key
    ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent >= 5 AND usual > 0 AND (observed > 3 * usual OR 3 * observed < usual)"""

WINDOW_GAPS_AND_OVERLAPS = f"""
WITH {RUNS},
chained AS (
    SELECT *, lag(task_key) OVER in_order AS previous_task_key, lag(cdc_max_date) OVER in_order AS reached
    FROM runs WHERE is_success AND NOT is_master
    WINDOW in_order AS (PARTITION BY {SOURCE} ORDER BY cdc_max_date, task_key)
)
SELECT task_key, {SOURCE}, previous_task_key,
    if(cdc_min_date > reached, 'gap', if(cdc_min_date = {BEGINNING}, 'full_load', 'overlap')) AS finding,
    least(cdc_min_date, reached) AS from_time, greatest(cdc_min_date, reached) AS to_time
FROM chained WHERE cdc_min_date <> reached"""

REPLAY_RUN_WINDOWS = f"""
WITH {RUNS}, {_CHANGES}
SELECT task_key, count(change_id) AS n_changes, count(*) FILTER (operation = 'D') AS n_deletes,
    count(*) FILTER (arrived_at > execution_start_date) AS n_unseen
FROM runs a
LEFT JOIN changes b ON {_SAME_SOURCE} AND if(
    cdc_type = 2,
    change_version > sys_change_version_start AND change_version <= sys_change_version_end,
    modified_at > cdc_min_date AND modified_at <= cdc_max_date)
WHERE is_success AND NOT is_master GROUP BY ALL"""

MISSED_CHANGES = f"""
WITH {RUNS}, {_CHANGES},
passed AS (
    SELECT change_id, {SOURCE}, user_id, modified_at, arrived_at FROM changes JOIN checkpoints USING ({SOURCE})
    WHERE cdc_type IS DISTINCT FROM 2 AND (modified_at > cdc_max_date) IS NOT TRUE
)
SELECT a.*,
    CASE WHEN max(modified_at) IS NULL THEN 'undated' WHEN count(task_key) > 0 THEN 'late'
        ELSE 'uncovered' END AS reason
FROM passed a
LEFT JOIN runs b ON {_SAME_SOURCE} AND is_success AND modified_at > cdc_min_date AND modified_at <= cdc_max_date
GROUP BY ALL HAVING count(*) FILTER (arrived_at <= execution_start_date) = 0"""

SOURCE_FRESHNESS = f"""
WITH {RUNS}, {_CHANGES},
sources AS (
    SELECT {SOURCE}, cdc_max_date AS loaded_until, execution_stop_date AS stopped
    FROM (SELECT {SOURCE} FROM runs UNION SELECT {SOURCE} FROM changes) LEFT JOIN checkpoints USING ({SOURCE})
),
pending AS (
    SELECT {SOURCE}, count(*) AS n, min(modified_at) AS oldest_pending FROM sources JOIN changes USING ({SOURCE})
    WHERE modified_at > coalesce(loaded_until, {BEGINNING}) AND modified_at <= {NOW} GROUP BY ALL
)
SELECT {SOURCE}, loaded_until, datediff('microsecond', loaded_until, {NOW}) / 1e6 / 3600 AS hours_behind,
    (SELECT count(*) FROM runs b
     WHERE {_SAME_SOURCE} AND (stopped ISNULL OR NOT is_success AND execution_start_date > stopped)) AS n_runs_since,
    coalesce(n, 0) AS n_pending, oldest_pending
FROM sources a LEFT JOIN pending USING ({SOURCE})"""

DESTINATION_ROW_COUNTS = f"""
WITH {_LAST_LOADS}
SELECT {DESTINATION}, count(*) AS n_rows, count(*) FILTER (is_deleted) AS n_deleted, max(task_key) AS last_task_key,
    max(target_final_row_count) AS recorded_row_count, n_rows - recorded_row_count AS difference
FROM target_rows LEFT JOIN last_loads USING ({DESTINATION}) GROUP BY {DESTINATION}"""

RUN_LOAD_COUNTS = f"""
WITH {RUNS}
SELECT task_key, count(*) FILTER (etl_task_key = task_key AND NOT is_master) AS n_stamped,
    count(*) FILTER (insert_task_key = task_key AND NOT is_master) AS n_inserted,
    count(t.dest_db) FILTER (NOT is_master) AS n_destination_rows, max(extract_row_count) - n_stamped AS n_superseded
FROM runs LEFT JOIN target_rows t USING ({DESTINATION}) GROUP BY task_key"""

ROWS_OF_LATEST_RUN = f"""
WITH {_LAST_LOADS}
SELECT {DESTINATION}, etl_task_key, user_id, user_name, email,
    if(is_deleted, 'deleted', if(insert_task_key = task_key, 'inserted', 'updated')) AS action
FROM target_rows JOIN last_loads USING ({DESTINATION}) WHERE etl_task_key = task_key"""

ROW_LINEAGE = f"""
WITH {RUNS}
SELECT t.dest_db, t.dest_schema, t.dest_tbl, user_id, etl_task_key,
    (SELECT pipeline_run_id FROM etl_task WHERE task_key = insert_task_key) AS inserted_by_batch,
    pipeline_run_id AS written_by_batch, {SOURCE},
    CASE WHEN etl_task_key ISNULL THEN 'unstamped' WHEN task_key ISNULL THEN 'unknown'
        WHEN is_success THEN 'committed' WHEN is_logged THEN 'failed' ELSE 'open' END AS state
FROM target_rows t LEFT JOIN runs ON task_key = etl_task_key"""

ROW_COUNT_CHECKS = f"""
WITH {RUNS},
counts AS (
    SELECT *, target_final_row_count - target_initial_row_count AS growth,
        target_initial_row_count - lead(target_final_row_count) OVER (PARTITION BY {DESTINATION} {LAST_STOPPED}) AS jump
    FROM runs WHERE is_success AND NOT is_master
)
SELECT task_key, 'shrunk' AS rule, {DESTINATION}, growth AS difference FROM counts WHERE growth < 0
UNION ALL
SELECT task_key, 'unstamped_growth', {DESTINATION}, growth - extract_row_count
FROM counts WHERE growth > extract_row_count
UNION ALL
SELECT task_key, 'changed_between_runs', {DESTINATION}, jump FROM counts WHERE jump <> 0"""

SOURCE_TARGET_RECONCILIATION = f"""
WITH {RUNS},
fed AS (SELECT * FROM (SELECT DISTINCT {SOURCE}, {DESTINATION} FROM runs) JOIN source_changes USING ({SOURCE})),
expected AS (
    SELECT * FROM fed WHERE user_id NOTNULL
    QUALIFY row_number() OVER (PARTITION BY {DESTINATION}, user_id ORDER BY change_version DESC, change_id DESC) = 1
),
stored AS (SELECT * FROM target_rows SEMI JOIN fed USING ({DESTINATION}) WHERE user_id NOTNULL)
SELECT {DESTINATION}, user_id,
    CASE WHEN max(change_id) ISNULL THEN 'extra' WHEN count(s.user_id) = 0 THEN 'missing'
        WHEN count(s.user_id) > 1 THEN 'duplicate'
        WHEN bool_or(e.user_name IS DISTINCT FROM s.user_name OR e.email IS DISTINCT FROM s.email
            OR (operation = 'D') <> (is_deleted IS TRUE)) THEN 'different' END AS finding,
    max(change_id) AS change_id, count(s.user_id) AS n_target_rows
FROM expected e FULL JOIN stored s USING ({DESTINATION}, user_id)
GROUP BY ALL HAVING finding NOTNULL"""

RUN_HIERARCHY = """
WITH RECURSIVE tree AS (
    SELECT task_key, task_key AS root_task_key, 0 AS depth FROM etl_task
    WHERE (parent_task_key IN (SELECT task_key::VARCHAR FROM etl_task)) IS NOT TRUE
    UNION ALL
    SELECT c.task_key, root_task_key, depth + 1 FROM tree p JOIN etl_task c ON c.parent_task_key = p.task_key::VARCHAR
)
SELECT task_key, root_task_key, depth, depth ISNULL AS in_loop FROM etl_task LEFT JOIN tree USING (task_key)"""

TABLE_LINEAGE = f"""
WITH RECURSIVE {_WALKS}
SELECT a[1] AS source_db, a[2] AS source_schema, a[3] AS source_tbl,
    b[1] AS dest_db, b[2] AS dest_schema, b[3] AS dest_tbl, min(hops) AS hops
FROM walks WHERE a <> b GROUP BY ALL"""

LOAD_ORDER = f"""
WITH RECURSIVE {_WALKS},
blocked AS (SELECT b FROM reach WHERE a IN (SELECT a FROM reach WHERE a = b))
SELECT t[1] AS table_db, t[2] AS table_schema, t[3] AS table_name, (SELECT count(*) FROM links WHERE b = t) AS n_inputs,
    if(t IN (FROM blocked), NULL, (SELECT coalesce(max(hops), 0) FROM walks WHERE b = t)) AS wave
FROM (SELECT a AS t FROM feeds UNION SELECT b FROM feeds)"""
