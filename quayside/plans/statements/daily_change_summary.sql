-- Fills the target with one stamped row per source and day on which changes arrived.
INSERT INTO IDENTIFIER(:target)
SELECT
    source_db,
    source_schema,
    source_tbl,
    arrival_date,
    count(*) AS n_changes,
    count_if(operation = 'D') AS n_deletes,
    max(change_version) AS max_change_version,
    :task_key AS etl_task_key,
    :loaded_by AS inserted_by
FROM (
    SELECT DISTINCT
        change_id, source_db, source_schema, source_tbl, date(arrived_at) AS arrival_date, operation, change_version
    FROM IDENTIFIER(:changes)
)
GROUP BY source_db, source_schema, source_tbl, arrival_date
