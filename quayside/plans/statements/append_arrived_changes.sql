-- Appends the distinct changes that arrived within the run's window, stamped with its key.
INSERT INTO IDENTIFIER(:target) BY NAME
SELECT DISTINCT *, :task_key AS etl_task_key
FROM IDENTIFIER(:changes)
WHERE arrived_at > :cdc_min_date AND arrived_at <= :cdc_max_date
