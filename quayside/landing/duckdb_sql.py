"""DuckDB reference SQL that the tests use to compute expected results for the landing queries.

DuckDB normalizes numbers such as ``1.50`` and accepts some invalid JSON, so the tests check
those documents against a pure Python reference implementation instead.
"""

FIELDS = """
files AS (
    SELECT *, split_part(source_file, '/', 1) AS entity, if(json_valid(payload), payload, NULL)::JSON AS document
    FROM landed_files WHERE contains(source_file, '/')
),
members AS (
    SELECT source_file, arg_max(m.type, m.id) AS member_type, arg_max(m.value, m.id) AS member
    FROM files, json_each(document) m
    WHERE json_type(document) = 'OBJECT' AND m.key = lower(entity) GROUP BY ALL
),
entries AS (
    SELECT source_file, r.key AS record_key, arg_max(r.type, r.id) AS record_type, arg_max(r.value, r.id) AS record
    FROM members, json_each(member) r WHERE member_type = 'OBJECT' GROUP BY ALL
),
verdicts AS (
    SELECT entity, source_file, landed_at,
        CASE WHEN document IS NULL THEN 'bad_json' WHEN member_type IS NULL THEN 'missing_member'
            WHEN member_type <> 'OBJECT' THEN 'member_not_object'
            WHEN source_file IN (SELECT source_file FROM entries WHERE record_type <> 'OBJECT')
            THEN 'record_not_object' END AS reason
    FROM files LEFT JOIN members USING (source_file)
),
records AS (SELECT * FROM verdicts JOIN entries USING (source_file) WHERE reason IS NULL),
fields AS (
    SELECT entity, source_file, landed_at, record_key, f.key AS field, f.value AS json, f.value ->> '$' AS value,
        CASE WHEN f.type = 'VARCHAR' THEN 'string' WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(f.type) END AS kind
    FROM records, json_each(record) f WHERE f.key <> 'id'
    QUALIFY row_number() OVER (PARTITION BY source_file, record_key, f.key ORDER BY f.id DESC) = 1
)"""

COLUMNS = f"""{FIELDS},
names AS (
    SELECT entity, 1 AS place, 'ID' AS name, NULL AS field FROM files
    UNION SELECT entity, 2, 'source_file', NULL FROM files
    UNION SELECT entity, 3, field, field FROM fields
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY entity ORDER BY place, lower(name), name))::INT AS ordinal,
        row_number() OVER (PARTITION BY entity, lower(name) ORDER BY place, name) - 1 AS n_earlier,
        list(lower(name)) OVER (PARTITION BY entity) AS taken
    FROM names
),
table_columns AS (
    SELECT entity, ordinal,
        coalesce(name || '_' || list_filter(
            range(2, len(taken) + 2), lambda n: NOT list_contains(taken, lower(name) || '_' || n)
        )[n_earlier], name) AS column_name,
        field
    FROM ranked
)"""

LOADABLE = """
loadable AS (
    SELECT * FROM records
    ANTI JOIN (SELECT * FROM fields WHERE length(value) > 5000) USING (source_file, record_key)
    WHERE length(record_key) <= 5000
)"""

LANDING_INVENTORY = """
SELECT split_part(source_file, '/', 1) AS entity, count(*) AS n_files, sum(strlen(payload))::BIGINT AS n_bytes,
    count(*) FILTER (payload = '') AS n_empty, count(*) - count(DISTINCT payload) AS n_copies,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM landed_files WHERE contains(source_file, '/') GROUP BY ALL"""

RECORD_FIELDS = f"""
WITH {FIELDS}
SELECT entity, source_file, record_key, field, kind, value FROM fields"""

FIELD_COVERAGE = f"""
WITH {FIELDS}
SELECT entity, field, n_records, count(*) AS n_present, count(value) AS n_filled, n_present / n_records AS coverage
FROM fields JOIN (SELECT entity, count(*) AS n_records FROM records GROUP BY ALL) USING (entity)
GROUP BY entity, field, n_records"""

FIELD_TYPE_PROFILE = f"""
WITH {FIELDS}
SELECT entity, field, count(*) FILTER (kind = 'null') AS n_null, count(*) FILTER (kind = 'boolean') AS n_boolean,
    count(*) FILTER (kind = 'number') AS n_number, count(*) FILTER (kind = 'string') AS n_string,
    count(*) FILTER (kind IN ('object', 'array')) AS n_nested,
    (max(length(value)) FILTER (kind = 'string'))::INT AS max_length,
    count(*) FILTER (kind = 'string' AND length(value) > 5000) AS n_too_long,
    CASE WHEN count(value) = 0 THEN 'unknown' WHEN count(value) = n_boolean THEN 'boolean'
        WHEN count(value) = n_nested THEN 'json' WHEN count(value) > n_number THEN 'string'
        WHEN count(*) FILTER (try_cast(value AS BIGINT) = try_cast(value AS DECIMAL(38, 12))) = n_number
        THEN 'bigint' ELSE 'decimal' END AS suggested_type
FROM fields GROUP BY entity, field"""

RECORD_SHAPES = f"""
WITH {FIELDS},
shapes AS (
    SELECT entity, source_file, record_key, coalesce(list(field ORDER BY field) FILTER (field NOTNULL), []) AS names
    FROM records LEFT JOIN fields USING (entity, source_file, record_key) GROUP BY ALL
)
SELECT entity, to_json(names)::VARCHAR AS shape, len(names)::INT AS n_fields, count(*) AS n_records,
    min(source_file) AS example_file
FROM shapes GROUP BY ALL"""

SCHEMA_DRIFT = f"""
WITH {FIELDS},
weeks AS (
    SELECT *, lag(week) OVER (PARTITION BY entity ORDER BY week) AS previous
    FROM (SELECT DISTINCT entity, landed_at::DATE - dayofweek(landed_at)::INT AS week FROM records)
),
compared AS (
    SELECT entity, week, field, count(*) FILTER (landed_at::DATE - week BETWEEN 0 AND 6) AS n_now,
        count(*) FILTER (landed_at::DATE - previous BETWEEN 0 AND 6) AS n_before, min(landed_at) < week AS is_old
    FROM weeks JOIN fields USING (entity) WHERE previous NOTNULL GROUP BY entity, week, field
)
SELECT entity, week AS week_start, field,
    CASE WHEN n_now = 0 THEN 'dropped' WHEN is_old THEN 'returned' ELSE 'new' END AS drift,
    n_now + n_before AS n_records
FROM compared WHERE (n_now = 0) <> (n_before = 0)"""

RECORD_FIELD_CHANGES = f"""
WITH {FIELDS},
pairs AS (
    SELECT entity, record_key, source_file AS later,
        lag(source_file) OVER (PARTITION BY entity, record_key ORDER BY landed_at, source_file) AS earlier
    FROM records QUALIFY earlier NOTNULL
),
compared AS (
    SELECT entity, record_key, later, field, bool_or(source_file = earlier) AS had, bool_or(source_file = later) AS has,
        max(value) FILTER (source_file = earlier) AS old_value, max(value) FILTER (source_file = later) AS new_value
    FROM pairs JOIN fields USING (entity, record_key) WHERE source_file IN (earlier, later) GROUP BY ALL
)
SELECT entity, record_key, later AS source_file, field,
    CASE WHEN NOT had THEN 'added' WHEN NOT has THEN 'removed' ELSE 'changed' END AS change, old_value, new_value
FROM compared WHERE had <> has OR old_value IS DISTINCT FROM new_value"""

NESTED_FIELD_PATHS = rf"""
WITH RECURSIVE {FIELDS},
walk AS (
    SELECT entity, regexp_replace(field, '([.\[\\])', '\\\1', 'g') AS path, kind, 1 AS depth, json FROM fields
    UNION ALL
    SELECT entity, w.path || if(kind = 'array', '[]', '.' || regexp_replace(c.key, '([.\[\\])', '\\\1', 'g')),
        CASE WHEN c.type = 'VARCHAR' THEN 'string' WHEN c.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(c.type) END,
        depth + 1, c.value
    FROM walk w, json_each(w.json) c WHERE kind IN ('object', 'array')
)
SELECT entity, path, kind, depth, count(*) AS n_values FROM walk GROUP BY ALL"""

TYPED_INVOICES = rf"""
WITH {FIELDS},
latest AS (
    SELECT record_key, source_file FROM records WHERE entity = 'Invoices'
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY landed_at DESC, source_file DESC) = 1
),
texts AS (
    SELECT record_key, source_file, max(value) FILTER (field = 'status') AS status,
        coalesce(max(value) FILTER (field = 'total'), max(value) FILTER (field = 'Total')) AS amount,
        max(value) FILTER (field = 'issued_on') AS issued
    FROM latest LEFT JOIN fields USING (record_key, source_file) GROUP BY ALL
)
SELECT record_key, source_file, status,
    if(regexp_full_match(amount, '-?\d{{1,12}}(\.\d\d?)?'), amount, NULL)::DECIMAL(14, 2) AS total,
    CASE WHEN regexp_full_match(issued, '\d{{4}}-\d\d-\d\d|\d\d?/\d\d?/\d{{4}}')
        THEN try_strptime(issued, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS issued_on,
    if(year(issued_on) BETWEEN 1995 AND 2019, strftime(issued_on, '%Y%m%d')::INT, -1) AS date_key,
    (amount ISNULL) <> (total ISNULL) OR (issued ISNULL) <> (issued_on ISNULL) AS has_bad_value
FROM texts"""
