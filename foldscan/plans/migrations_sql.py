"""DuckDB SQL queries defining the expected results of the log migration plans."""

from foldscan.plans.shared_sql import (
    EVENTS,
    WIDE_EVENTS,
    scan_filter_sql,
    archive_line_sql,
)

PARTITIONED_LINES = "SELECT h_type, 1 AS h_version, year(event_date)::INT AS h_year, h_yearmonthday, line FROM log_events"

SCANNED_LINES = f"WITH {EVENTS} {PARTITIONED_LINES} WHERE {scan_filter_sql('front-httpd', 'front-daemon', 'back-gateway')}"

WIDE_ROW_LINES = f"WITH {WIDE_EVENTS} {PARTITIONED_LINES} WHERE {scan_filter_sql('front-httpd', 'front-daemon', 'back-daemon')}"

UPSERT_OUTCOMES = f"""
WITH {EVENTS},
first_versions AS (
    SELECT rowkey, family, qualifier, max(cell_ts) AS cell_ts FROM stored WHERE cell_ts < 1767225600000 GROUP BY ALL),
first_load AS (SELECT rowkey, qualifier, true AS held FROM readable NATURAL JOIN first_versions)
SELECT rowkey, h_type, h_yearmonthday, cell_ts,
       if(h_type = 'syslog', doc ->> '$.message', doc ->> '$.response.status') AS detail,
       CASE WHEN cell_ts < 1767225600000 THEN 'kept' WHEN held THEN 'replaced' ELSE 'inserted' END AS outcome
FROM log_events LEFT JOIN first_load USING (rowkey, qualifier)
"""

REGISTERED_LINES = f"""
WITH {EVENTS},
listed AS (
    SELECT rowkey, qualifier, h_yearmonthday, h_id, ms, list(doc ->> ('$.' || field_path) ORDER BY field_id) AS fields
    FROM readable JOIN log_fields USING (qualifier) WHERE is_current GROUP BY ALL)
SELECT rowkey, qualifier, h_yearmonthday, {archive_line_sql("fields")} AS line FROM listed
"""

RECONCILIATION_COUNTS = f"""
WITH {EVENTS},
classes AS (
    SELECT qualifier,
           CASE WHEN NOT is_current THEN 'superseded' WHEN n_bytes = 0 THEN 'empty' WHEN NOT routed THEN 'unrouted'
                WHEN key_ok AND ms IS NOT NULL AND doc IS NOT NULL THEN 'archived' ELSE 'rejected' END AS class
    FROM versions WHERE family = 'system'),
inputs AS (SELECT qualifier, count(*) AS n_rows FROM event_cells WHERE family = 'system' GROUP BY ALL)
SELECT qualifier, n_rows, n_rows - count(*) AS n_repeated, count(*) FILTER (class = 'superseded') AS n_superseded,
       count(*) FILTER (class = 'empty') AS n_empty, count(*) FILTER (class = 'unrouted') AS n_unrouted,
       count(*) FILTER (class = 'rejected') AS n_rejected, count(*) FILTER (class = 'archived') AS n_archived,
       true AS balanced
FROM classes JOIN inputs USING (qualifier) GROUP BY qualifier, n_rows
"""

ACCESS_WEEK = rf"""
WITH {EVENTS}
SELECT h_id, ms AS h_timestamp, event_date, nullif(regexp_replace(path, '[\t\r\n]', ' ', 'g'), '') AS path,
       nullif(regexp_replace(doc ->> '$.request.headers.User-Agent', '[\t\r\n]', ' ', 'g'), '') AS user_agent,
       try_cast(regexp_extract(status, '^[0-9]{{1,9}}$') AS INT) AS status, duration, size,
       nullif(regexp_replace(doc ->> '$.response.Content-Type', '[\t\r\n]', ' ', 'g'), '') AS content_type
FROM requests WHERE event_date BETWEEN '2025-12-29' AND '2026-01-04'
"""

REJECTED_CELLS = f"""
WITH {EVENTS}
SELECT rowkey, qualifier,
       CASE WHEN NOT key_ok THEN 'bad_rowkey' WHEN NOT qualifier_ok THEN 'bad_qualifier'
            WHEN h_type NOT IN ('http_access', 'syslog') THEN 'unregistered_type' WHEN ms IS NULL THEN 'bad_timestamp'
            WHEN NOT regexp_full_match(q[4], '[0-9]{{1,9}}') THEN 'bad_version' WHEN NOT routed THEN 'unscanned_column'
            WHEN doc IS NULL THEN 'bad_json' END AS reason,
       cell_ts, n_bytes
FROM log_cells WHERE n_bytes > 0 AND reason IS NOT NULL
"""

RECOVERED_EVENTS = f"""
WITH {EVENTS}
SELECT rowkey, h_type, array_to_string(k[5:-2], '-') AS host, h_id, ms AS h_timestamp, h_yearmonthday
FROM log_cells WHERE routed AND len(k) >= 7 AND NOT list_contains(k, '') AND ms IS NOT NULL AND doc IS NOT NULL
"""

NAME_ATTRIBUTES = f"""
WITH {WIDE_EVENTS}
SELECT salt, pool, source, k[4] AS timestamp, host, h_id AS id, h_type AS type, q[3] AS format, q[4] AS version,
       text AS payload
FROM versions WHERE key_ok
"""

ENVELOPES = f"""
WITH {EVENTS},
dated AS (SELECT *, timezone('America/New_York', to_timestamp(ms // 1000))::DATE AS local_date FROM log_cells)
SELECT rowkey, qualifier, 'production' AS h_environment, h_type, q[4]::INT AS h_version, ms AS h_timestamp, h_id,
       year(local_date)::INT AS h_year, local_date::VARCHAR AS h_yearmonthday
FROM dated WHERE n_bytes > 0 AND key_ok AND ms IS NOT NULL AND qualifier_ok AND regexp_full_match(q[4], '[0-9]{{1,9}}')
"""

FLAT_REQUESTS = f"""
WITH {EVENTS}
SELECT rowkey, h_id, ms AS h_timestamp, doc ->> '$.id' AS id, path, doc ->> '$.request.query' AS query,
       doc ->> '$.request.protocol' AS protocol, referer, doc ->> '$.request.headers.User-Agent' AS user_agent,
       doc ->> '$.request.headers.X-Forwarded-For' AS x_forwarded_for,
       doc ->> '$.request.headers.Cookie.JSESSIONID' AS jsessionid,
       doc ->> '$.request.headers.Cookie.rememberMe' AS rememberme, status, doc ->> '$.response.duration' AS duration,
       doc ->> '$.response.size' AS size, doc ->> '$.response.Content-Type' AS content_type
FROM requests
"""

FLAT_ENTRIES = f"""
WITH {EVENTS}
SELECT rowkey, h_id, ms AS h_timestamp, doc ->> '$.facility' AS facility, doc ->> '$.severity' AS severity, message
FROM entries
"""

FLAT_API_CALLS = f"""
WITH {EVENTS}
SELECT rowkey, h_id, ms AS h_timestamp, doc ->> '$.client.app' AS app, doc ->> '$.method' AS method,
       doc ->> '$.endpoint' AS endpoint,
       try_cast(regexp_extract(doc ->> '$.status', '^[0-9]{{1,9}}$') AS INT) AS status,
       try_cast(regexp_extract(doc ->> '$.latency_ms', '^[0-9]{{1,9}}$') AS BIGINT) AS latency_ms,
       CASE WHEN json_type(doc, '$.cached') = 'BOOLEAN' THEN (doc ->> '$.cached') = 'true' END AS cached,
       CASE WHEN json_type(doc, '$.scopes') = 'ARRAY' THEN list_sort(list_distinct(
            [item ->> '$' FOR item IN json_extract(doc, '$.scopes[*]') IF json_type(item) = 'VARCHAR'])) END AS scopes
FROM readable WHERE is_current AND qualifier = 'p-api_access-json-1'
"""
