"""Expected results of the plans that scan and profile the event store, in DuckDB SQL."""

from foldscan.plans.shared_sql import ARCHIVED_VALUES, EVENTS, scan_filter_sql

_SCANNED_QUALIFIER_FILTER = (
    "qualifier IN ('p-api_access-json-1', 'p-http_access-json-1', 'p-syslog-json-1')"
)

CURRENT_CELLS = """
SELECT rowkey, family, qualifier, max(cell_ts) AS cell_ts, arg_max(payload, cell_ts) AS payload,
       count(DISTINCT cell_ts) AS n_versions, min(cell_ts) AS first_cell_ts
FROM event_cells GROUP BY rowkey, family, qualifier
"""

COMPACTED_SIZES = f"""
SELECT family, qualifier, count(*) AS n_cells, sum(octet_length(payload))::BIGINT AS n_bytes
FROM ({CURRENT_CELLS}) GROUP BY ALL
"""

SCANNED_ROWS = f"""
WITH {EVENTS}
SELECT rowkey, max(payload) FILTER (h_type = 'api_access') AS api_access,
       max(payload) FILTER (h_type = 'http_access') AS http_access, max(payload) FILTER (h_type = 'syslog') AS syslog
FROM log_cells WHERE {_SCANNED_QUALIFIER_FILTER} AND {scan_filter_sql("front-httpd", "back-gateway", "front-unknown")} GROUP BY rowkey
"""

SCAN_SIZES = rf"""
WITH listed AS (
    SELECT *, list_distinct([nullif(regexp_replace(entry, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')
                             FOR entry IN string_split(coalesce(prefixes, ''), ',')]) AS wanted
    FROM scan_requests),
checked AS (
    SELECT *, CASE WHEN (regexp_full_match(start_ms, '[0-9]{{1,13}}') AND regexp_full_match(end_ms, '[0-9]{{1,13}}')
                         AND length(start_ms) = length(end_ms) AND start_ms <= end_ms) IS NOT TRUE THEN 'bad_time'
                   WHEN len(wanted) = 0 THEN 'no_prefix' ELSE 'ok' END AS status
    FROM listed),
ranges AS (
    SELECT *, unnest(range(10)) || '-' || prefix || '-' AS head FROM (SELECT *, unnest(wanted) AS prefix FROM checked)),
sizes AS (
    SELECT request_id, count(DISTINCT rowkey) AS n
    FROM ranges JOIN event_cells ON rowkey >= head || start_ms AND rowkey < head || end_ms
    WHERE family = 'system' AND {_SCANNED_QUALIFIER_FILTER} GROUP BY request_id)
SELECT request_id, status, len(wanted)::INT AS n_prefixes, CASE WHEN status = 'ok' THEN coalesce(n, 0) END AS n_rows
FROM checked LEFT JOIN sizes USING (request_id)
"""

COLUMN_INVENTORY = f"""
WITH {EVENTS}
SELECT family, qualifier,
       CASE WHEN family = 'system' AND routed THEN 'exported'
            WHEN family = 'system' AND {_SCANNED_QUALIFIER_FILTER} THEN 'scanned_only' ELSE 'unscanned' END AS route,
       count(DISTINCT rowkey) AS n_cells, count(*) AS n_versions,
       sum(if(is_current, n_bytes, 0))::BIGINT AS current_bytes, sum(if(is_current, 0, n_bytes))::BIGINT AS stale_bytes,
       min(cell_ts) AS first_cell_ts, max(cell_ts) AS last_cell_ts
FROM versions GROUP BY ALL
"""

FIELD_PROFILE = f"""
WITH RECURSIVE {EVENTS},
members AS (
    SELECT rowkey, family, qualifier, cell_ts, count(*) OVER (PARTITION BY family, qualifier) AS n_objects,
           []::VARCHAR[] AS names, doc AS node
    FROM versions WHERE is_current AND doc IS NOT NULL
    UNION ALL
    SELECT rowkey, family, qualifier, cell_ts, n_objects,
           names || [unnest(json_keys(node))], unnest(json_extract(node, '$.*'))
    FROM members WHERE json_type(node) = 'OBJECT')
SELECT family, qualifier, array_to_string(names, '.') AS field_path,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE replace(lower(coalesce(json_type(node), 'null')), 'varchar', 'string') END AS json_type,
       count(DISTINCT rowkey) AS n_cells, count(DISTINCT rowkey) / max(n_objects) AS share,
       min(cell_ts) AS first_cell_ts
FROM members WHERE len(names) > 0 GROUP BY 1, 2, 3, 4
"""

SALT_DISTRIBUTION = f"""
WITH {EVENTS},
salts AS (
    SELECT pool || '-' || source AS prefix, try_cast(regexp_extract(salt, '^[0-9]$') AS INT) AS digit,
           count(DISTINCT rowkey) AS n
    FROM versions WHERE key_ok GROUP BY ALL)
SELECT prefix, sum(n)::BIGINT AS n_rows, sum(if(digit IS NULL, n, 0))::BIGINT AS n_unreachable,
       count(digit)::INT AS n_salts, first(digit ORDER BY n DESC, digit) FILTER (digit IS NOT NULL) AS busiest_salt,
       10 * max(n) FILTER (digit IS NOT NULL) / sum(n) FILTER (digit IS NOT NULL) AS imbalance
FROM salts GROUP BY prefix
"""

WRITE_DELAYS = f"""
WITH {EVENTS},
firsts AS (
    SELECT rowkey, qualifier, pool, source, event_date, ms, min(cell_ts) AS written
    FROM versions WHERE family = 'system' AND key_ok AND ms IS NOT NULL GROUP BY ALL)
SELECT pool, source, event_date, count(*) AS n_cells, count(*) FILTER (written < ms) AS n_early,
       count(*) FILTER (written // 86400000 > ms // 86400000) AS n_after_midnight,
       list_sort(list(written - ms))[(50 * count(*) + 99) // 100] AS p50_ms,
       list_sort(list(written - ms))[(99 * count(*) + 99) // 100] AS p99_ms, max(written - ms) AS max_ms
FROM firsts GROUP BY pool, source, event_date
"""

REWRITES = f"""
WITH {EVENTS},
exported AS (SELECT *, {ARCHIVED_VALUES} AS fields FROM versions WHERE family = 'system' AND routed AND key_ok),
ends AS (
    SELECT qualifier, first(fields ORDER BY cell_ts) AS was, last(fields ORDER BY cell_ts) AS became,
           max(cell_ts) - min(cell_ts) AS delay
    FROM exported WHERE ms IS NOT NULL GROUP BY rowkey, qualifier HAVING count(*) > 1)
SELECT qualifier,
       CASE WHEN was IS NULL THEN if(became IS NULL, 'unreadable', 'repaired') WHEN became IS NULL THEN 'withdrawn'
            WHEN was IS DISTINCT FROM became THEN 'amended' ELSE 'unchanged' END AS change,
       count(*) AS n_cells, list_sort(list(delay))[(50 * count(*) + 99) // 100] AS p50_delay_ms,
       list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_delay_ms, max(delay) AS max_delay_ms
FROM ends GROUP BY 1, 2
"""

CLOCK_OFFSETS = rf"""
WITH {EVENTS},
clocks AS (
    SELECT host, ms, doc ->> '$.timestamp' AS reading,
           CASE WHEN regexp_full_match(reading, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d[0-5]\d')
                 AND right(reading, 4) <= '1800' AND left(reading, 4) > '0000'
                THEN epoch(try_strptime(left(reading, 19), '%Y-%m-%dT%H:%M:%S'))::BIGINT
                     - if(reading[20] = '-', -60, 60) * (reading[21:22]::INT * 60 + reading[23:24]::INT) END AS clock
    FROM requests)
SELECT host, count(*) AS n_requests, count(*) - count(clock) AS n_unreadable,
       list_sort(list(clock - ms // 1000) FILTER (clock IS NOT NULL))[(count(clock) + 1) // 2] AS median_skew_s,
       count(*) FILTER (floor(clock / 86400) <> ms // 86400000) AS n_other_date
FROM clocks GROUP BY host
"""

REDELIVERED_EVENTS = f"""
WITH {EVENTS}
SELECT rowkey, qualifier, first_value(rowkey) OVER copies AS original_rowkey,
       cell_ts - first_value(cell_ts) OVER copies AS delay_ms
FROM log_cells WHERE key_ok AND n_bytes > 0
WINDOW copies AS (PARTITION BY qualifier, pool, source, k[4], host, payload ORDER BY cell_ts, rowkey)
QUALIFY rowkey <> original_rowkey
"""

SILENT_PERIODS = f"""
WITH {EVENTS}
SELECT host, lag(ms) OVER (PARTITION BY host ORDER BY ms) AS last_seen_ms, ms AS next_seen_ms,
       ms - last_seen_ms AS gap_ms
FROM versions WHERE key_ok AND ms IS NOT NULL AND length(k[4]) = 13 QUALIFY gap_ms > 7200000
"""
