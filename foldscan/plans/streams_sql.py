"""Expected results of the streaming jobs after all input has been processed, in DuckDB SQL."""

from foldscan.plans.shared_sql import EDITS, EVENTS, TERMS

KEYED_LINES = (
    f"WITH {EVENTS} SELECT rowkey, h_type, h_yearmonthday, line FROM log_events"
)

LIVE_INDEX_DOCUMENTS = f"""
WITH {EDITS}
SELECT row_number() OVER (PARTITION BY type, normalized ORDER BY count(*) DESC, term) = 1 AS preferred,
       term AS origin, type, normalized, count(*) AS n
FROM decisions WHERE op = 'add' GROUP BY type, normalized, term
"""

TAGGED_ADDITIONS = f"""
WITH {EDITS}, {TERMS}
SELECT edit_id, type, id, term, normalized, preferred_term AS canonical,
       CASE WHEN canonical IS NULL THEN 'unknown' WHEN canonical = term THEN 'preferred' ELSE 'variant' END AS status
FROM additions LEFT JOIN clusters USING (type, normalized)
"""

NEW_TERMS = f"""
WITH {EDITS}, {TERMS},
firsts AS (
    SELECT type, normalized, id, min(edited_at) AS edited_at
    FROM additions ANTI JOIN clusters USING (type, normalized) WHERE normalized <> '' GROUP BY ALL)
SELECT type, normalized, count(*) AS n_members, min(edited_at) AS first_at, list_sort(list(edited_at))[3] AS reached_at
FROM firsts GROUP BY type, normalized HAVING count(*) >= 3
"""

ERROR_RATES = f"""
WITH {EVENTS},
outcomes AS (
    SELECT rowkey, pool, ms - ms % 300000 AS slot, bool_or(failed) AS failed FROM request_versions GROUP BY ALL)
SELECT pool, window_start_ms, count(*) AS n_requests, count(*) FILTER (failed) AS n_failed,
       n_failed / n_requests AS error_rate
FROM (SELECT *, unnest([slot, slot - 300000]) AS window_start_ms FROM outcomes) GROUP BY 1, 2
"""

LIVE_VISITS = f"""
WITH {EVENTS},
hits AS (SELECT DISTINCT rowkey, jsessionid, ms FROM request_versions WHERE jsessionid IS NOT NULL),
paused AS (SELECT *, ms - lag(ms) OVER (PARTITION BY jsessionid ORDER BY ms) AS pause FROM hits),
numbered AS (SELECT *, sum(if(pause <= 1800000, 0, 1)) OVER (PARTITION BY jsessionid ORDER BY ms) AS visit FROM paused)
SELECT jsessionid, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS n_hits FROM numbered GROUP BY jsessionid, visit
"""

FAILURE_PAIRS = f"""
WITH {EVENTS}
SELECT DISTINCT r.rowkey AS request_rowkey, e.rowkey AS syslog_rowkey, host, e.ms - r.ms AS offset_ms
FROM request_versions r JOIN entry_versions e USING (host) WHERE r.failed AND e.level <= 3 AND abs(e.ms - r.ms) <= 5000
"""
