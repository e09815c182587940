"""Expected results of the access log and syslog reports, in DuckDB SQL."""

from foldscan.plans.migrations_sql import FLAT_API_CALLS
from foldscan.plans.shared_sql import EVENTS, TERMS, normalize_term_sql, decode_utf8_sql

TRAFFIC_TOTALS = f"""
WITH {EVENTS}
SELECT CASE grouping(event_date, pool, host) WHEN 0 THEN 'host' WHEN 1 THEN 'pool' WHEN 3 THEN 'date' ELSE 'total' END
           AS grain,
       event_date, pool, host, count(*) AS n_requests,
       count(*) FILTER (regexp_full_match(status, '4[0-9][0-9]')) AS n_4xx, count(*) FILTER (failed) AS n_5xx,
       coalesce(sum(size), 0)::BIGINT AS n_bytes, count(DISTINCT jsessionid) AS n_sessions
FROM requests GROUP BY ROLLUP (event_date, pool, host) HAVING count(*) > 0
"""

ENDPOINT_LATENCIES = f"""
WITH {EVENTS}
SELECT regexp_replace(path, '[0-9]+', 'N', 'g') AS endpoint, event_date, count(*) AS n_requests,
       avg(duration) AS mean_us, list_sort(list(duration))[(50 * count(*) + 99) // 100] AS p50_us,
       list_sort(list(duration))[(95 * count(*) + 99) // 100] AS p95_us,
       list_sort(list(duration))[(99 * count(*) + 99) // 100] AS p99_us, max(duration) AS max_us
FROM requests WHERE path IS NOT NULL AND duration IS NOT NULL GROUP BY 1, 2
"""

TOP_VIEWED_PROFILES = f"""
WITH {EVENTS},
seen AS (
    SELECT event_date, path[10:] AS member_id, count(DISTINCT jsessionid) AS n_sessions, count(*) AS n_views
    FROM requests WHERE jsessionid IS NOT NULL AND status = '200' AND regexp_full_match(path, '/profile/[0-9]+')
    GROUP BY ALL)
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY n_sessions DESC, n_views DESC, member_id)::INT AS place,
       member_id, n_sessions, n_views
FROM seen QUALIFY place <= 10
"""

EXTERNAL_REFERRERS = f"""
WITH {EVENTS}
SELECT lower(regexp_extract(referer, '^[Hh][Tt][Tt][Pp][Ss]?://([^/:?#]*)', 1)) AS referrer_host,
       count(*) AS n_requests, count(DISTINCT jsessionid) AS n_sessions, min(ms) AS first_ms, max(ms) AS last_ms
FROM requests WHERE referrer_host NOT IN ('', 'www.guild.example') GROUP BY 1
"""

HIGH_RATE_CLIENTS = f"""
WITH {EVENTS},
sent AS (SELECT coalesce(nullif(forwarded, ''), nullif(doc ->> '$.ip.remote', '')) AS client, ms FROM requests),
loads AS (
    SELECT *, count(*) OVER (PARTITION BY client ORDER BY ms RANGE BETWEEN 59999 PRECEDING AND CURRENT ROW) AS n
    FROM sent WHERE client IS NOT NULL)
SELECT client, max(n) AS peak, first(ms ORDER BY n DESC, ms) AS peak_ms, count(*) AS n_requests
FROM loads GROUP BY client HAVING peak >= 10
"""

_SCORE_STEP = """
scores_{step} AS MATERIALIZED (
    SELECT path, n_pages, 0.85 * coalesce(inflow, 0) + (0.15 + 0.85 * (
               SELECT coalesce(sum(score), 0) FROM scores_{before} ANTI JOIN moves ON origin = path)) / n_pages AS score
    FROM scores_0 LEFT JOIN (
        SELECT target AS path, sum(score * share) AS inflow FROM moves JOIN scores_{before} ON origin = path
        GROUP BY target) USING (path))"""

PAGE_RANKS = f"""
WITH {EVENTS},
moves AS MATERIALIZED (
    SELECT origin, path AS target, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share
    FROM (SELECT regexp_extract(referer[26:], '^[^?#]*') AS origin, path
          FROM requests WHERE starts_with(referer, 'https://www.guild.example/'))
    WHERE origin <> path AND NOT starts_with(path, '/static/') GROUP BY origin, path),
scores_0 AS MATERIALIZED (
    SELECT path, count(*) OVER () AS n_pages, 1 / n_pages AS score
    FROM (SELECT origin AS path FROM moves UNION SELECT target FROM moves)),
{",".join(_SCORE_STEP.format(step=step + 1, before=step) for step in range(20))}
SELECT path, score FROM scores_20
"""

SEARCH_DEMAND = rf"""
WITH {EVENTS}, {TERMS},
searches AS (
    SELECT string_split(regexp_replace(doc ->> '$.request.query', '^\?', ''), '&') AS items,
           [item[6:] FOR item IN items IF starts_with(item, 'type=')][1] AS type,
           [item[3:] FOR item IN items IF starts_with(item, 'q=')][1] AS encoded
    FROM requests WHERE path = '/search'),
unescaped AS (
    SELECT type, unhex(array_to_string([if(piece[1] = '%', piece[2:], hex(replace(piece, '+', ' ')))
               FOR piece IN regexp_extract_all(encoded, '%[0-9A-Fa-f]{{2}}|[^%]+')], '')) AS bytes
    FROM searches
    WHERE type IN ('skills', 'locations', 'companies') AND regexp_full_match(encoded, '([^%]|%[0-9A-Fa-f]{{2}})*')),
demand AS (
    SELECT type, {normalize_term_sql("term")} AS normalized, count(*) AS n_searches
    FROM (SELECT type, {decode_utf8_sql("bytes")} AS term FROM unescaped) GROUP BY ALL)
SELECT type, normalized, n_searches, coalesce(n_members, 0) AS n_members
FROM demand LEFT JOIN clusters USING (type, normalized) WHERE normalized <> ''
"""

CORRECTIONS = f"""
WITH {TERMS}, missed AS (FROM ({SEARCH_DEMAND}) WHERE n_members = 0 AND length(normalized) >= 5)
SELECT type, m.normalized, n_searches, preferred_term AS suggestion, n_rows AS suggestion_rows
FROM missed m JOIN clusters c USING (type)
WHERE CASE WHEN length(c.normalized) >= 5 AND abs(length(c.normalized) - length(m.normalized)) <= 1
           THEN levenshtein(m.normalized, c.normalized) = 1 END
QUALIFY row_number() OVER (PARTITION BY type, m.normalized ORDER BY n_rows DESC, preferred_term) = 1
"""

API_USAGE = f"""
SELECT coalesce(app, '') AS app, regexp_replace(coalesce(endpoint, ''), '[0-9]+', 'N', 'g') AS endpoint,
       count(*) AS n_calls, count(*) FILTER (status // 100 = 5) AS n_failed, count(*) FILTER (cached) AS n_cached,
       list_sort(list(latency_ms))[(50 * count(latency_ms) + 99) // 100] AS p50_ms,
       list_sort(list(latency_ms))[(95 * count(latency_ms) + 99) // 100] AS p95_ms
FROM ({FLAT_API_CALLS}) GROUP BY 1, 2
"""

VISITS = f"""
WITH {EVENTS},
paused AS (
    SELECT *, ms - lag(ms) OVER (PARTITION BY jsessionid ORDER BY ms, rowkey) AS pause
    FROM requests WHERE jsessionid IS NOT NULL),
numbered AS (
    SELECT *, sum(if(pause <= 1800000, 0, 1)) OVER (PARTITION BY jsessionid ORDER BY ms, rowkey)::INT AS visit_no
    FROM paused)
SELECT jsessionid, visit_no, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS n_requests,
       first(path ORDER BY ms, rowkey) AS entry_path, last(path ORDER BY ms, rowkey) AS exit_path
FROM numbered GROUP BY ALL
"""

CONTACT_FUNNEL = f"""
WITH {EVENTS},
sessions AS (
    SELECT min(ms) FILTER (path = '/search') AS searched, list(ms) FILTER (starts_with(path, '/profile/')) AS views,
           list(ms) FILTER (path = '/contact/request') AS contacts
    FROM requests WHERE jsessionid IS NOT NULL GROUP BY jsessionid HAVING searched IS NOT NULL),
with_views AS (SELECT *, list_min([ms FOR ms IN views IF ms > searched]) AS viewed FROM sessions),
steps AS (SELECT *, list_min([ms FOR ms IN contacts IF ms > viewed]) AS contacted FROM with_views)
SELECT DATE '1970-01-01' + (searched // 86400000)::INT AS search_date, count(*) AS n_searched,
       count(viewed) AS n_viewed, count(contacted) AS n_contacted, avg(contacted - searched) AS mean_contact_ms
FROM steps GROUP BY 1
"""

WEEKLY_RETENTION = f"""
WITH {EVENTS},
weeks AS (SELECT DISTINCT token, date_trunc('week', event_date)::DATE AS monday FROM requests WHERE token IS NOT NULL),
cohorts AS (
    SELECT token, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM weeks GROUP BY token)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_no, count(*) AS n_active, cohort_size,
       count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (token) GROUP BY 1, 2, 4
"""

STITCHED_VISITORS = f"""
WITH RECURSIVE {EVENTS},
seen AS MATERIALIZED (SELECT DISTINCT jsessionid, token FROM requests WHERE jsessionid IS NOT NULL),
reach AS (
    SELECT jsessionid AS origin, jsessionid FROM seen
    UNION SELECT origin, b.jsessionid FROM reach JOIN seen a USING (jsessionid) JOIN seen b ON a.token = b.token)
SELECT origin AS jsessionid, min(seen.jsessionid) AS visitor_id, count(DISTINCT seen.jsessionid) AS n_sessions,
       count(DISTINCT token) AS n_tokens
FROM reach JOIN seen USING (jsessionid) GROUP BY origin
"""

REDACTED_REQUESTS = rf"""
WITH {EVENTS}
SELECT rowkey, ms AS h_timestamp, path, status, sha256('export-1:' || jsessionid) AS session_hash,
       sha256('export-1:' || token) AS token_hash,
       CASE WHEN regexp_full_match(forwarded, '\d{{1,3}}(\.\d{{1,3}}){{3}}')
            THEN regexp_replace(forwarded, '\d+$', '0') END AS client_net
FROM requests
"""

ERROR_BURSTS = f"""
WITH {EVENTS},
paused AS (SELECT *, ms - lag(ms) OVER (PARTITION BY host ORDER BY ms, rowkey) AS pause FROM entries WHERE level <= 3),
numbered AS (SELECT *, sum(if(pause <= 120000, 0, 1)) OVER (PARTITION BY host ORDER BY ms, rowkey) AS run FROM paused)
SELECT host, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS n_entries, min(level) AS worst_severity,
       first(message ORDER BY ms, rowkey) AS first_message
FROM numbered GROUP BY host, run HAVING count(*) >= 5
"""

PATTERN_COUNTS = rf"""
WITH {EVENTS},
worded AS (SELECT *, string_split_regex(string_split_regex(message, '[\r\n]')[1], '[ \t]') AS words FROM entries),
masked AS (
    SELECT *, array_to_string([if(regexp_matches(word, '[0-9]'), '*', word) FOR word IN words IF word <> ''], ' ')
               AS pattern
    FROM worded)
SELECT pattern, count(*) AS n_entries, count(DISTINCT host) AS n_hosts, min(level) AS worst_severity,
       min(ms) AS first_ms, max(ms) AS last_ms
FROM masked WHERE pattern <> '' GROUP BY pattern
"""

FAILURES_WITH_CAUSES = f"""
WITH {EVENTS}
SELECT r.rowkey, r.host, r.ms AS h_timestamp, r.status::INT AS status, e.rowkey AS cause_rowkey, e.message,
       r.ms - e.ms AS lead_ms
FROM (FROM requests WHERE failed) r
LEFT JOIN (FROM entries WHERE level <= 3) e ON e.host = r.host AND e.ms BETWEEN r.ms - 60000 AND r.ms
QUALIFY row_number() OVER (PARTITION BY r.rowkey ORDER BY e.ms DESC, e.rowkey DESC) = 1
"""
