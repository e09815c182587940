"""Common table expressions shared by the plans' DuckDB reference queries.

The queries favour simplicity and share no code with the library, so the two implementations validate each other.
"""

# Regexes over hex digits for one valid UTF-8 sequence, and for the longest valid prefix of a malformed one.
_CONTINUATION_BYTE = "[89AB]."
_THREE_BYTE_PREFIX = "(?:E0[AB].|E[1-9A-CEF][89AB].|ED[89].)"
_FOUR_BYTE_PREFIX = "(?:F0[9AB].|F[1-3][89AB].|F48.)"
_VALID_UTF8_SEQUENCE = f"[0-7].|(?:C[2-9A-F]|D.){_CONTINUATION_BYTE}|{_THREE_BYTE_PREFIX}{_CONTINUATION_BYTE}|{_FOUR_BYTE_PREFIX}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
_INVALID_UTF8_SEQUENCE = (
    f"{_FOUR_BYTE_PREFIX}(?:{_CONTINUATION_BYTE})?|{_THREE_BYTE_PREFIX}|.."
)


def normalize_term_sql(term: str) -> str:
    """Return SQL that normalizes a term to a case- and accent-insensitive key."""
    ascii_only = rf"regexp_replace(strip_accents({term}), '[^\x00-\x7F]', '', 'g')"
    return (
        rf"regexp_replace(lower({ascii_only}), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    )


def decode_utf8_sql(blob: str) -> str:
    """Return SQL that decodes bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return f"""coalesce(try(decode({blob})), decode(unhex(array_to_string(list_transform(
        regexp_extract_all(hex({blob}), '{_VALID_UTF8_SEQUENCE}|{_INVALID_UTF8_SEQUENCE}'),
        lambda piece: if(regexp_full_match(piece, '{_VALID_UTF8_SEQUENCE}'), piece, 'EFBFBD')), ''))))"""


def archive_line_sql(field_values: str) -> str:
    """Return SQL that formats an event's TSV archive line from the given list of field values."""
    return rf"""array_to_string(list_transform([h_id, ms::VARCHAR] || {field_values},
        lambda field: regexp_replace(coalesce(field, ''), '[\t\r\n]', ' ', 'g')), chr(9))"""


def scan_filter_sql(*prefixes: str) -> str:
    """Return a SQL predicate matching row keys with any of the prefixes in the three weeks from 2025-12-22."""
    salted_prefixes = [f"{salt}-{prefix}-" for salt in range(10) for prefix in prefixes]
    return f"""len(list_filter({salted_prefixes},
        lambda head: rowkey >= head || '1766361600000' AND rowkey < head || '1768176000000')) > 0"""


TERMS = f"""
terms AS (
    SELECT *, {normalize_term_sql("term")} AS normalized
    FROM (SELECT id, term, 'skills' AS type FROM skills
          UNION ALL SELECT id, term, 'locations' FROM locations
          UNION ALL SELECT id, term, 'companies' FROM companies)),
spellings AS (
    SELECT type, normalized, term, count(*) AS n, count(DISTINCT id) AS n_members,
           row_number() OVER (PARTITION BY type, normalized ORDER BY count(*) DESC, term)::INT AS place,
           (sum(count(*)) OVER (PARTITION BY type, normalized))::BIGINT AS cluster_rows
    FROM terms GROUP BY type, normalized, term),
holdings AS (SELECT DISTINCT type, normalized, id FROM terms WHERE normalized <> ''),
clusters AS (
    SELECT type, normalized, term AS preferred_term, cluster_rows AS n_rows, count(*) AS n_members
    FROM holdings JOIN spellings USING (type, normalized) WHERE place = 1 GROUP BY ALL)"""

EDITS = f"""
edits AS (
    SELECT DISTINCT edit_id, edited_at, term_type AS type, id, term, op, {normalize_term_sql("term")} AS normalized
    FROM term_edits
    WHERE op IN ('add', 'remove') AND term_type IN ('skills', 'locations', 'companies')
      AND id IS NOT NULL AND term IS NOT NULL),
additions AS (FROM edits WHERE op = 'add'),
decisions AS (
    FROM edits QUALIFY row_number() OVER (PARTITION BY type, id, term ORDER BY edited_at DESC, edit_id DESC) = 1)"""

ARCHIVED_VALUES = """if(h_type = 'syslog',
    json_extract_string(doc, ['$.facility', '$.severity', '$.message']),
    json_extract_string(doc, [
        '$.id', '$.request.path', '$.request.query', '$.request.protocol', '$.request.headers.Referer',
        '$.request.headers.User-Agent', '$.request.headers.X-Forwarded-For', '$.request.headers.Cookie.JSESSIONID',
        '$.request.headers.Cookie.rememberMe', '$.response.status', '$.response.duration', '$.response.size',
        '$.response.Content-Type']))"""

# DuckDB's JSON parser accepts NaN and trailing commas, so a regex rejects them. For duplicate keys it
# returns the first value, but a round trip through VARIANT keeps only the last.
_EVENT_CTES = rf"""
texts AS (
    SELECT *, string_split(rowkey, '-') AS k, string_split(qualifier, '-') AS q, {decode_utf8_sql("payload")} AS text,
           cell_ts = max(cell_ts) OVER (PARTITION BY rowkey, family, qualifier) AS is_current
    FROM stored),
versions AS (
    SELECT *, k[1] AS salt, k[2] AS pool, k[3] AS source, k[5] AS host, k[-1] AS h_id, q[2] AS h_type,
           len(k) = 6 AND NOT list_contains(k, '') AS key_ok,
           len(q) = 4 AND NOT list_contains(q, '') AS qualifier_ok,
           qualifier IN ('p-http_access-json-1', 'p-syslog-json-1') AS routed,
           CASE WHEN regexp_full_match(k[4], '[0-9]{{1,13}}') THEN k[4]::BIGINT END AS ms,
           DATE '1970-01-01' + (ms // 86400000)::INT AS event_date, event_date::VARCHAR AS h_yearmonthday,
           octet_length(payload) AS n_bytes,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{{')
                 AND NOT regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}}]|nan|inf')
                THEN try_cast(text AS JSON)::VARIANT::JSON END AS doc
    FROM texts),
log_cells AS (FROM versions WHERE family = 'system' AND is_current),
readable AS (FROM versions WHERE family = 'system' AND key_ok AND ms IS NOT NULL AND doc IS NOT NULL),
log_events AS (SELECT *, {archive_line_sql(ARCHIVED_VALUES)} AS line FROM readable WHERE is_current AND routed),
request_versions AS (
    SELECT *, doc ->> '$.request.path' AS path, doc ->> '$.response.status' AS status,
           doc ->> '$.request.headers.Referer' AS referer,
           trim(split_part(doc ->> '$.request.headers.X-Forwarded-For', ',', 1), ' ') AS forwarded,
           nullif(doc ->> '$.request.headers.Cookie.JSESSIONID', '') AS jsessionid,
           nullif(doc ->> '$.request.headers.Cookie.rememberMe', '') AS token,
           try_cast(regexp_extract(doc ->> '$.response.duration', '^[0-9]{{1,9}}$') AS BIGINT) AS duration,
           try_cast(regexp_extract(doc ->> '$.response.size', '^[0-9]{{1,9}}$') AS BIGINT) AS size,
           coalesce(regexp_full_match(status, '5[0-9][0-9]'), false) AS failed
    FROM readable WHERE qualifier = 'p-http_access-json-1'),
requests AS (FROM request_versions WHERE is_current),
entry_versions AS (
    SELECT *, doc ->> '$.message' AS message, try_cast(regexp_extract(doc ->> '$.severity', '^[0-7]$') AS INT) AS level
    FROM readable WHERE qualifier = 'p-syslog-json-1'),
entries AS (FROM entry_versions WHERE is_current)"""

EVENTS = f"stored AS (SELECT DISTINCT * FROM event_cells), {_EVENT_CTES}"

WIDE_EVENTS = f"""
stored AS (
    SELECT *, 'system' AS family, 0 AS cell_ts
    FROM (SELECT rowkey, 'p-api_access-json-1' AS qualifier, p_api_access_json_1 AS payload FROM event_rows
          UNION ALL SELECT rowkey, 'p-http_access-json-1', p_http_access_json_1 FROM event_rows
          UNION ALL SELECT rowkey, 'p-syslog-json-1', p_syslog_json_1 FROM event_rows)
    WHERE octet_length(payload) > 0), {_EVENT_CTES}"""
