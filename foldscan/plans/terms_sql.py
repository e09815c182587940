"""DuckDB reference queries for the plans over the term files and the edit feed."""

from foldscan.plans.shared_sql import EDITS, TERMS, normalize_term_sql

SEARCH_DOCUMENTS = f"WITH {TERMS} SELECT place = 1 AS preferred, term AS origin, type, normalized FROM spellings"

KEYED_TERMS = f"WITH {TERMS} SELECT id, term, type, normalized FROM terms"

SPELLING_SHARES = f"""
WITH {TERMS}
SELECT type, normalized, term, n, n_members, cluster_rows, n / cluster_rows AS share FROM spellings
"""

FIRST_REACHED_DOCUMENTS = f"""
WITH {EDITS},
replayed AS (SELECT *, row_number() OVER (PARTITION BY type, term ORDER BY edited_at, edit_id) AS n FROM additions),
judged AS (
    SELECT *, first_value(term) OVER (PARTITION BY type, normalized ORDER BY n DESC, edited_at, edit_id) AS winner
    FROM replayed)
SELECT term = winner AS preferred, term AS origin, type, normalized, max(n) AS n FROM judged GROUP BY ALL
"""

COVERING_SPELLINGS = f"""
WITH {TERMS}
SELECT type, normalized, term, place, n,
       (sum(n) OVER (PARTITION BY type, normalized ORDER BY place))::BIGINT AS cumulative_n, cluster_rows
FROM spellings WHERE n < cluster_rows QUALIFY (cumulative_n - n) * 10 < cluster_rows * 9
"""

_EDITED_TERMS = f"""{TERMS}, {EDITS},
edited AS (
    SELECT type, id, term, normalized, edited_at FROM decisions WHERE op = 'add'
    UNION ALL SELECT type, id, term, normalized, NULL FROM terms ANTI JOIN decisions USING (type, id, term))"""

MERGED_TERMS = f"WITH {_EDITED_TERMS} SELECT type, id, term, count(*) AS n_rows, edited_at FROM edited GROUP BY ALL"

CHANGED_DOCUMENTS = f"""
WITH {_EDITED_TERMS},
earlier AS (SELECT type, term, normalized, place = 1 AS was_preferred FROM spellings),
later AS (
    SELECT type, term, normalized,
           row_number() OVER (PARTITION BY type, normalized ORDER BY count(*) DESC, term) = 1 AS preferred
    FROM edited GROUP BY type, term, normalized)
SELECT type, term AS origin, normalized,
       CASE WHEN was_preferred IS NULL THEN 'insert' WHEN preferred IS NULL THEN 'delete' ELSE 'update' END AS action,
       was_preferred, preferred
FROM earlier FULL JOIN later USING (type, term, normalized) WHERE was_preferred IS DISTINCT FROM preferred
"""

PREFERENCE_HISTORY = f"""
WITH {EDITS},
dates AS (SELECT DISTINCT type, normalized, edited_at::DATE AS valid_from FROM additions WHERE normalized <> ''),
leaders AS (
    SELECT type, normalized, valid_from, term FROM dates JOIN additions USING (type, normalized)
    WHERE edited_at::DATE <= valid_from GROUP BY type, normalized, valid_from, term
    QUALIFY row_number() OVER (PARTITION BY type, normalized, valid_from ORDER BY count(*) DESC, term) = 1),
changes AS (
    FROM leaders QUALIFY term IS DISTINCT FROM lag(term) OVER (PARTITION BY type, normalized ORDER BY valid_from))
SELECT type, normalized, valid_from,
       lead(valid_from) OVER (PARTITION BY type, normalized ORDER BY valid_from) AS valid_to, term AS preferred_term
FROM changes
"""

TERM_FILE_PROFILE = rf"""
WITH {TERMS}
SELECT type, count(id) AS n_rows, count(id) - count(DISTINCT (id, term)) FILTER (id IS NOT NULL) AS n_repeated,
       count(DISTINCT id) AS n_members, count(DISTINCT term) AS n_spellings,
       count(*) FILTER (NOT regexp_matches(term, '[^\x00-\x20]')) AS n_blank,
       count(*) FILTER (regexp_matches(term, '[^\x00-\x20]')
                        AND regexp_matches(term, '^[\x00-\x20]|[\x00-\x20]$')) AS n_padded,
       count(*) FILTER (regexp_matches(term, '[^\x00-\x7F]')) AS n_non_ascii,
       count(*) FILTER (normalized = '') AS n_empty_key, coalesce(max(length(term)), 0)::INT AS max_length
FROM (SELECT unnest(['skills', 'locations', 'companies']) AS type) LEFT JOIN terms USING (type) GROUP BY type
"""

AMBIGUOUS_KEYS = f"""
WITH {TERMS}
SELECT normalized, max(if(type = 'skills', n_members, 0)) AS n_skills,
       max(if(type = 'locations', n_members, 0)) AS n_locations,
       max(if(type = 'companies', n_members, 0)) AS n_companies,
       first(type ORDER BY n_members DESC, type) AS main_type, max(n_members) / sum(n_members) AS main_share
FROM clusters GROUP BY normalized HAVING count(*) > 1
"""

REACH_GAIN = f"""
WITH {TERMS}
SELECT type, count(*) AS n_entries, count(*) FILTER (c.n_members > s.n_members) AS n_improved,
       count(*) FILTER (c.n_members > s.n_members AND s.n_members = 1) AS n_rescued,
       avg(s.n_members) AS mean_exact_reach, avg(c.n_members) AS mean_cluster_reach,
       mean_cluster_reach / mean_exact_reach AS gain
FROM (SELECT DISTINCT * FROM terms) JOIN spellings s USING (type, normalized, term)
JOIN clusters c USING (type, normalized) GROUP BY type
"""

CANONICAL_TERMS = f"""
WITH {TERMS}
SELECT type, id, normalized, preferred_term AS canonical, count(*) AS n_rows,
       NOT bool_or(term = preferred_term) AS rewritten
FROM terms JOIN clusters USING (type, normalized) GROUP BY ALL
"""

PASTED_TERMS = rf"""
WITH {TERMS},
lists AS (
    SELECT *, [part FOR part IN string_split_regex(term, '[,;|\r\n]') IF regexp_matches(part, '[^\x00-\x20]')] AS parts
    FROM terms),
named AS (
    SELECT DISTINCT type, id, {normalize_term_sql("part")} AS normalized
    FROM (SELECT type, id, unnest(parts) AS part FROM lists WHERE len(parts) >= 3))
SELECT type, id, normalized, preferred_term AS canonical
FROM named JOIN clusters USING (type, normalized) ANTI JOIN holdings USING (type, normalized, id)
"""

MEMBER_DOCUMENTS = f"""
WITH {TERMS}
SELECT id, coalesce(list(preferred_term ORDER BY normalized) FILTER (type = 'skills'), []) AS skills,
       coalesce(list(preferred_term ORDER BY normalized) FILTER (type = 'locations'), []) AS locations,
       coalesce(list(preferred_term ORDER BY normalized) FILTER (type = 'companies'), []) AS companies
FROM (SELECT DISTINCT id FROM terms) LEFT JOIN (FROM holdings JOIN clusters USING (type, normalized)) USING (id)
GROUP BY id
"""

SYNONYMS = f"""
WITH {TERMS}
SELECT type, normalized, preferred_term, list(term ORDER BY place) AS synonyms, n_rows
FROM spellings JOIN clusters USING (type, normalized) WHERE place > 1 GROUP BY ALL
"""

COMPLETIONS = f"""
WITH {TERMS},
prefixed AS (
    SELECT *, left(normalized, unnest(generate_series(1, least(length(normalized), 4)))) AS prefix FROM clusters)
SELECT type, prefix, row_number() OVER (PARTITION BY type, prefix ORDER BY n_members DESC, normalized)::INT AS place,
       normalized, preferred_term AS suggestion, n_members
FROM prefixed QUALIFY place <= 5
"""

SKILL_FACETS = f"""
WITH {TERMS},
counted AS (
    SELECT l.normalized AS location_key, s.normalized AS skill_key, count(*) AS n, any_value(c.n_members) AS population
    FROM holdings l JOIN clusters c USING (type, normalized) JOIN holdings s ON s.id = l.id
    WHERE l.type = 'locations' AND s.type = 'skills' GROUP BY ALL)
SELECT location_key, row_number() OVER (PARTITION BY location_key ORDER BY n DESC, skill_key)::INT AS place,
       skill_key, n AS n_members, n / population AS share
FROM counted QUALIFY place <= 5
"""

RELATED_SKILLS = f"""
WITH {TERMS},
held AS (SELECT id, normalized, count(*) OVER (PARTITION BY normalized) AS n FROM holdings WHERE type = 'skills'),
pairs AS (
    SELECT a.normalized AS skill_key, b.normalized AS related_key, count(*) AS n_shared,
           count(*) / (max(a.n + b.n) - count(*)) AS jaccard
    FROM held a JOIN held b ON a.id = b.id AND a.normalized <> b.normalized GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT skill_key, row_number() OVER (PARTITION BY skill_key ORDER BY jaccard DESC, related_key)::INT AS place,
       related_key, n_shared, jaccard
FROM pairs QUALIFY place <= 10
"""

# Blocking keys: a single edit to a key of five or more characters leaves its first two or last two unchanged.
_TYPOS = f"""{TERMS},
ends AS (
    SELECT *, unnest(['<' || left(normalized, 2), right(normalized, 2) || '>']) AS kept
    FROM clusters WHERE length(normalized) >= 5),
typos AS (
    SELECT DISTINCT type, a.normalized AS key_a, b.normalized AS key_b, a.n_rows AS n_a, b.n_rows AS n_b
    FROM ends a JOIN ends b USING (type, kept)
    WHERE CASE WHEN a.normalized < b.normalized AND abs(length(a.normalized) - length(b.normalized)) <= 1
               THEN levenshtein(a.normalized, b.normalized) = 1 END)"""

TYPO_PAIRS = f"WITH {_TYPOS} FROM typos"

TYPO_GROUPS = f"""
WITH RECURSIVE {_TYPOS},
links AS MATERIALIZED (SELECT type, key_a, key_b FROM typos UNION ALL SELECT type, key_b, key_a FROM typos),
reach AS (
    SELECT type, normalized AS origin, normalized FROM clusters
    UNION SELECT r.type, r.origin, l.key_b FROM reach r JOIN links l ON l.type = r.type AND l.key_a = r.normalized)
SELECT type, origin AS normalized, first(reach.normalized ORDER BY n_rows DESC, reach.normalized) AS head,
       count(*) AS group_keys, sum(n_rows)::BIGINT AS group_rows
FROM reach JOIN clusters USING (type, normalized) GROUP BY type, origin
"""

SIMILAR_NAMES = f"""
WITH {TERMS},
grams AS (
    SELECT DISTINCT normalized, substring(normalized, unnest(generate_series(1, length(normalized) - 2)), 3) AS gram
    FROM clusters WHERE type = 'companies'),
sized AS (SELECT *, count(*) OVER (PARTITION BY normalized) AS n FROM grams)
SELECT a.normalized AS key_a, b.normalized AS key_b, count(*) / (max(a.n + b.n) - count(*)) AS similarity
FROM sized a JOIN sized b ON a.gram = b.gram AND a.normalized < b.normalized GROUP BY 1, 2 HAVING similarity >= 0.75
"""
