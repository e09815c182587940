"""DuckDB equivalents of the predefined queries that can be expressed in SQL."""

RULE_LEDGER = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n FROM split
), windows AS (
    SELECT row_id, place,
           string_agg(word, ' ') OVER (
               PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed QUALIFY place + 5 <= n
), repeated AS (
    SELECT row_id, count(DISTINCT place + step) AS n
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, five) > 1), range(5) AS steps(step)
    GROUP BY row_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(whole, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           (n_words < 10)::BIGINT
               + 2 * (100 * n_repeat_words > 20 * n_words)::INT
               + 4 * (n_symbols > 5 AND 100 * n_symbols > 15 * n_words)::INT
               + 8 * (n_dup_lines > 2 AND 100 * n_dup_lines > 30 * len(lines))::INT
               + 16 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::INT
               + 32 * (100 * length(regexp_replace(whole, '[^A-Z]', '', 'g')) > 40 * word_chars)::INT
               + 64 * (100 * length(regexp_replace(whole, '[^0-9]', '', 'g')) > 50 * word_chars)::INT AS failures
    FROM split LEFT JOIN repeated USING (row_id)
)
SELECT * EXCLUDE (failures), failures & 3 > 0 AS base_failed, failures = 0 AS kept, failures FROM measured
"""
