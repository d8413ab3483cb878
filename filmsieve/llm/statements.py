"""DuckDB reference queries for substring and line deduplication, matching on text, not hashes."""

SUBSTRING_REMOVALS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS total
    FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM words
    QUALIFY place + 49 <= total
), later AS (
    SELECT doc_id, place, true AS repeats FROM windows
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), judged AS (
    SELECT doc_id, place, word, count(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS removed
    FROM words LEFT JOIN later USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

LINE_REMOVALS_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)
), windows AS (
    SELECT doc_id, place,
           line || chr(10) || lead(line) OVER down || chr(10) || lead(line, 2) OVER down AS passage
    FROM lines
    WINDOW down AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    SELECT doc_id, place, true AS repeats FROM windows
    WHERE regexp_matches(passage, '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), judged AS (
    SELECT doc_id, place, line, count(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) > 0 AS removed
    FROM lines LEFT JOIN later USING (doc_id, place)
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (removed) AS n_removed,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '')
       END AS text
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
