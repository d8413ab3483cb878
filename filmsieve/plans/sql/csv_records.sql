-- The records of all well-formed packed files as lists of values; each file's header is number 1.
WITH files AS (
    SELECT 'movie_files' AS source, * FROM movie_files
    UNION ALL
    SELECT 'archive_files', * FROM archive_files
), texts AS (
    SELECT source, file_name, regexp_extract_all(
        ltrim(content, chr(65279)) || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1
    ) AS records
    FROM files
), numbered AS (
    SELECT source, file_name, generate_subscripts(records, 1) AS number, unnest(records) AS record
    FROM texts
)
SELECT source, file_name, number, [
    nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1)
] AS fields
FROM numbered
WHERE number = 1 OR record <> ''
