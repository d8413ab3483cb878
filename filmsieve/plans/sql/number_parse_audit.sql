-- uses: require_key
WITH texts AS (
    SELECT unnest(['year', 'rating_score', 'rating_count', 'collect_count']) AS column_name,
        unnest([year, rating_score, rating_count, collect_count]) AS text
    FROM require_key
), readings AS (
    SELECT *,
        try_cast(regexp_replace(text, '\D', '', 'g') AS INTEGER) AS stripped,
        try_cast(regexp_extract(text, '^[\x00- ]*([+-]?\d+)(\.\d*)?[\x00- ]*$', 1) AS INTEGER)
            AS plain
    FROM texts
    WHERE column_name <> 'rating_score'
    UNION ALL
    SELECT *,
        try_cast(regexp_replace(text, '[^\d.]', '', 'g') AS DOUBLE),
        try_cast(regexp_extract(
            text, '^[\x00- ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\x00- ]*$', 1
        ) AS DOUBLE)
    FROM texts
    WHERE column_name = 'rating_score'
)
SELECT column_name,
    CASE
        WHEN text IS NULL THEN 'missing'
        WHEN isfinite(plain) IS NOT TRUE THEN if(stripped IS NULL, 'unreadable', 'stripped_only')
        WHEN stripped IS NULL THEN 'plain_only'
        ELSE if(stripped = plain, 'same', 'different')
    END AS outcome,
    count(*) AS row_count,
    min(text) AS example
FROM readings
GROUP BY ALL
