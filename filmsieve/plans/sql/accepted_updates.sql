-- Every accepted update of the feed once, with its numbers parsed.
WITH parsed AS (
    SELECT DISTINCT * REPLACE (
        try_cast(regexp_replace(year, '\D', '', 'g') AS INTEGER) AS year,
        try_cast(regexp_replace(rating_score, '[^\d.]', '', 'g') AS DOUBLE) AS rating_score,
        try_cast(regexp_replace(rating_count, '\D', '', 'g') AS INTEGER) AS rating_count,
        try_cast(regexp_replace(collect_count, '\D', '', 'g') AS INTEGER) AS collect_count,
        crawled_at AT TIME ZONE 'UTC' AS crawled_at,
        received_at AT TIME ZONE 'UTC' AS received_at
    )
    FROM movie_updates
)
SELECT *
FROM parsed
WHERE movie_id IS NOT NULL AND crawled_at IS NOT NULL AND (
    delisted
    OR coalesce(rating_score, rating_count) IS NOT NULL
        AND (year BETWEEN 1900 AND 2026 AND rating_score <= 10) IS NOT FALSE
)
