WITH converted AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(year, '^[\x00- ]*([+-]?\d+)(\.\d*)?[\x00- ]*$', 1) AS INTEGER)
            AS year,
        try_cast(regexp_extract(
            rating_score, '^[\x00- ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\x00- ]*$', 1
        ) AS DOUBLE) AS rating_score,
        try_cast(regexp_extract(
            rating_count, '^[\x00- ]*([+-]?\d+)(\.\d*)?[\x00- ]*$', 1
        ) AS INTEGER) AS rating_count
    )
    FROM raw_movies
)
SELECT * REPLACE (CASE WHEN isfinite(rating_score) THEN rating_score END AS rating_score)
FROM converted
