-- uses: clean_movies, valid_movies
WITH counts AS (
    SELECT (SELECT count(*) FROM valid_movies) AS valid_count, count(rating_score) AS scored_count
    FROM clean_movies
)
SELECT *,
    (10_000 * (scored_count - valid_count) // nullif(scored_count, 0) + 5) // 10 / 10 AS filtered_pct
FROM counts
