-- uses: parse_movies
WITH nulls AS (SELECT count(*) - count(COLUMNS(*)) FROM parse_movies)
SELECT *, null_count / (SELECT count(*) FROM parse_movies) AS null_ratio
FROM (UNPIVOT nulls ON COLUMNS(*) INTO NAME column_name VALUE null_count)
WHERE null_count > 0
