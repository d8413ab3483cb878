-- uses: judged_records
SELECT count(*) AS rows_read,
    count(movie_id) AS rows_keyed,
    rows_keyed - count(*) FILTER (reason = 'no_rating') AS rows_rated,
    count(*) FILTER (reason IS NULL OR reason = 'duplicate') AS rows_in_range,
    count(*) FILTER (reason IS NULL) AS rows_clean,
    count(*) FILTER (reason IN ('year_range', 'score_range')) AS outliers_removed,
    count(*) FILTER (reason = 'duplicate') AS duplicates_removed,
    rows_keyed - rows_clean AS total_removed
FROM judged_records
