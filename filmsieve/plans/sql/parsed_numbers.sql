-- Every raw record with its numbers read by stripping.
SELECT * REPLACE (
    try_cast(regexp_replace(year, '\D', '', 'g') AS INTEGER) AS year,
    try_cast(regexp_replace(rating_score, '[^\d.]', '', 'g') AS DOUBLE) AS rating_score,
    try_cast(regexp_replace(rating_count, '\D', '', 'g') AS INTEGER) AS rating_count,
    try_cast(regexp_replace(collect_count, '\D', '', 'g') AS INTEGER) AS collect_count
), list_count(list_value(*COLUMNS(*))) AS values_present
FROM raw_movies
