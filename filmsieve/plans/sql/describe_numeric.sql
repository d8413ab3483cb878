-- uses: clean_movies
WITH numbers AS (
    SELECT year::DOUBLE AS y, rating_score AS s, rating_count::DOUBLE AS v FROM clean_movies
)
SELECT unnest(['count', 'mean', 'stddev', 'min', 'max']) AS summary,
    unnest([count(y), avg(y), stddev_samp(y), min(y), max(y)]) AS year,
    unnest([count(s), avg(s), stddev_samp(s), min(s), max(s)]) AS rating_score,
    unnest([count(v), avg(v), stddev_samp(v), min(v), max(v)]) AS rating_count
FROM numbers
