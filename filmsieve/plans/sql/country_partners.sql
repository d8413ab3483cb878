-- uses: rated_films
WITH origins AS (
    SELECT movie_id, score_units, country, count(*) OVER (PARTITION BY country) AS films
    FROM rated_films, unnest(country_set) AS entries (country)
)
SELECT a.country AS country_a, b.country AS country_b,
    count(*) AS pair_count,
    (sum(score_units) // count(*) + 5_000_000_000) // 10_000_000_000 / 100 AS avg_rating,
    count(*) * (SELECT count(DISTINCT movie_id) FROM origins) / (a.films * b.films) AS lift
FROM origins AS a JOIN origins AS b USING (movie_id, score_units)
WHERE a.country < b.country
GROUP BY a.country, b.country, a.films, b.films
