-- uses: rated_films
SELECT year,
    count(*) AS total_movies,
    (sum(score_units) // count(*) + 5_000_000_000) // 10_000_000_000 / 100 AS avg_rating,
    sum(rating_count)::BIGINT AS total_ratings
FROM rated_films
WHERE year BETWEEN 2000 AND 2020
GROUP BY ALL
ORDER BY ALL
