-- uses: valid_movies
SELECT rating_level,
    count(*) AS movie_count,
    (100_000 * count(*) // sum(count(*)) OVER () + 5) // 10 / 100 AS percentage
FROM valid_movies
GROUP BY rating_level
ORDER BY max(rating_score) DESC
