-- uses: rated_films, film_year_standing
WITH recent AS (
    FROM rated_films JOIN film_year_standing USING (movie_id, year) WHERE year BETWEEN 2014 AND 2023
)
SELECT category,
    count(movie_id) AS movie_count,
    (sum(score_units) // count(*) + 5_000_000_000) // 10_000_000_000 / 100 AS avg_rating,
    ((10 * sum(rating_count) // count(*) + 5) // 10)::DOUBLE AS avg_rating_count
FROM (VALUES ('overlooked', '叫好不叫座'), ('overhyped', '叫座不叫好')) AS labels (standing, category)
LEFT JOIN recent USING (standing)
GROUP BY category
