-- uses: rated_films, production_class
SELECT film_type,
    count(*) AS movie_count,
    (sum(score_units) // count(*) + 5_000_000_000) // 10_000_000_000 / 100 AS avg_rating
FROM rated_films JOIN production_class USING (movie_id, countries)
WHERE countries <> 'Unknown' AND film_type <> '其他'
GROUP BY ALL
