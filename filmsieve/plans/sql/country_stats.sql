-- uses: rated_films, explode_lists
SELECT entry AS country,
    count(*) AS movie_count,
    (sum(score_units) // count(*) + 5_000_000_000) // 10_000_000_000 / 100 AS avg_rating
FROM rated_films JOIN explode_lists USING (movie_id)
WHERE list_name = 'country'
GROUP BY entry
HAVING movie_count >= 10
ORDER BY movie_count DESC, entry
