-- uses: rated_films
SELECT genre,
    count(*) AS movie_count,
    (sum(score_units) // count(*) + 5_000_000_000) // 10_000_000_000 / 100 AS avg_rating,
    (quantile_disc(score_units, 0.5) + 5_000_000_000) // 10_000_000_000 / 100 AS median_rating
FROM rated_films, unnest(genres_array) AS entries (genre)
GROUP BY ALL
ORDER BY movie_count DESC, genre
