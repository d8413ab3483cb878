-- uses: valid_movies
SELECT movie_id, year, title, rating_score, rating_count,
    quantile_disc(rating_count, 0.5) OVER (PARTITION BY year) AS median_rating_count
FROM valid_movies
WHERE year BETWEEN 2014 AND 2023
