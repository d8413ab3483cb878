-- uses: rated_films
SELECT director, movie_id, year, rating_score,
    row_number() OVER career AS film_no,
    lag(rating_score) OVER career AS previous_score,
    year - lag(year) OVER career AS years_since,
    avg(rating_score) OVER career AS running_mean
FROM rated_films, unnest(director_set) AS credits (director)
WINDOW career AS (PARTITION BY director ORDER BY year, movie_id)
