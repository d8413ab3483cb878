-- uses: valid_movies
SELECT movie_id, title, year, rating_score, rating_count, genres, countries, decade, genres_array
FROM (
    SELECT *, row_number() OVER (ORDER BY rating_score DESC, rating_count DESC, movie_id) AS place
    FROM valid_movies
)
WHERE place <= 100 AND rating_score >= 8.5
ORDER BY place
