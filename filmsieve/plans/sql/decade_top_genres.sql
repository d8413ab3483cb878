-- uses: valid_movies
SELECT decade, genre, count(*) AS movie_count
FROM valid_movies, unnest(genres_array) AS entries (genre)
WHERE decade > 0
GROUP BY decade, genre
QUALIFY row_number() OVER (PARTITION BY decade ORDER BY movie_count DESC, genre) <= 3
ORDER BY decade, movie_count DESC, genre
