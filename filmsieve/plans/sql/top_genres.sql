-- uses: clean_movies
SELECT genre, count(*) AS movie_count
FROM clean_movies, unnest(genres_array) AS entries (genre)
GROUP BY ALL
ORDER BY movie_count DESC, genre
LIMIT 10
