-- uses: top_rated
SELECT genre, count(*) AS movie_count
FROM top_rated, unnest(genres_array) AS entries (genre)
GROUP BY ALL
ORDER BY movie_count DESC, genre
LIMIT 10
