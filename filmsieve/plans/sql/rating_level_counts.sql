-- uses: clean_movies
SELECT rating_level, count(*) AS movie_count FROM clean_movies GROUP BY ALL ORDER BY ALL
