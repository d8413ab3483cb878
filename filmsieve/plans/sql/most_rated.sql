-- uses: valid_movies
SELECT rating_score, rating_count FROM valid_movies ORDER BY rating_count DESC, movie_id LIMIT 50
