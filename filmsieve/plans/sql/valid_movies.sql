-- uses: clean_movies
SELECT * FROM clean_movies WHERE rating_score > 0 AND rating_count >= 100
