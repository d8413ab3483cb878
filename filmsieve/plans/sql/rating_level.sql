-- uses: clean_movies
SELECT movie_id, rating_score, rating_level FROM clean_movies
