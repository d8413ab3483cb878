-- uses: clean_movies
SELECT movie_id, genres, genres_count FROM clean_movies
