-- uses: clean_movies
SELECT movie_id, genres, genres_array FROM clean_movies
