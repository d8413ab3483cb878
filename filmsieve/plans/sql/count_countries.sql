-- uses: clean_movies
SELECT movie_id, countries, countries_count FROM clean_movies
