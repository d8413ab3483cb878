-- uses: clean_movies
SELECT movie_id, year, decade FROM clean_movies
