-- uses: clean_movies
SELECT movie_id, directors,
    replace(directors, ',', '/') AS directors_clean,
    string_split(directors_clean, '/') AS directors_array
FROM clean_movies
