SELECT * FROM raw_movies WHERE movie_id IS NOT NULL
