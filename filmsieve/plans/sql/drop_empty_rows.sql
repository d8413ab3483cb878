SELECT * FROM raw_movies
EXCEPT ALL
SELECT * FROM raw_movies WHERE COLUMNS(*) IS NULL
