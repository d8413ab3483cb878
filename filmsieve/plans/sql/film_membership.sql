-- uses: valid_movies, top_rated, split_directors
WITH flagged AS (
    SELECT *,
        movie_id IN (SELECT movie_id FROM valid_movies) AS is_valid,
        movie_id IN (SELECT movie_id FROM top_rated) AS is_top_rated
    FROM split_directors
)
SELECT movie_id, is_valid, is_top_rated,
    if(is_valid, directors_clean, NULL) AS directors_clean,
    if(is_valid, directors_array, NULL) AS directors_array
FROM flagged
