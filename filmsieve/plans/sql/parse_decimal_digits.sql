SELECT movie_id, rating_score,
    try_cast(regexp_replace(rating_score, '[^\d.]', '', 'g') AS DOUBLE) AS parsed_rating_score
FROM raw_movies
