SELECT movie_id, year, rating_count, collect_count,
    try_cast(regexp_replace(year, '\D', '', 'g') AS INTEGER) AS parsed_year,
    try_cast(regexp_replace(rating_count, '\D', '', 'g') AS INTEGER) AS parsed_rating_count,
    try_cast(regexp_replace(collect_count, '\D', '', 'g') AS INTEGER) AS parsed_collect_count
FROM raw_movies
