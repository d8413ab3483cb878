-- uses: clean_movies
WITH lists AS (
    SELECT movie_id, 'genre' AS list_name, genres_array AS entries FROM clean_movies
    UNION ALL
    SELECT movie_id, 'country', string_split(nullif(countries, 'Unknown'), ',') FROM clean_movies
    UNION ALL
    SELECT movie_id, 'director', regexp_split_to_array(directors, '[,/]') FROM clean_movies
)
SELECT movie_id, list_name,
    generate_subscripts(entries, 1)::INTEGER AS entry_no,
    trim(unnest(entries), ' ') AS entry
FROM lists
