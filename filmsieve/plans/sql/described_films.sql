-- The cleaned films with their three sets, and with the score in whole units of 10^-12, from which
-- a mean can be rounded half up without floating-point error.
-- uses: clean_movies
SELECT *,
    list_distinct(genres_array) AS genre_set,
    list_distinct([
        trim(piece, ' ') FOR piece IN string_split(countries, ',')
        IF trim(piece, ' ') NOT IN ('', 'Unknown')
    ]) AS country_set,
    list_distinct([
        trim(piece, ' ') FOR piece IN regexp_split_to_array(directors, '[,/]')
        IF trim(piece, ' ') NOT IN ('', 'Unknown')
    ]) AS director_set,
    round(rating_score * 1e12)::HUGEINT AS score_units
FROM clean_movies
