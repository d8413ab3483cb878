-- uses: parse_movies
SELECT * REPLACE (
    coalesce(genres, 'Unknown') AS genres,
    coalesce(countries, 'Unknown') AS countries,
    coalesce(directors, 'Unknown') AS directors,
    coalesce(summary, '') AS summary
)
FROM parse_movies
