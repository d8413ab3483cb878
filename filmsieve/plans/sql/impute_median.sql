-- uses: parse_movies, median_year
SELECT movie_id, title, parsed.year AS parsed_year,
    coalesce(parsed.year, (FROM median_year)) AS year,
    parsed.year IS NULL AND (FROM median_year) IS NOT NULL AS imputed
FROM parse_movies AS parsed
