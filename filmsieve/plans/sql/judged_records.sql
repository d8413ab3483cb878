-- Every raw record, filled, with the reason for which cleaning discards it, if any.
-- uses: parsed_numbers, median_year
WITH filled AS (
    SELECT * REPLACE (
        coalesce(year, (FROM median_year)) AS year,
        coalesce(genres, 'Unknown') AS genres,
        coalesce(countries, 'Unknown') AS countries,
        coalesce(directors, 'Unknown') AS directors,
        coalesce(summary, '') AS summary
    )
    FROM parsed_numbers
), checked AS (
    SELECT * EXCLUDE (values_present), CASE
        WHEN values_present = 0 THEN 'empty'
        WHEN movie_id IS NULL THEN 'no_id'
        WHEN rating_score IS NULL AND rating_count IS NULL THEN 'no_rating'
        WHEN year NOT BETWEEN 1900 AND 2026 THEN 'year_range'
        WHEN rating_score > 10 THEN 'score_range'
    END AS fault
    FROM filled
)
SELECT * EXCLUDE (fault), coalesce(fault, CASE WHEN row_number() OVER (
    PARTITION BY movie_id, fault
    ORDER BY rating_count DESC, title, year, rating_score, collect_count,
             genres, countries, directors, summary
) > 1 THEN 'duplicate' END) AS reason
FROM checked
