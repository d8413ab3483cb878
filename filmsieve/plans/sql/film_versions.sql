-- Each film's row from the catalogue and from every accepted update, filled alike.
-- uses: judged_records, accepted_updates, median_year
SELECT * EXCLUDE (reason), false AS delisted FROM judged_records WHERE reason IS NULL
UNION ALL BY NAME
SELECT * REPLACE (
    coalesce(year, (FROM median_year)) AS year,
    coalesce(genres, 'Unknown') AS genres,
    coalesce(countries, 'Unknown') AS countries,
    coalesce(directors, 'Unknown') AS directors,
    coalesce(summary, '') AS summary
)
FROM accepted_updates
