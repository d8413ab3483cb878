-- uses: described_films
WITH listings AS (
    SELECT *, translate(
        regexp_replace(title, '[\pZ\t-\r\x{85}[:punct:]]', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS match_title
    FROM described_films
)
SELECT movie_id,
    first_value(movie_id) OVER (same_film ORDER BY rating_count DESC, movie_id) AS main_movie_id,
    count(*) OVER same_film AS listing_count
FROM listings
WHERE match_title <> '' AND year IS NOT NULL AND len(director_set) > 0
WINDOW same_film AS (PARTITION BY match_title, year, list_sort(director_set))
QUALIFY listing_count > 1
