-- uses: film_versions
SELECT * EXCLUDE (delisted, update_id, crawled_at, received_at),
    list_filter([
        regexp_replace(piece, '^[\pZ\t-\r\x{85}\x1c-\x1f]+|[\pZ\t-\r\x{85}\x1c-\x1f]+$', '', 'g')
        FOR piece IN regexp_split_to_array(genres, '[,/]')
    ], lambda genre: genre <> '' AND genres <> 'Unknown') AS genres_array,
    len(genres_array)::INTEGER AS genres_count,
    if(countries IN ('', 'Unknown'), 0, len(string_split(countries, ',')))::INTEGER
        AS countries_count,
    coalesce(
        ['low', 'medium', 'high'][1 + (rating_score >= 6)::INTEGER + (rating_score >= 8)::INTEGER],
        'unknown'
    ) AS rating_level,
    coalesce(year // 10 * 10, 0) AS decade,
    update_id AS last_update_id
FROM (SELECT DISTINCT ON (movie_id) * FROM film_versions ORDER BY crawled_at DESC, update_id DESC)
WHERE NOT delisted
