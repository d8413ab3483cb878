-- The labels, in this order: imported, other, domestic, co-production.
-- uses: clean_movies
SELECT movie_id, countries,
    ['纯引进', '其他', '纯国产', '中外合拍'][
        1 + contains(countries, ',')::INTEGER + 2 * contains(countries, '中国')::INTEGER
    ] AS film_type
FROM clean_movies
