-- uses: parse_movies
SELECT * EXCLUDE (collect_count, directors, summary) FROM parse_movies ORDER BY ALL LIMIT 5
