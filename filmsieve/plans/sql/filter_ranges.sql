-- uses: parse_movies
SELECT *
FROM parse_movies
WHERE (year BETWEEN 1900 AND 2026 AND rating_score BETWEEN 0 AND 10 AND rating_count >= 0)
    IS NOT FALSE
