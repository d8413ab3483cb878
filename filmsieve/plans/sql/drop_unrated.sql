-- uses: parse_movies
SELECT * FROM parse_movies WHERE rating_score IS NOT NULL OR rating_count IS NOT NULL
