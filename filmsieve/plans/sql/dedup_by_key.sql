-- uses: parse_movies
SELECT DISTINCT ON (movie_id) *
FROM parse_movies
ORDER BY rating_count DESC, title, year, rating_score, collect_count,
         genres, countries, directors, summary
