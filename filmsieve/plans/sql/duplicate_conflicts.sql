-- uses: parse_movies
SELECT movie_id,
    count(*) AS row_count,
    count(DISTINCT parse_movies) AS version_count,
    list_where(
        ['title', 'year', 'rating_score', 'rating_count', 'collect_count',
         'genres', 'countries', 'directors', 'summary'],
        [count(DISTINCT [title]) > 1, count(DISTINCT [year]) > 1,
         count(DISTINCT [rating_score]) > 1, count(DISTINCT [rating_count]) > 1,
         count(DISTINCT [collect_count]) > 1, count(DISTINCT [genres]) > 1,
         count(DISTINCT [countries]) > 1, count(DISTINCT [directors]) > 1,
         count(DISTINCT [summary]) > 1]
    ) AS differing_columns,
    min(rating_count) AS min_votes,
    max(rating_count) AS max_votes
FROM parse_movies
GROUP BY movie_id
HAVING count(*) > 1
