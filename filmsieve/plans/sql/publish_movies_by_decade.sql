-- uses: clean_movies
SELECT decade,
    count(*) AS movie_count,
    count(*) FILTER (rating_score > 0 AND rating_count >= 100) AS valid_count,
    coalesce(sum(rating_count), 0)::BIGINT AS total_votes,
    sum(genres_count)::BIGINT AS genre_entries,
    sum(length(summary))::BIGINT AS summary_chars
FROM clean_movies
GROUP BY decade
