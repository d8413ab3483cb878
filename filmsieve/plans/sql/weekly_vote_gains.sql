-- uses: accepted_updates, clean_movies
WITH closings AS (
    SELECT movie_id,
        date_trunc('week', crawled_at)::DATE AS week_start,
        last(rating_count ORDER BY crawled_at, update_id) AS closing_votes
    FROM accepted_updates
    WHERE NOT delisted AND rating_count IS NOT NULL
    GROUP BY ALL
), gains AS (
    SELECT closings.*,
        coalesce(lag(closing_votes) OVER (PARTITION BY movie_id ORDER BY week_start), rating_count)
            AS previous_votes,
        closing_votes::BIGINT - previous_votes AS vote_gain
    FROM closings LEFT JOIN clean_movies USING (movie_id)
)
SELECT *,
    if(vote_gain IS NULL, NULL, rank() OVER (PARTITION BY week_start ORDER BY vote_gain DESC))
        AS gain_rank
FROM gains
