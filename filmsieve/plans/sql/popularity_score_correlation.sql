-- uses: valid_movies
WITH scoped AS (
    SELECT 'all' AS scope, rating_score, rating_count FROM valid_movies
    UNION ALL
    SELECT decade::VARCHAR, rating_score, rating_count FROM valid_movies WHERE decade > 0
), ranked AS (
    SELECT *,
        rank() OVER by_score + count(*) OVER by_score AS score_rank,
        rank() OVER by_votes + count(*) OVER by_votes AS votes_rank
    FROM scoped
    WINDOW by_score AS (PARTITION BY scope ORDER BY rating_score),
        by_votes AS (PARTITION BY scope ORDER BY rating_count)
), measured AS (
    SELECT scope,
        count(rating_score) AS movie_count,
        count(DISTINCT rating_score) > 1 AND count(DISTINCT rating_count) > 1 AS varies,
        corr(rating_score, ln(rating_count)) AS linear,
        corr(score_rank, votes_rank) AS by_rank
    FROM ranked FULL JOIN (SELECT 'all' AS scope) USING (scope)
    GROUP BY scope
)
SELECT scope, movie_count, if(varies, linear, NULL) AS pearson, if(varies, by_rank, NULL) AS spearman
FROM measured
