-- uses: valid_movies
SELECT movie_id, year,
    cume_dist() OVER (peers ORDER BY rating_score) AS score_share,
    cume_dist() OVER (peers ORDER BY rating_count) AS votes_share,
    CASE
        WHEN rating_score >= 8.5 AND rating_count < quantile_disc(rating_count, 0.5) OVER peers
            THEN 'overlooked'
        WHEN rating_score < 6 AND rating_count > quantile_disc(rating_count, 0.5) OVER peers
            THEN 'overhyped'
        ELSE 'ordinary'
    END AS standing
FROM valid_movies
WHERE year IS NOT NULL
WINDOW peers AS (PARTITION BY year)
