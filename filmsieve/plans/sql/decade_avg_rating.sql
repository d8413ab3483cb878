-- uses: clean_movies
SELECT decade, avg(rating_score) AS mean_score
FROM clean_movies
WHERE decade > 0
GROUP BY ALL
ORDER BY ALL
