-- uses: top_rated
SELECT decade, count(*) AS movie_count FROM top_rated WHERE decade > 0 GROUP BY ALL ORDER BY ALL
