-- uses: director_links
WITH RECURSIVE best_connected AS (
    SELECT director FROM director_links GROUP BY director ORDER BY count(*) DESC, director LIMIT 1
), reached (director, hops) USING KEY (director) AS (
    SELECT director, 0 FROM best_connected
    UNION ALL
    SELECT DISTINCT partner, hops + 1
    FROM reached JOIN director_links USING (director)
    WHERE partner NOT IN (SELECT director FROM recurring.reached)
)
SELECT DISTINCT director, (FROM best_connected) AS hub, hops
FROM director_links LEFT JOIN reached USING (director)
