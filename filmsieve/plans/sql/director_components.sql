-- uses: director_links
WITH RECURSIVE reached AS (
    SELECT director, director AS origin
    FROM director_links
    GROUP BY director
    HAVING director = min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN director_links USING (director) WHERE partner > origin
)
SELECT director, min(origin) AS network, count(*) OVER (PARTITION BY min(origin)) AS network_size
FROM reached
GROUP BY director
