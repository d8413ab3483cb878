-- uses: rated_films
SELECT earlier || ' + ' || later AS genre_pair, count(*) AS pair_count
FROM rated_films, unnest(genre_set) AS one (earlier), unnest(genre_set) AS other (later)
WHERE earlier < later
GROUP BY earlier, later
ORDER BY pair_count DESC, earlier, later
LIMIT 20
