-- uses: top_rated
SELECT trim(piece, ' ') AS country, count(*) AS movie_count
FROM top_rated, unnest(string_split(nullif(countries, 'Unknown'), ',')) AS pieces (piece)
GROUP BY piece
ORDER BY movie_count DESC, piece
LIMIT 10
